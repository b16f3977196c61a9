"""Colour scales, shared by all tiles of a zoom level so that equal traffic renders in the same colour."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators.pyramid import explode_tile_ancestors, to_ancestor_pixels
from wakemap.operators.pyramid import sum_pixel_totals as totals_of
from wakemap.operators.quantiles import summarise_distribution
from wakemap.sources.count_store import get_value_column
from wakemap.sources.tile_directory import TileDirectory

ROBUST_QUANTILE = 0.98
DEFAULT_SCALE = 1.0

_TILE_KEY = ["zoom", "tx", "ty"]


def scales(totals: DataFrame, *group_cols: str, value: str = "total") -> DataFrame:
    """Compute ``pixels``, ``global_max`` and ``robust_max`` (the exact 98th percentile) over occupied pixels."""
    stats = summarise_distribution(totals, value, ROBUST_QUANTILE, *group_cols)
    return stats.selectExpr(
        *group_cols, "count AS pixels", "max AS global_max", "quantile AS robust_max"
    )


def with_scale(totals: DataFrame, value: str = "total") -> DataFrame:
    """Add ``robust_max`` and ``global_max`` columns computed over the entire DataFrame."""
    scale = (
        scales(totals, value=value)
        .select(F.struct("robust_max", "global_max"))
        .scalar()
    )
    return totals.withColumn("scale", scale).select(*totals.columns, "scale.*")


def with_level_scales(totals: DataFrame) -> DataFrame:
    """Add per-zoom ``robust_max`` and ``global_max`` columns, broadcasting one row per zoom level."""
    return totals.join(F.broadcast(scales(totals, "zoom").drop("pixels")), "zoom")


def compute_level_scales(totals: DataFrame, zooms: Iterable[int]) -> DataFrame:
    """Compute ``scales`` for each level in ``zooms``, filling empty levels with defaults."""
    return _fill_missing_zooms(
        scales(totals, "zoom"), zooms, pixels=0, global_max=0, robust_max=DEFAULT_SCALE
    )


def estimate_level_scales(
    base: DataFrame,
    base_zoom: int,
    max_tiles: int = 200,
    max_values: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each zoom level's ``robust_max`` from a reproducible random sample of its tiles.

    Tiles are sampled first, by a hash of their name, and only the base ``hits`` they cover are aggregated.
    Up to ``max_values`` pixels per level are taken in sample order, southernmost row first. Pixels are only
    sorted if the sampled tiles cover enough base rows to exceed that limit.
    """
    zooms = range(base_zoom + 1)
    base_tiles = base.withColumns(grid.pixel_to_tile()).groupBy("tx", "ty").count()
    tiles = (
        explode_tile_ancestors(base_tiles, base_zoom, zooms)
        .groupBy(*_TILE_KEY)
        .agg(F.sum("count").alias("rows"))
    )
    sampled_tiles = _sample_tiles(tiles, max_tiles, seed)

    # Aggregate each row once, in the highest-zoom sampled tile containing it, then roll up to coarser levels.
    sampled_base = base.withColumn(
        "finest", _max_sampled_zoom(_split_by_zoom(sampled_tiles, zooms))
    ).filter("finest IS NOT NULL")
    sums = totals_of(
        to_ancestor_pixels(sampled_base, base_zoom - F.col("finest")), "finest"
    )
    per_zoom = to_ancestor_pixels(
        sums.withColumn("zoom", F.expr("explode(sequence(0, finest))")),
        F.expr("finest - zoom"),
    )
    return _build_sample_report(
        sampled_tiles,
        per_zoom.withColumns(grid.pixel_to_tile()),
        "total",
        zooms,
        max_values,
    )


def estimate_stored_level_scales(
    directory: TileDirectory,
    zooms: Sequence[int],
    max_tiles: int = 200,
    max_values: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate a stored pyramid's scales with the same sample as ``estimate_level_scales``, reading only those tiles."""
    sampled_tiles = _sample_tiles(
        directory.entries.filter(F.col("zoom").isin(*zooms)), max_tiles, seed
    )
    pixels = directory.read(
        directory.entries.sparkSession.createDataFrame(sampled_tiles)
    )
    return _build_sample_report(
        sampled_tiles, pixels, get_value_column(pixels), zooms, max_values
    )


def compute_stretch_limits(
    pixels: DataFrame, *group_cols: str, value: str = "hits", accuracy: int = 2000
) -> DataFrame:
    """Count ``pixels`` and approximate ``p02``, ``p50`` and ``p98`` with a relative rank error of 1/``accuracy``."""
    quantiles = {"p02": 1 - ROBUST_QUANTILE, "p50": 0.5, "p98": ROBUST_QUANTILE}
    sketch = F.percentile_approx(value, list(quantiles.values()), accuracy)
    return pixels.groupBy(*group_cols).agg(
        F.count("*").alias("pixels"),
        *(sketch[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _sample_tiles(tiles: DataFrame, max_tiles: int, seed: int) -> pa.Table:
    """Sample up to ``max_tiles`` per zoom, adding ``name``, sample rank ``draw_no`` and per-zoom tile count ``tiles``.

    The count is computed outside the window so that each task shuffles only its own top-ranked tiles.
    """
    sample_rank = F.row_number().over(
        Window.partitionBy("zoom").orderBy(F.xxhash64("name", F.lit(seed)), "name")
    )
    ranked = tiles.withColumn("name", grid.tile_name(*_TILE_KEY)).withColumn(
        "draw_no", sample_rank
    )
    tile_counts = tiles.groupBy("zoom").agg(F.count("rows").alias("tiles"))
    return (
        ranked.filter(F.col("draw_no") <= max_tiles)
        .join(F.broadcast(tile_counts), "zoom")
        .toArrow()
        .sort_by("draw_no")
    )


def _split_by_zoom(
    sampled_tiles: pa.Table, zooms: Iterable[int]
) -> list[dict[str, list]]:
    return [
        sampled_tiles.filter(pc.field("zoom") == zoom).to_pydict() for zoom in zooms
    ]


def _build_sample_report(
    sampled_tiles: pa.Table,
    pixels: DataFrame,
    value: str,
    zooms: Sequence[int],
    max_values: int,
) -> DataFrame:
    spark = pixels.sparkSession
    tiles_by_zoom = _split_by_zoom(sampled_tiles, zooms)
    tile_ranks = spark.createDataFrame(sampled_tiles.select([*_TILE_KEY, "draw_no"]))
    sampled_pixels = totals_of(
        pixels.join(F.broadcast(tile_ranks), _TILE_KEY), "zoom", "draw_no", value=value
    )
    if any(sum(level["rows"]) > max_values for level in tiles_by_zoom):
        sampled_pixels = _limit_sampled_pixels(sampled_pixels, max_values)
    estimates = sampled_pixels.groupBy("zoom").agg(
        F.count("*").alias("sample_size"),
        F.percentile("total", ROBUST_QUANTILE).alias("robust_max"),
    )
    sample_metadata = {
        "zoom": pa.array(zooms, pa.int32()),
        "tiles": pa.array(
            [max(level["tiles"], default=0) for level in tiles_by_zoom], pa.int64()
        ),
        "sample_tiles": pa.array(
            [level["name"] for level in tiles_by_zoom], pa.list_(pa.string())
        ),
    }
    report = spark.createDataFrame(pa.table(sample_metadata)).join(
        F.broadcast(estimates), "zoom", "left"
    )
    return report.fillna({"sample_size": 0, "robust_max": DEFAULT_SCALE})


def _max_sampled_zoom(tiles_by_zoom: list[dict[str, list]]) -> Column:
    """Return the highest zoom at which a sampled tile contains a pixel of the base (last) level, or null if none does."""
    cases = []
    for depth, (zoom, level) in enumerate(reversed(list(enumerate(tiles_by_zoom)))):
        tile_span = grid.TILE_SIZE << depth
        tile_ids = ", ".join(
            f"{(tx << zoom) + ty}L" for tx, ty in zip(level["tx"], level["ty"])
        )
        cases.append(
            f"WHEN shiftleft(gx div {tile_span}, {zoom}) + gy div {tile_span} IN ({tile_ids or 'NULL'}) THEN {zoom}"
        )
    return F.expr(f"CASE {' '.join(cases)} END")


def _limit_sampled_pixels(sampled_pixels: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` pixels per zoom in sample order. Only pixel-row counts are sorted across a level."""
    row_key = ["zoom", "draw_no", "gy"]
    pixels_before = F.sum("count").over(
        Window.partitionBy("zoom").orderBy("draw_no", F.desc("gy"))
    ) - F.col("count")
    quotas = (
        sampled_pixels.groupBy(*row_key)
        .count()
        .select(*row_key, (limit - pixels_before).alias("quota"))
        .filter("quota > 0")
    )
    rank_in_row = F.row_number().over(Window.partitionBy(*row_key).orderBy("gx"))
    return (
        sampled_pixels.join(quotas.hint("shuffle_hash"), row_key)
        .withColumn("place", rank_in_row)
        .filter("place <= quota")
    )


def _fill_missing_zooms(
    report: DataFrame, zooms: Iterable[int], **defaults
) -> DataFrame:
    all_zooms = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(zooms))).alias("zoom")
    )
    filled_cols = (
        F.coalesce(name, F.lit(default)).alias(name)
        for name, default in defaults.items()
    )
    return all_zooms.join(F.broadcast(report), "zoom", "left").select(
        "zoom", *filled_cols
    )
