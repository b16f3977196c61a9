"""Incremental updates to a published map: cost scales with what a delivery changes, not with the size of the map.

Publishing a run creates edition 0, and each delivery adds an edition under ``editions/NNNNN`` in the run folder:

    counts/          full copies of the count tiles that the delivery changed; other tiles are not rewritten
    histogram/       pixel counts by zoom and total
    images/          index of the images that were written
    tiles/           every non-empty tile with its count files, its image, and the ``action`` taken on the image
    _applied.json    commit marker with the applied deliveries and the scales; written last
"""

from dataclasses import astuple
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators import histograms, pyramid
from wakemap.operators.images import tile_images
from wakemap.palettes import Palette
from wakemap.plans.post_process import IMAGE_COLUMNS, image_path, post_process
from wakemap.settings import get_palette
from wakemap.sources import files
from wakemap.sources.count_store import CountStore, get_band_columns, get_value_column
from wakemap.sources.file_sink import write_files
from wakemap.sources.run_folder import RunFolder
from wakemap.sources.scratch import materialise, short_lived_tables
from wakemap.sources.tables import read_paths, write_table
from wakemap.sources.tile_directory import (
    ENTRY_SCHEMA,
    TILE,
    TileDirectory,
    build_directory_entries,
)

_HISTOGRAM = "zoom int, total bigint, pixels bigint"
_TILES = f"{ENTRY_SCHEMA}, action string, path string, scale double, pixels bigint, hits bigint, alpha_sum bigint"


class Edition:
    """A snapshot of a published run after a given number of deliveries."""

    def __init__(self, run: RunFolder, number: int):
        self.run = run
        self.number = number
        self.path = run.edition_folder(number)
        metadata = files.read_json(run.spark, f"{self.path}/_applied.json")
        self.deliveries: list[str] = metadata["deliveries"]
        self.base_zoom: int = metadata["base_zoom"]
        self.palette = Palette(tuple(metadata["palette"][0]), *metadata["palette"][1:])
        self.scales = {
            int(zoom): Fraction(scale) for zoom, scale in metadata["scales"].items()
        }

    @classmethod
    def latest(cls, run: RunFolder) -> "Edition":
        """Return the latest committed edition."""
        if not run.is_published():
            raise ValueError(f"{run.path} has not been published")
        last_number = len(files.list_names(run.spark, f"{run.path}/editions")) - 1
        return cls(
            run, last_number if run.is_published(last_number) else last_number - 1
        )

    def tiles(self) -> DataFrame:
        """Return every non-empty tile with its image and the ``action`` taken: new, changed, rescaled or kept."""
        return read_paths(self.run.spark, _TILES, [f"{self.path}/tiles"])

    def counts(self, tiles: DataFrame | None = None) -> DataFrame:
        """Return the counts for a subset of ``tiles()``, or for all levels by default."""
        directory = TileDirectory(self.run.path, self.tiles(), self.run.counts.schema)
        return directory.read(directory.entries if tiles is None else tiles)

    def histogram(self) -> DataFrame:
        """Return the number of ``pixels`` per ``zoom`` and ``total``."""
        return read_paths(self.run.spark, _HISTOGRAM, [f"{self.path}/histogram"])


def publish(
    spark: SparkSession,
    run_dir: str,
    base_zoom: int | None = None,
    palette: Palette | None = None,
) -> Edition:
    """Post-process a run of integer counts for incremental updates. Afterwards only ``republish`` can modify it."""
    run = RunFolder(spark, run_dir)
    config = run.record["config"]
    base_zoom = config["visualization"]["zoom"] if base_zoom is None else base_zoom
    if get_value_column(run.counts.read(base_zoom)) != "hits":
        raise ValueError("only counts add up; a map of coverage must be rendered again")
    palette = palette or get_palette(config)
    zooms = range(base_zoom + 1)
    folder = run.edition_folder(0)

    images = post_process(spark, run_dir, base_zoom, palette=palette).withColumn(
        "action", F.lit("new")
    )
    write_table(
        build_directory_entries(run.counts, *zooms, prefix="counts").join(images, TILE),
        f"{folder}/tiles",
        replace=True,
    )
    histogram = histograms.compute_histogram(
        pyramid.sum_pixel_totals(run.counts.read(*zooms), "zoom")
    )
    scales = histograms.compute_exact_quantiles(
        write_table(histogram, f"{folder}/histogram", replace=True)
    )
    return _finish(run, 0, [], base_zoom, palette, scales)


def republish(
    spark: SparkSession, run_dir: str, delivery: str, pixels: DataFrame
) -> Edition:
    """Merge a named delivery of base-zoom ``hits`` into a published run, and re-render the affected images.

    The resulting levels and images match a full post-process. Unchanged tiles are read only on levels whose scale
    changed. Reapplying a delivery is a no-op, and an interrupted delivery must be retried before any new one.
    """
    before = Edition.latest(run := RunFolder(spark, run_dir))
    if delivery in before.deliveries:
        return Edition(run, before.deliveries.index(delivery) + 1)
    number = before.number + 1
    with short_lived_tables(spark):
        scales = _write_edition(
            before, pixels, _claim_next_edition(run, number, delivery)
        )
    return _finish(
        run,
        number,
        [*before.deliveries, delivery],
        before.base_zoom,
        before.palette,
        scales,
    )


def _write_edition(
    before: Edition, pixels: DataFrame, folder: str
) -> dict[int, Fraction]:
    """Write the updated counts, histogram, images and tile table for a delivery, and return the new scales."""
    run = before.run
    changed = materialise(_compute_changed_tiles(before, pixels), "changed-tiles")
    store = CountStore(run.spark, f"{folder}/counts", run.counts.tile_size)
    store.write_levels(changed)
    entries = materialise(
        build_directory_entries(store, prefix=store.path.removeprefix(f"{run.path}/")),
        "changed-entries",
    )
    totals = changed.groupBy("zoom", "gx", "gy").agg(
        F.sum("hits").alias("total"), F.sum("earlier").alias("earlier")
    )
    histogram = write_table(
        histograms.update_histogram(before.histogram(), totals),
        f"{folder}/histogram",
        replace=True,
    )
    scales = histograms.compute_exact_quantiles(histogram)

    is_rescaled = F.col("zoom").isin(
        [zoom for zoom, scale in scales.items() if scale != before.scales.get(zoom)]
    )
    unchanged = before.tiles().join(entries, TILE, "anti")
    to_render = totals.drop("earlier").unionByName(
        pyramid.sum_pixel_totals(before.counts(unchanged.filter(is_rescaled)), "zoom")
    )
    rendered = tile_images(
        to_render.withColumn("scale", _lookup_zoom_scale(scales)),
        before.palette,
        store.tile_size,
    )
    index_path = f"{folder.removeprefix(f'{run.path}/')}/images"
    images = write_files(
        rendered.withColumn("path", image_path()), "png", run.path, index_path
    ).select(*IMAGE_COLUMNS)
    write_table(
        _upsert_tiles(before.tiles(), entries, images), f"{folder}/tiles", replace=True
    )
    return scales


def _upsert_tiles(tiles: DataFrame, entries: DataFrame, images: DataFrame) -> DataFrame:
    """Upsert the rewritten count ``entries`` and re-rendered ``images`` into an edition's ``tiles``."""

    def as_struct(template_df: DataFrame, name: str) -> Column:
        return F.struct(*template_df.drop(*TILE).columns).alias(name)

    action = """CASE WHEN old_entry IS NULL THEN 'new' WHEN entry IS NOT NULL THEN 'changed'
        WHEN image IS NOT NULL THEN 'rescaled' ELSE 'kept' END AS action"""
    return (
        tiles.select(
            *TILE, as_struct(entries, "old_entry"), as_struct(images, "old_image")
        )
        .join(entries.select(*TILE, as_struct(entries, "entry")), TILE, "full")
        .join(images.select(*TILE, as_struct(images, "image")), TILE, "left")
        .selectExpr(
            *TILE,
            action,
            "coalesce(entry, old_entry) AS entry",
            "coalesce(image, old_image) AS image",
        )
        .select(*TILE, "action", "entry.*", "image.*")
    )


def _compute_changed_tiles(before: Edition, pixels: DataFrame) -> DataFrame:
    """Return all pixels of the changed tiles on every level, with updated ``hits`` and previous hits as ``earlier``."""
    counts = before.run.counts
    zooms = range(before.base_zoom + 1)
    bands = get_band_columns(counts.read(before.base_zoom))
    base = (
        pixels.filter("hits > 0")
        .groupBy("gx", "gy", *bands)
        .agg(F.sum("hits").alias("hits"))
    )
    delta = materialise(
        pyramid.levels(base, before.base_zoom, zooms, *bands), "added-hits"
    )
    dirty = (
        delta.withColumns(grid.pixel_to_tile(counts.tile_size)).select(TILE).distinct()
    )
    stored = before.counts(before.tiles().join(dirty, TILE, "semi")).select(
        *delta.columns, F.expr("hits AS earlier")
    )
    grouped = stored.unionByName(delta.withColumn("earlier", F.lit(0))).groupBy(
        "zoom", "gx", "gy", *bands
    )
    return grouped.agg(F.sum("hits").alias("hits"), F.sum("earlier").alias("earlier"))


def _claim_next_edition(run: RunFolder, number: int, delivery: str) -> str:
    """Claim and return the edition folder. Images are overwritten in place, so only the same delivery may resume it."""
    claim_path = f"{run.edition_folder(number)}/_started.json"
    if not files.exists(run.spark, claim_path):
        files.create_json_atomic(run.spark, claim_path, {"delivery": delivery})
    if (claimed_by := files.read_json(run.spark, claim_path)["delivery"]) != delivery:
        raise ValueError(
            f"the delivery {claimed_by!r} was interrupted, and must be offered again first"
        )
    return run.edition_folder(number)


def _lookup_zoom_scale(scales: dict[int, Fraction]) -> Column:
    return F.lit(
        [float(scales.get(zoom, 1)) for zoom in range(max(scales, default=0) + 1)]
    )[F.col("zoom")]


def _finish(
    run: RunFolder,
    number: int,
    deliveries: list[str],
    base_zoom: int,
    palette: Palette,
    scales: dict[int, Fraction],
) -> Edition:
    metadata = {
        "deliveries": deliveries,
        "base_zoom": base_zoom,
        "palette": astuple(palette),
    }
    metadata["scales"] = {zoom: str(scale) for zoom, scale in scales.items()}
    files.create_json_atomic(
        run.spark, f"{run.edition_folder(number)}/_applied.json", metadata
    )
    return Edition(run, number)
