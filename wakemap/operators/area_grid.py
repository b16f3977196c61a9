"""Traffic density per square kilometre on an equal-area grid.

A map pixel at 60 degrees latitude covers a quarter of the area of one at the equator, so pixel counts cannot be
compared across latitudes. Shipping statistics are therefore published on equal-area grids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.functions.mercator import WORLD_WIDTH_M, Crs, great_circle_m
from wakemap.functions.projections import ConversionStep
from wakemap.operators.tracks import GEOMETRY, segments

CELL_KEYS = ("cell_x", "cell_y")

# Shorter pieces are rounding artefacts where a segment touches a cell corner.
MIN_PIECE_KM = 1e-6


def distance_per_cell(
    tracks: DataFrame, crs: Crs, cell_m: float, *by: str
) -> DataFrame:
    """Return ``km`` sailed and ``km_per_km2`` per square cell of ``cell_m`` metres, grouped by the ``by`` columns.

    ``cell_x`` and ``cell_y`` are cell indices from the CRS origin. Each segment is treated as straight on the grid, and
    its great-circle length is apportioned among the cells it crosses, so the cells sum to the distance sailed. Invalid
    tracks and segments with an endpoint that cannot be projected are ignored. Only partial sums are shuffled.
    """
    if not (crs.projected and crs.projected.keeps_areas) or cell_m <= 0:
        raise ValueError(
            f"densities need an equal-area system and cells above 0 m, not {crs.value} and {cell_m}"
        )
    cells_per_unit = crs.projected.unit / cell_m
    steps = [
        *Crs.WGS84.steps_to(crs),
        lambda m, x, y: (x * cells_per_unit, y * cells_per_unit),
    ]
    segments_df = segments(
        tracks.select(GEOMETRY, F.struct(*by).alias("group")), Crs.WGS84
    )
    segments_df = _project_endpoints(
        segments_df.withColumn("km", great_circle_m("x0", "y0", "x1", "y1") / 1000),
        steps,
    )
    # Spark orders NaN above all numbers. A filter would re-evaluate the conversion, so null out invalid endpoints.
    is_in_bounds = (
        F.hypot("x0", "y0") + F.hypot("x1", "y1") < 4 * WORLD_WIDTH_M / cell_m
    )
    unsplit = segments_df.withColumns(
        {
            "x0": F.when(is_in_bounds, F.col("x0")),
            "enter": F.lit(0.0),
            "leave": F.lit(1.0),
        }
    )
    pieces = _split_at_grid_lines(_split_at_grid_lines(unsplit, "x"), "y").withColumn(
        "km", F.expr("km * (leave - enter)")
    )
    grouped = pieces.filter(F.col("km") > MIN_PIECE_KM).groupBy(
        *CELL_KEYS, *(F.col("group")[name].alias(name) for name in by)
    )
    return grouped.agg(F.sum("km").alias("km")).withColumn(
        "km_per_km2", F.col("km") / (cell_m / 1000) ** 2
    )


def _project_endpoints(
    segments_df: DataFrame, steps: list[ConversionStep]
) -> DataFrame:
    """Convert both endpoints using one Spark projection per step, which keeps the conversion in generated code."""
    for step in steps:
        projected = (
            value
            for endpoint in "01"
            for value in step(F, F.col(f"x{endpoint}"), F.col(f"y{endpoint}"))
        )
        segments_df = segments_df.withColumns(
            dict(zip(("x0", "y0", "x1", "y1"), projected, strict=True))
        )
    return segments_df


def _split_at_grid_lines(pieces: DataFrame, axis: str) -> DataFrame:
    """Split pieces at the grid lines of one axis. ``enter`` and ``leave`` bound a piece as fractions of its segment."""
    start = F.col(f"{axis}0")
    cell = F.col(f"cell_{axis}")
    span = F.col(f"{axis}1") - start

    def crossing_fraction(is_upper_line: Column) -> Column:
        return F.try_divide(cell + is_upper_line.cast("int") - start, span)

    cells = F.sequence(
        *(F.floor(start + span * F.col(fraction)) for fraction in ("enter", "leave"))
    )
    return pieces.withColumn(f"cell_{axis}", F.explode(cells)).withColumns(
        {
            "enter": F.greatest("enter", crossing_fraction(span < 0)),
            "leave": F.least("leave", crossing_fraction(span > 0)),
        }
    )
