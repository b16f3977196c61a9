"""Histograms that count ``pixels`` by ``zoom`` and ``total``, the only input a colour scale needs.

A histogram can be updated incrementally from the changed pixels alone. Integer totals that sum to S have fewer than
sqrt(2S) distinct values, so the histogram stays small for any map.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROBUST_QUANTILE = Fraction(98, 100)


def compute_histogram(totals: DataFrame) -> DataFrame:
    """Count non-empty pixels by ``zoom`` and ``total``."""
    return totals.groupBy("zoom", "total").agg(F.count("*").alias("pixels"))


def update_histogram(histogram: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the histogram for pixels whose value changed from ``earlier`` (possibly 0) to ``total``."""
    deltas = changes.filter("total != earlier").selectExpr(
        "zoom", "stack(2, total, 1L, earlier, -1L) AS (total, pixels)"
    )
    grouped = histogram.unionByName(deltas).filter("total > 0").groupBy("zoom", "total")
    return grouped.agg(F.sum("pixels").alias("pixels")).filter("pixels > 0")


def compute_exact_quantiles(
    histogram: DataFrame, quantile: Fraction = ROBUST_QUANTILE
) -> dict[int, Fraction]:
    """Return the linearly interpolated quantile for each non-empty zoom level.

    Results are exact fractions, so a rounding error cannot be mistaken for a change.
    """
    zoom_window = Window.partitionBy("zoom")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("pixels").over(zoom_window.orderBy("total")),
            "count": F.sum("pixels").over(zoom_window),
        }
    )
    lower_rank = f"(count - 1) * {quantile.numerator} div {quantile.denominator}"
    bounds = (
        F.expr(
            f"min(if(reached > least({lower_rank} + {offset}, count - 1), total, NULL))"
        )
        for offset in (0, 1)
    )
    rows = cumulative.groupBy("zoom", "count").agg(*bounds).collect()
    return {
        zoom: low + (high - low) * ((count - 1) * quantile % 1)
        for zoom, count, low, high in rows
    }
