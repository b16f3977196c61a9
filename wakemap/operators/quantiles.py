"""Exact quantiles for arbitrarily large groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 2048


def summarise_distribution(
    df: DataFrame, value_col: str, probability: float, *group_cols: str
) -> DataFrame:
    """Compute ``count``, ``sum``, ``max`` and the interpolated ``quantile`` per group. Values must be positive."""
    return summarise_value_counts(
        df.groupBy(*group_cols, F.col(value_col).alias("value")).count(),
        probability,
        *group_cols
    )


def summarise_value_counts(
    counts: DataFrame, probability: float, *group_cols: str
) -> DataFrame:
    """Compute the ``summarise_distribution`` statistics from the ``count`` of each distinct ``value``.

    Spark's built-in percentile collects all distinct values of a group in one task. To avoid that, it first
    runs on a logarithmic histogram to locate the bin containing the quantile. Only values in or adjacent to
    that bin stay distinct; lower values are collapsed to their maximum and higher values to their minimum.
    """
    binned = counts.withColumn("bar", F.floor(F.log2("value") * BINS_PER_DOUBLING))
    quantile_bins = binned.groupBy(*group_cols).agg(
        F.percentile("bar", probability, F.col("count")).alias("rough")
    )
    with_quantile_bin = (
        binned.join(quantile_bins, list(group_cols))
        if group_cols
        else binned.withColumn("rough", quantile_bins.scalar())
    )
    bucket_keys = F.expr("bar < rough AS is_below"), F.expr(
        "if(abs(bar - rough) < 1, value, NULL)"
    )
    buckets = with_quantile_bin.groupBy(*group_cols, *bucket_keys).agg(
        F.sum("count").alias("count"),
        F.expr("sum(value * count) AS sum"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return buckets.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        F.sum("sum").alias("sum"),
        F.max("max").alias("max"),
        F.percentile(
            F.expr("if(is_below, max, min)"), probability, F.col("count")
        ).alias("quantile"),
    )
