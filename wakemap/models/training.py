"""Utilities for reproducible model training."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.sources.scratch import materialise

COPIES_PER_BUNDLE = 10_000
ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Partition and sort rows by content alone, deriving the partition count from the row count.

    Seeded sampling then draws the same rows in every run and retry, on a cluster of any size.
    Duplicate rows are shuffled as counted batches, so that a very frequent row does not skew a single task.
    """
    row_counts = materialise(df.groupBy(*df.columns).count(), "training-rows")
    num_partitions = max(
        MIN_PARTITIONS,
        math.ceil(
            (row_counts.agg(F.sum("count")).first()[0] or 0) / ROWS_PER_PARTITION
        ),
    )
    batches = row_counts.withColumn(
        "first_copy", F.expr(f"explode(sequence(0L, count - 1, {COPIES_PER_BUNDLE}L))")
    )
    partitioned = batches.repartition(
        num_partitions, *batches.columns
    ).sortWithinPartitions(*batches.columns)
    explode_sql = (
        f"explode(sequence(1, least(count - first_copy, {COPIES_PER_BUNDLE})))"
    )
    return partitioned.selectExpr("*", explode_sql).select(*df.columns)
