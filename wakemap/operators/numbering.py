"""Global row numbers and running sums without an unpartitioned window, which would move all rows to one task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.sources.scratch import materialise

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def numbered(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Return ``df`` with 1-based row numbers, and the total row count. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialised, which fixes each row's partition and index. Only the
    partition sizes are collected, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialise(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return (
        indexed.withColumn(
            output_col,
            partition_offset
            + F.col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
            + 1,
        ),
        offsets[-1],
    )


def with_running_sum(
    df: DataFrame, output_col: str, value_col: str, *order_by: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a running sum of the integer ``value_col`` that excludes the current row, and the grand total.

    ``order_by`` must have no ties. As in ``numbered``, only one value per partition is collected. ``df`` is read
    twice, so materialise it first if it is expensive to compute.
    """
    partitioned = materialise(
        df.repartitionByRange(*order_by).withColumn(output_col, F.spark_partition_id()),
        "ranges",
    )
    sums = dict(partitioned.groupBy(output_col).sum(value_col).collect())
    offsets = list(
        accumulate(
            (sums.get(index, 0) for index in range(max(sums, default=0) + 1)), initial=0
        )
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[F.col(output_col)]
    local_sum = F.sum(value_col).over(
        Window.partitionBy(output_col).orderBy(*order_by)
    ) - F.col(value_col)
    return partitioned.withColumn(output_col, partition_offset + local_sum), offsets[-1]
