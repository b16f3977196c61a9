"""Uniform random shuffling into shards of exact sizes, without a global sort (Gustedt, 2003).

Rows are hashed into blocks. A communication matrix, the number of rows each block sends to each shard, is sampled
first from the exact distribution of a uniform permutation. Each block is then permuted and split by those counts, the
rows are exchanged, and the received rows are permuted again. Rows are processed only with DataFrame functions.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.sources.tables import unique_column_name

ROWS_PER_BLOCK = 100_000
MIN_BLOCKS = 1024

# These limits bound the size of the matrix, and so of everything that is collected or broadcast. A lane is one column
# of the matrix: a single shard, or a contiguous range of shards if there are more shards than lanes.
MAX_BLOCKS = 32_768
MAX_LANES = 32


def assign_shards(
    df: DataFrame,
    num_shards: int,
    keys: list[str],
    seed: int = 0,
    blocks: int | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index within that shard.

    Shard sizes differ by at most one row, with the larger shards first. With fewer rows than shards, the trailing
    shards are empty. The result depends on ``keys``, which should uniquely identify rows, and on ``seed``, but not on
    the input partitioning. Null keys are treated as ordinary values, and rows with duplicate keys get distinct slots.
    The number of ``blocks`` is derived from the row count unless it is given.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows = df.count()
    blocks = min(
        blocks or max(MIN_BLOCKS, math.ceil(num_rows / ROWS_PER_BLOCK)), MAX_BLOCKS
    )
    shard_sizes = num_rows // num_shards + (
        np.arange(num_shards) < num_rows % num_shards
    )
    lane_sizes = np.array(
        [lane.sum() for lane in np.array_split(shard_sizes, min(num_shards, MAX_LANES))]
    )

    key_hash = F.xxhash64(F.lit(seed), *keys)
    bucketed_df = df.select(
        F.struct("*"), F.struct(key_hash, *keys), _assign_bucket(key_hash, blocks)
    ).toDF("row", "order", "bucket")
    matrix = sample_communication_matrix(
        _count_bucket_rows(bucketed_df, blocks), lane_sizes, np.random.default_rng(seed)
    )
    ranked_df = _with_bucket_rank(bucketed_df, np.cumsum(matrix, axis=1), "lane_ends")
    lane = F.size(F.filter("lane_ends", lambda end: end <= F.col("rank")))

    # A lane can be arbitrarily large, so it is split into random buckets that are permuted and then concatenated.
    buckets_per_lane = math.ceil(blocks / len(lane_sizes))
    rank_hash = F.xxhash64(F.lit(seed), "bucket", "rank")
    rebucketed_df = ranked_df.select(
        "row",
        F.struct(rank_hash, "bucket", "rank"),
        lane * buckets_per_lane + _assign_bucket(rank_hash, buckets_per_lane),
    )
    rebucketed_df = rebucketed_df.toDF(*bucketed_df.columns)
    bucket_sizes = _count_bucket_rows(rebucketed_df, buckets_per_lane * len(lane_sizes))
    permuted_df = _with_bucket_rank(
        rebucketed_df, np.cumsum(bucket_sizes) - bucket_sizes, "rows_before"
    )

    shard, slot = _locate_shard_and_slot(
        F.col("rows_before") + F.col("rank"), num_rows, num_shards
    )
    return permuted_df.select(
        F.col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_part: int = ROWS_PER_BLOCK
) -> None:
    """Write a new Parquet dataset partitioned as ``shard=S/part=P``. Reading parts in numeric order gives slot order.

    If the input already has a ``part`` column, it is preserved and the partition directories are named ``part_=P``.
    """
    part_column = unique_column_name(sharded_df, "part")
    parts_df = sharded_df.withColumn(part_column, F.expr(f"slot div {rows_per_part}"))
    sorted_df = parts_df.repartition("shard", part_column).sortWithinPartitions(
        "shard", part_column, "slot"
    )
    sorted_df.write.partitionBy("shard", part_column).parquet(output_dir)


def sample_communication_matrix(
    send_counts: np.ndarray, receive_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count from each sender to each receiver under a uniform permutation, given their totals."""
    columns, remaining = [], send_counts
    for count in receive_counts:
        columns.append(sample_hypergeometric(remaining, count, rng))
        remaining = remaining - columns[-1]
    return np.column_stack(columns)


def sample_hypergeometric(
    group_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement across all groups, and return the count from each group.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This uses Bernoulli sampling to get a
    uniform subset of about the right size, then corrects the small surplus or shortfall recursively.
    """
    if sample_size == 0:
        return np.zeros_like(group_sizes)
    counts = rng.binomial(group_sizes, sample_size / group_sizes.sum())
    surplus = counts.sum() - sample_size
    if surplus >= 0:
        return counts - sample_hypergeometric(counts, surplus, rng)
    return counts + sample_hypergeometric(group_sizes - counts, -surplus, rng)


def _assign_bucket(hash_value: Column, num_buckets: int) -> Column:
    return F.pmod(hash_value, F.lit(num_buckets)).cast("int")


def _count_bucket_rows(df: DataFrame, num_buckets: int) -> np.ndarray:
    sizes = dict(df.groupBy("bucket").count().collect())
    return np.array([sizes.get(bucket, 0) for bucket in range(num_buckets)])


def _with_bucket_rank(
    df: DataFrame, bucket_values: np.ndarray, value_column: str
) -> DataFrame:
    """Add each row's zero-based ``rank`` by ``order`` within its ``bucket``, and its entry from ``bucket_values``."""
    schema = "array<" * bucket_values.ndim + "long" + ">" * bucket_values.ndim
    entries = F.posexplode(
        F.from_json(F.lit(json.dumps(bucket_values.tolist())), schema)
    ).alias("bucket", value_column)
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("order")) - 1
    return df.withColumn("rank", rank).join(
        F.broadcast(df.sparkSession.range(1).select(entries)), "bucket"
    )


def _locate_shard_and_slot(
    position: Column, num_rows: int, num_shards: int
) -> tuple[Column, Column]:
    """Map a global position to its shard and slot. The first ``num_rows % num_shards`` shards have one extra row."""
    base_size, num_larger_shards = divmod(num_rows, num_shards)
    in_larger_shard = position < num_larger_shards * (base_size + 1)
    shard_size = F.when(in_larger_shard, base_size + 1).otherwise(base_size)
    position = F.when(in_larger_shard, position).otherwise(position - num_larger_shards)
    return (
        F.call_function("div", position, shard_size).cast("int"),
        position % shard_size,
    )
