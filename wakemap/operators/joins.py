"""Joins that handle data skew, such as one harbour accounting for a large share of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from wakemap.functions import grid
from wakemap.functions.planar import Rectangle, overlaps
from wakemap.session import get_num_partitions
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import quoted, unique_column_name

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 1_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Materialise ``lookup`` so that it is computed only once, then join it with ``table_join``."""
    return table_join(facts, materialise(lookup, "lookup"), on, how, max_rows)


def table_join(
    facts: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast join a materialised table if it is small enough, otherwise fall back to ``salted_join``."""
    if is_broadcastable(table, max_rows):
        return facts.join(F.broadcast(table), on, how)
    return salted_join(facts, table, on, how)


def is_broadcastable(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Scan a table and return whether its row count and estimated size are both within the broadcast limits."""
    row_count, size_bytes = table.agg(
        F.count("*"), F.sum(sum(map(_estimate_field_bytes, table.schema)))
    ).first()
    return row_count <= max_rows and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: list[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread their rows over several tasks.

    Keys are counted first. Only those with more than ``rows_per_salt`` fact rows are salted, and only their
    rows in ``other`` are replicated. Neither side is broadcast, regardless of Spark's size estimates.
    The salt is a hash of the fact columns, so it is deterministic across retries. Exact duplicates get the
    same salt unless they are given a unique id.
    """
    joined = facts.join(other, on)
    salt_col = unique_column_name(joined, "salt")
    num_salts_col = unique_column_name(joined, "salts")
    salt_counts = facts.groupBy(*on).agg(
        F.ceil(F.count("*") / rows_per_salt).cast("int").alias(num_salts_col)
    )
    hot_keys = materialise(salt_counts.filter(F.col(num_salts_col) > 1), "hot-keys")
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    hashable_cols = (
        quoted(name) for name, dtype in facts.dtypes if "map<" not in dtype
    )
    salted = facts.join(hot_keys, on, "left").withColumn(
        salt_col, F.pmod(F.hash(*hashable_cols), num_salts)
    )
    replicated = other.join(hot_keys, on, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    join_keys = [*on, salt_col]
    num_partitions = get_num_partitions(facts.sparkSession)
    left, right = (
        side.drop(num_salts_col).repartition(num_partitions, *join_keys)
        for side in (salted, replicated)
    )
    return left.join(right.hint("merge"), join_keys, how).drop(salt_col)


def overlap_join(
    facts: DataFrame,
    fact_extent: Rectangle,
    areas: DataFrame,
    area_extent: Rectangle,
    zoom: int,
) -> DataFrame:
    """Spatially join rows whose extents (in metres) intersect, using an equi-join on the tiles at ``zoom``.

    Two extents may share many tiles. A pair is emitted only for the north-westernmost one, so the result
    needs no deduplication.
    """
    join_keys = ["join_tx", "join_ty"]
    candidates = lookup_join(
        _explode_to_tiles(facts, fact_extent, zoom, "fact"),
        _explode_to_tiles(areas, area_extent, zoom, "area"),
        join_keys,
    )
    return (
        candidates.filter(
            "join_tx = greatest(fact_tx, area_tx) AND join_ty = greatest(fact_ty, area_ty)"
        )
        .filter(overlaps(fact_extent, area_extent))
        .drop(*join_keys, "fact_tx", "fact_ty", "area_tx", "area_ty")
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in bytes in a broadcast row. Nested values are measured as strings."""
    if isinstance(field.dataType, NumericType):
        return F.lit(8)
    return 8 + F.coalesce(
        F.octet_length(F.col(quoted(field.name)).cast("string")), F.lit(0)
    ).cast("long")


def _explode_to_tiles(
    df: DataFrame, extent: Rectangle, zoom: int, side: str
) -> DataFrame:
    tiles_per_side = grid.tiles_per_side(zoom)
    first_tx, first_ty = f"{side}_tx", f"{side}_ty"
    return (
        df.withColumns(
            {
                first_tx: grid.cell_x(extent.xmin, tiles_per_side),
                first_ty: grid.cell_y(extent.ymax, tiles_per_side),
            }
        )
        .withColumn(
            "join_tx",
            F.explode(F.sequence(first_tx, grid.cell_x(extent.xmax, tiles_per_side))),
        )
        .withColumn(
            "join_ty",
            F.explode(F.sequence(first_ty, grid.cell_y(extent.ymin, tiles_per_side))),
        )
    )
