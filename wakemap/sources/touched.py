"""Collect the days and keys affected by a batch as literals, for data skipping when reading large state tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.functions import clock

MAX_RANGES = 64
MAX_LISTED_KEYS = 20_000
ROWS_PER_GROUP = 1000

_CELL_BITS = 14


def get_affected_days(batch_df: DataFrame, time: str, margin_s: int = 0) -> set[int]:
    """Return the UTC epoch days within ``margin_s`` seconds of any timestamp in the batch."""
    day_range = F.sequence(
        *(
            clock.time_bucket_index(time, clock.SECONDS_PER_DAY, offset)
            for offset in (-margin_s, margin_s)
        )
    )
    return {
        day for (day,) in batch_df.select(F.explode(day_range)).distinct().collect()
    }


def bloom_filter_options(key: str) -> dict[str, str]:
    """Return Parquet options for small row groups with a Bloom filter on ``key``.

    The false positive rate is low enough to look up many keys at once.
    """
    bloom_settings = {
        "enabled": "true",
        "expected.ndv": str(ROWS_PER_GROUP),
        "fpp": "1e-9",
    }
    options = {
        f"parquet.bloom.filter.{name}#{key}": value
        for name, value in bloom_settings.items()
    }
    return {**options, "parquet.block.row.count.limit": str(ROWS_PER_GROUP)}


def build_key_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a filter that matches all of the batch's integer keys, with few false positives.

    The key range is split at its largest gaps, so a few old keys among new ones do not select everything in between.
    With at most ``MAX_LISTED_KEYS`` keys, an IN predicate is added. A table written with ``bloom_filter_options`` then
    needs only its matching row groups read, however scattered the keys are.
    """
    keys_df = batch_df.select(key).dropna().distinct()
    sorted_keys = sorted(value for (value,) in keys_df.take(MAX_LISTED_KEYS + 1))
    if not sorted_keys:
        return F.lit(False)
    if len(sorted_keys) <= MAX_LISTED_KEYS:
        in_filter = F.expr(
            f"{key} IN ({', '.join(f'{value}L' for value in sorted_keys)})"
        )
        return _build_range_filter(key, list(zip(sorted_keys, sorted_keys))) & in_filter
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    bucket = F.shiftright(
        key, max(0, (max_key - min_key).bit_length() - _CELL_BITS)
    ).alias("cell")
    return _build_range_filter(
        key,
        sorted(
            keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).drop("cell").collect()
        ),
    )


def _build_range_filter(key: str, cells: list[tuple[int, int]]) -> Column:
    indices_by_gap = sorted(
        range(1, len(cells)), key=lambda i: cells[i - 1][1] - cells[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: MAX_RANGES - 1])]
    ranges = (
        (cells[start][0], cells[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(cells)])
    )
    return F.expr(
        " OR ".join(
            f"({key} >= {lower}L AND {key} <= {upper}L)" for lower, upper in ranges
        )
    )
