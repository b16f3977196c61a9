"""Remove spurious segments caused by position glitches and antimeridian crossings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SEGMENT_M = 50_000


def find_jumps(
    ground_segments: DataFrame, track_key: str, max_length_m: float = MAX_SEGMENT_M
) -> DataFrame:
    """Return segments that are implausibly long (over ``max_length_m``) or that cross the antimeridian."""
    crosses_antimeridian = F.abs(F.col("lon1") - F.col("lon0")) > 180
    jumps = ground_segments.filter(
        (F.col("ground_m") > max_length_m) | crosses_antimeridian
    )
    return jumps.select(
        track_key, "line_no", "segment_no", "lon0", "lat0", "lon1", "lat1", "ground_m"
    )


def split_at_jumps(segments: DataFrame, jumps: DataFrame, track_key: str) -> DataFrame:
    """Drop the segments listed in ``jumps`` and mark the segment after each jump as the start of a new line.

    Jumps are rare. If ``jumps`` is materialised and Spark estimates it to be small enough, it is broadcast
    and the segments are not shuffled.
    """
    join_keys = [track_key, "line_no", "segment_no"]
    jump_and_successor = (
        "stack(2, segment_no, true, segment_no + 1, false) AS (segment_no, is_jump)"
    )
    flagged = jumps.selectExpr(track_key, "line_no", jump_and_successor)
    jump_flags = flagged.groupBy(*join_keys).agg(F.bool_or("is_jump").alias("is_jump"))
    valid_segments = segments.join(jump_flags, join_keys, "left").filter(
        "is_jump IS NOT TRUE"
    )
    return valid_segments.withColumn(
        "opens_line", F.expr("opens_line OR is_jump IS NOT NULL")
    ).drop("is_jump")
