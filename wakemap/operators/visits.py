"""Sessionise position reports into visits: periods in which a vessel repeatedly reports from a region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.functions import clock
from wakemap.operators.fixes import MAX_GAP_S, filter_valid_reports
from wakemap.operators.regions import join_points_to_regions

VISITOR_KEY = ["region_id", "vessel_id"]


def sightings(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the distinct timestamps at which each vessel reported from within each region."""
    positions = filter_valid_reports(reports).select(
        "vessel_id", "reported_at", "lon", "lat"
    )
    return (
        join_points_to_regions(positions, regions)
        .select(*VISITOR_KEY, "reported_at")
        .distinct()
    )


def build_partial_visits(sightings: DataFrame) -> DataFrame:
    """Pre-aggregate sightings into time buckets of ``MAX_GAP_S``, within which they must belong to the same visit.

    This leaves at most 48 rows per vessel, region and day for ``merge_visits`` to sort.
    """
    intervals = sightings.selectExpr(
        "*", "reported_at AS first_seen", "reported_at AS last_seen", "1 AS sightings"
    )
    return _aggregate_visits(
        intervals, clock.time_bucket_index("reported_at", MAX_GAP_S)
    )


def merge_visits(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge complete or partial visits that match on ``group_cols`` and overlap or are at most ``MAX_GAP_S`` apart."""
    window = Window.partitionBy(*VISITOR_KEY, *group_cols).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "is_arrival", ~clock.within(previous_end, "first_seen", MAX_GAP_S)
    )
    return _aggregate_visits(
        flagged, F.count_if("is_arrival").over(window), *group_cols
    )


def _aggregate_visits(
    intervals: DataFrame, visit_id: Column, *group_cols: str
) -> DataFrame:
    return (
        intervals.withColumn("visit", visit_id)
        .groupBy(*VISITOR_KEY, *group_cols, "visit")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .drop("visit")
    )
