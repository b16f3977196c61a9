"""Hourly traffic aggregates per tile, by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions import clock, grid
from wakemap.operators.fixes import filter_valid_reports, with_pixel
from wakemap.sources.ledger import Commit, TableSpec, hash_partition_by, merge_by_sum
from wakemap.sources.touched import get_affected_days
from wakemap.streaming import schemas
from wakemap.streaming.live_table import LiveTable

LATE_THRESHOLD_S = 600

_PRESENCE_KEYS = ["hour_start", "tx", "ty", "vessel_id"]
_PRESENCE_TABLE = TableSpec(hash_partition_by("hour_start"), day_of="hour_start")
_HOURLY_TABLE = TableSpec(
    hash_partition_by("hour_start"), merge_by_sum("reports", "vessels", "late_reports")
)


class HourlyActivity(LiveTable):
    """Counts ``reports``, distinct ``vessels`` and ``late_reports`` per clock hour and tile.

    Reports are deduplicated by ``report_id``, and a late report updates its hour regardless of the delay. Each batch
    is compared only with stored reports for the same vessels, tiles and hours.
    """

    schema = schemas.REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, path: str, zoom: int):
        super().__init__(
            spark, path, {"zoom": zoom}, seen=_PRESENCE_TABLE, hourly=_HOURLY_TABLE
        )
        self.zoom = zoom

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_columns = {
            "hour_start": clock.time_bucket_start(
                "reported_at", clock.SECONDS_PER_HOUR
            ),
            "is_late": ~clock.within("reported_at", "received_at", LATE_THRESHOLD_S),
        }
        reports = with_pixel(filter_valid_reports(stream), self.zoom).withColumns(
            {**grid.pixel_to_tile(), **time_columns}
        )
        return reports.select("report_id", *_PRESENCE_KEYS, "is_late")

    def update(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        stored_reports = commit.before.rows(
            "seen", like=batch, days=get_affected_days(batch, "hour_start")
        )
        seen_reports = stored_reports.join(
            batch.select(*_PRESENCE_KEYS).distinct(), _PRESENCE_KEYS, "semi"
        )
        new_reports = commit.add(
            "seen", batch.distinct().join(seen_reports, "report_id", "anti")
        )

        combined = new_reports.withColumn("is_fresh", F.lit(True)).unionByName(
            seen_reports.withColumn("is_fresh", F.lit(False))
        )
        per_vessel = combined.groupBy(*_PRESENCE_KEYS).agg(
            F.count_if("is_fresh").alias("reports"),
            F.bool_and("is_fresh").cast("long").alias("vessels"),
            F.expr("count_if(is_fresh AND is_late) AS late_reports"),
        )
        commit.add("hourly", _HOURLY_TABLE.fold(per_vessel.drop("vessel_id")))

    def read(self) -> DataFrame:
        return self.ledger.snapshot().read("hourly")
