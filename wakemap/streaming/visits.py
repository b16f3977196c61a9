"""Incremental sessionisation of position reports into vessel visits to map regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions import clock
from wakemap.operators.fixes import filter_valid_reports
from wakemap.operators.visits import merge_visits, build_partial_visits, sightings
from wakemap.sources.ledger import Commit, TableSpec, hash_partition_by, merge_by_sum
from wakemap.sources.touched import get_affected_days
from wakemap.streaming import schemas
from wakemap.streaming.live_table import LiveTable

_REPORTS_TABLE = TableSpec(
    hash_partition_by("reported_at"), lambda df: df.distinct(), day_of="reported_at"
)
_VISITS_TABLE = TableSpec(
    hash_partition_by("first_day"), merge_by_sum("weight"), day_of="last_seen"
)


class RegionVisits(LiveTable):
    """Maintains ``first_seen``, ``last_seen`` and ``sightings`` for every visit, including ongoing ones.

    Each visit is stored as one partial visit per day and merged on read. New sightings are merged with the same day's
    partial visits, which are retracted with weight -1. A report can therefore extend a visit or merge two without reading
    later days, however late it arrives. Stored reports are used only for deduplication.
    """

    schema = schemas.REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, path: str, regions: DataFrame):
        super().__init__(spark, path, reports=_REPORTS_TABLE, visits=_VISITS_TABLE)
        self.regions = regions

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_reports(stream).select(
            "vessel_id", "reported_at", "lon", "lat"
        )

    def update(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        new_reports = commit.add("reports", batch)
        affected_days = get_affected_days(new_reports, "reported_at")
        stored_reports = commit.before.rows(
            "reports", like=new_reports, days=affected_days
        )
        existing_sightings = sightings(
            stored_reports.join(new_reports, ["vessel_id", "reported_at"], "semi"),
            self.regions,
        )
        new_sightings = sightings(new_reports, self.regions).join(
            existing_sightings, existing_sightings.columns, "anti"
        )

        new_visits = _with_weight(build_partial_visits(new_sightings), 1)
        stored_visits = commit.before.rows(
            "visits", like=new_visits, days=affected_days
        )
        affected_visits = _VISITS_TABLE.fold(
            stored_visits.join(
                new_reports.select("vessel_id").distinct(), "vessel_id", "semi"
            )
        )
        merged_visits = merge_visits(
            new_visits.unionByName(affected_visits), "first_day"
        )
        commit.add(
            "visits",
            _VISITS_TABLE.fold(
                _with_weight(merged_visits, 1).unionByName(
                    _with_weight(affected_visits, -1)
                )
            ),
        )

    def read(self) -> DataFrame:
        return merge_visits(self.ledger.snapshot().read("visits"))


def _with_weight(visits: DataFrame, weight: int) -> DataFrame:
    first_day = clock.time_bucket_index("first_seen", clock.SECONDS_PER_DAY)
    return visits.withColumns(
        {"weight": F.lit(weight).cast("long"), "first_day": first_day}
    )
