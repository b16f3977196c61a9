"""A line-density map built directly from the position report stream."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.functions import clock
from wakemap.operators.fixes import (
    MAX_GAP_S,
    fixes,
    build_line_segments,
    filter_valid_reports,
)
from wakemap.operators.raster import count_net_hits
from wakemap.plans.merge import define_count_table
from wakemap.sources.ledger import Commit, TableSpec, hash_partition_by
from wakemap.sources.touched import get_affected_days
from wakemap.streaming import schemas
from wakemap.streaming.live_table import LiveTable

# A new fix affects the segments of its neighbours within MAX_GAP_S, which in turn depend on their own neighbours.
_CONTEXT_GAPS = 2


class LiveLines(LiveTable):
    """Maintains hit counts per pixel for the line segments between each vessel's consecutive fixes.

    Each batch reads the stored fixes close in time to its own, subtracts the segments built from those alone
    and adds the segments built from stored and new fixes combined. Unchanged segments cancel out, and a
    late-arriving fix is inserted into its line in event-time order.
    """

    schema = schemas.REPORTS_SCHEMA

    def __init__(self, spark: SparkSession, path: str, canvas: Canvas):
        fixes_spec = TableSpec(
            hash_partition_by("reported_at"), fixes, day_of="reported_at"
        )
        super().__init__(
            spark,
            path,
            asdict(canvas),
            fixes=fixes_spec,
            counts=define_count_table(canvas.tile_size),
        )
        self.canvas = canvas

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_reports(stream).select(
            "report_id", "vessel_id", "reported_at", "lon", "lat"
        )

    def update(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        new_fixes = commit.add("fixes", fixes(batch))
        time_bucket = clock.time_bucket_index("reported_at", MAX_GAP_S)
        nearby_buckets = F.explode(
            F.sequence(time_bucket - _CONTEXT_GAPS, time_bucket + _CONTEXT_GAPS)
        ).alias("slot")
        affected_days = get_affected_days(
            new_fixes, "reported_at", (_CONTEXT_GAPS + 1) * MAX_GAP_S
        )
        context_fixes = (
            commit.before.rows("fixes", like=new_fixes, days=affected_days)
            .withColumn("slot", time_bucket)
            .join(
                new_fixes.select("vessel_id", nearby_buckets).distinct(),
                ["vessel_id", "slot"],
                "semi",
            )
            .select(*new_fixes.columns, F.explode(F.lit([-1, 1])).alias("weight"))
        )
        weighted_fixes = fixes(
            context_fixes.unionByName(new_fixes.withColumn("weight", F.lit(1))),
            per=("weight",),
        )
        commit.add(
            "counts",
            count_net_hits(
                build_line_segments(weighted_fixes, per=("weight",)), self.canvas
            ),
        )

    def read(self) -> DataFrame:
        return self.ledger.snapshot().read("counts").select("gx", "gy", "hits")
