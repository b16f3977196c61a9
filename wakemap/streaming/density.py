"""A density map updated incrementally from new and corrected tracks."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from wakemap.canvas import Canvas
from wakemap.functions.columns import label_to_category
from wakemap.operators.tracks import GEOMETRY
from wakemap.operators.versions import VERSION_ORDER, compute_replacement_delta
from wakemap.plans.merge import TRACK_TABLES, define_count_table, upsert_tracks
from wakemap.sources.ledger import Commit
from wakemap.sources.tables import rebalance_scan
from wakemap.sources.tracks import to_tracks
from wakemap.streaming import schemas
from wakemap.streaming.live_table import LiveTable


class LiveDensity(LiveTable):
    """Maintains hit counts per pixel and category for the latest version of each track.

    Each batch adds the hits of its new versions and subtracts those of the versions they replace. Other tracks are
    not rasterised again.
    """

    schema = schemas.TRACKS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        canvas: Canvas,
        category_column: str = "vessel_group",
    ):
        super().__init__(
            spark,
            path,
            asdict(canvas),
            counts=define_count_table(canvas.tile_size),
            **TRACK_TABLES
        )
        self.canvas = canvas
        self.category_column = category_column

    def prepare(self, stream: DataFrame) -> DataFrame:
        category = label_to_category(self.category_column).alias("category")
        return to_tracks(stream).select("track_id", *VERSION_ORDER, category, GEOMETRY)

    def update(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        added, replaced = upsert_tracks(commit, batch)
        commit.add(
            "counts",
            compute_replacement_delta(
                rebalance_scan(added), replaced, self.canvas, "category"
            ),
        )

    def read(self) -> DataFrame:
        return (
            self.ledger.snapshot().read("counts").select("gx", "gy", "category", "hits")
        )
