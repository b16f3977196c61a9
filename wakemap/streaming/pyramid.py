"""A count pyramid updated incrementally as render runs produce base tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions.grid import TILE_SIZE
from wakemap.operators import pyramid
from wakemap.plans.merge import define_count_table
from wakemap.sources.cells import get_valid_cells
from wakemap.sources.ledger import Commit, TableSpec, hash_partition_by
from wakemap.streaming import schemas
from wakemap.streaming.live_table import LiveTable

_TILE_KEYS = ["zoom", "tx", "ty"]


class LivePyramid(LiveTable):
    """Maintains hit counts per zoom, pixel and category. Sums are order-independent, so each batch adds its own pyramid."""

    schema = schemas.CELLS_SCHEMA

    def __init__(self, spark: SparkSession, path: str, base_zoom: int):
        changes = TableSpec(hash_partition_by("batch_id", *_TILE_KEYS))
        super().__init__(
            spark,
            path,
            {"zoom": base_zoom},
            counts=define_count_table(TILE_SIZE, "zoom"),
            changed_tiles=changes,
        )
        self.base_zoom = base_zoom

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_valid_cells(stream, self.base_zoom).select(
            "gx", "gy", "category", "hits"
        )

    def update(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        base_counts = batch.groupBy("gx", "gy", "category").agg(
            F.sum("hits").alias("hits")
        )
        delta = commit.add(
            "counts",
            pyramid.levels(
                base_counts, self.base_zoom, range(self.base_zoom + 1), "category"
            ),
        )
        commit.add(
            "changed_tiles",
            delta.select(
                F.lit(batch_id).cast("long").alias("batch_id"), *_TILE_KEYS
            ).distinct(),
        )

    def read(self) -> DataFrame:
        return self.ledger.snapshot().read("counts")

    def changed_tiles(self) -> DataFrame:
        """Return the tiles changed by each ``batch_id``, whose images need to be re-rendered."""
        return self.ledger.snapshot().read("changed_tiles")
