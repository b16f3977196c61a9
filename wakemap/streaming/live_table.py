"""Base classes for the streaming jobs.

Reports can arrive days late and must not be dropped, so a watermark cannot be used to evict state from Spark's
state store. The jobs keep their state in ledger tables instead. Each micro-batch reads only the affected days or
key ranges, and commits state and output atomically under its batch ID, which makes replays idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wakemap.sources import files
from wakemap.sources.ledger import Commit, Ledger, TableSpec


class StreamingJob(ABC):
    """A job that incrementally updates an output directory from a stream with a declared ``schema``."""

    schema: str

    @abstractmethod
    def follow(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that resumes from the job's checkpoint. The caller sets the trigger and starts the query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed batch."""


class LiveTable(StreamingJob):
    """A job that stores its state and output in ledger tables. Its ``settings`` cannot change once it has started."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: dict | None = None,
        **tables: TableSpec,
    ):
        self.ledger = Ledger(spark, path, **tables)
        self.settings = {"tables": sorted(tables), **(settings or {})}

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations in the streaming plan, where filters and projections are pushed down to the scan."""

    @abstractmethod
    def update(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        """Add the changes from a prepared batch to the commit."""

    def follow(self, stream: DataFrame) -> DataStreamWriter:
        self._hold_to_first_settings()
        writer = self.prepare(stream).writeStream.option(
            "checkpointLocation", f"{self.ledger.path}/progress"
        )
        return writer.foreachBatch(self.apply_batch)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a prepared batch, skipping it if it has already been committed."""
        self.ledger.apply(
            "stream", batch_id, lambda commit: self.update(commit, batch, batch_id)
        )

    def _hold_to_first_settings(self) -> None:
        spark = self.ledger.spark
        path = f"{self.ledger.path}/settings.json"
        if not files.exists(spark, path):
            files.create_json_atomic(spark, path, self.settings)
        elif (saved_settings := files.read_json(spark, path)) != self.settings:
            raise ValueError(
                f"{self.ledger.path} was started with {saved_settings} and cannot go on with {self.settings}"
            )
