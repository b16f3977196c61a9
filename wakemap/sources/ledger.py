"""A transaction log for updating multiple Parquet tables in atomic commits.

    log/00000007.json     the parts that make up version 7 and the batches applied so far
    parts/ID/TABLE/       the rows one commit added to one table, optionally partitioned by day

A commit writes only its changes, so its cost scales with the batch size rather than the table history.
It becomes visible when its log entry is created: a job that fails midway leaves the previous version
readable, and a batch already recorded in the log is skipped. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakemap.functions import clock
from wakemap.sources import files
from wakemap.sources.scratch import short_lived_tables
from wakemap.sources.tables import clustered, read_paths, write_table
from wakemap.sources.touched import bloom_filter_options

PARTS_PER_MERGE = 8
# Number of commits for which a part stays readable after compaction replaces it.
RETAINED_COMMITS = 64

# Small Parquet pages let a filter on a sorted key skip nearly all non-matching rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's write layout (``arrange``) and its logic for merging commits into the current state (``fold``).

    Set either ``day_of`` to partition by the UTC day of that timestamp column, which enables partition pruning, or
    ``key`` to write a Bloom filter for lookups on that column.
    """

    arrange: Transform
    fold: Transform = lambda df: df
    day_of: str | None = None
    key: str | None = None


def range_partition_by(*keys: str) -> Transform:
    """Return a transform that range-partitions and sorts by ``keys``, so filters on the first skip files and pages."""
    return lambda df: df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def hash_partition_by(*keys: str) -> Transform:
    """Return a transform that clusters rows by ``keys`` into evenly sized files."""
    return lambda df: clustered(df, list(keys))


def merge_by_sum(*sum_cols: str) -> Transform:
    """Return a transform that sums ``sum_cols``, grouped by all other columns, and drops rows whose sums are all 0."""

    def merge(df: DataFrame) -> DataFrame:
        group_cols = [name for name in df.columns if name not in sum_cols]
        totals_df = df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in sum_cols))

    return merge


class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, TableSpec],
        entry: dict,
    ):
        self.spark = spark
        self.path = path
        self.tables = tables
        self.entry = entry

    def read(self, table: str) -> DataFrame:
        """Read a table's current state, merging its rows across commits."""
        return self.tables[table].fold(self.rows(table))

    def rows(
        self,
        table: str,
        like: DataFrame | None = None,
        days: Container[int] | None = None,
    ) -> DataFrame:
        """Read a table's committed rows without merging them, optionally limited to the partitions in ``days``.

        A table with no commits is returned as an empty DataFrame with the schema of ``like``.
        """
        part_ids = (
            part["id"] for part in self.entry["parts"] if table in part["tables"]
        )
        paths = [f"{self.path}/parts/{part_id}/{table}" for part_id in part_ids]
        if self.tables[table].day_of:
            partition_paths = (
                f"{path}/{name}"
                for path in paths
                for name in files.list_names(self.spark, path)
            )
            paths = [
                path
                for path in partition_paths
                if days is None or int(path.rpartition("=")[2]) in days
            ]
        return read_paths(self.spark, self.schema_of(table, like), paths)

    def schema_of(self, table: str, like: DataFrame | None = None) -> StructType:
        """Return the schema set by the table's first commit, falling back to the schema of ``like``."""
        if table in self.entry["schemas"]:
            return StructType.fromJson(self.entry["schemas"][table])
        if like is None:
            raise FileNotFoundError(
                f"nothing has been committed to {table} in {self.path}"
            )
        return like.schema


class Commit:
    """Pending changes staged on top of the snapshot ``before``."""

    def __init__(self, before: Snapshot):
        self.before = before
        self.id = uuid.uuid4().hex
        self.schemas: dict[str, dict] = {}

    def add(self, table: str, df: DataFrame) -> DataFrame:
        """Write this commit's rows for a table and return the written data."""
        output_df = self.before.tables[table].arrange(df)
        actual_types, expected_types = map(
            _get_column_types,
            (output_df.schema, self.before.schema_of(table, like=output_df)),
        )
        if actual_types != expected_types:
            raise ValueError(
                f"{table} in {self.before.path} has the columns {expected_types}, not {actual_types}"
            )
        self.schemas[table] = output_df.schema.jsonValue()
        path = f"{self.before.path}/parts/{self.id}/{table}"
        if time_col := self.before.tables[table].day_of:
            return write_table(
                output_df.withColumn(
                    "day", clock.time_bucket_index(time_col, clock.SECONDS_PER_DAY)
                ),
                path,
                "day",
            ).drop("day")
        key = self.before.tables[table].key
        return write_table(
            output_df,
            path,
            **(bloom_filter_options(key) if key else _SMALL_PAGE_OPTIONS),
        )

    def as_part(self, tier: int) -> dict:
        return {"id": self.id, "tier": tier, "tables": list(self.schemas)}


class Ledger:
    """A directory of tables and their transaction log."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        parts_per_merge: int = PARTS_PER_MERGE,
        **tables: TableSpec,
    ):
        self.spark = spark
        self.path = path
        self.tables = tables
        self.parts_per_merge = parts_per_merge
        self._version = 0
        self._last_needed: dict[str, int] = {}

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        self._find_latest_version()
        if not self._version:
            return self._snapshot_of({"parts": [], "schemas": {}, "applied": {}})
        return self._snapshot_of(
            files.read_json(self.spark, self._entry_path(self._version))
        )

    def apply(
        self, source: str, sequence: int, update_fn: Callable[[Commit], None]
    ) -> bool:
        """Commit the changes staged by ``update_fn``, unless ``source`` has already been applied up to ``sequence``.

        Returns whether a commit was made.
        """
        before = self.snapshot()
        entry_path = self._entry_path(self._version + 1)
        if before.entry["applied"].get(source, -1) >= sequence:
            return False
        commit = self._new_commit(before)
        with short_lived_tables(self.spark):
            update_fn(commit)
        entry = {
            "parts": [*before.entry["parts"], commit.as_part(tier=0)],
            "schemas": {**before.entry["schemas"], **commit.schemas},
            "applied": {**before.entry["applied"], source: sequence},
        }
        entry = self._compacted(entry)
        files.create_json_atomic(self.spark, entry_path, entry)
        self._remove_unneeded(entry)
        return True

    def _new_commit(self, before: Snapshot) -> Commit:
        commit = Commit(before)
        self._last_needed[commit.id] = self._version
        return commit

    def _remove_unneeded(self, entry: dict) -> None:
        """Delete superseded or uncommitted parts created by this writer once their retention period expires."""
        active_part_ids = {part["id"] for part in entry["parts"]}
        for part_id, version in list(self._last_needed.items()):
            if part_id in active_part_ids:
                self._last_needed[part_id] = self._version
            elif version + RETAINED_COMMITS <= self._version:
                files.remove_temp_folder(self.spark, f"{self.path}/parts/{part_id}")
                del self._last_needed[part_id]

    def _find_latest_version(self) -> None:
        """Find the latest version by exponential search. Versions are contiguous, so the log need not be listed."""
        step = 1
        while step:
            if files.exists(self.spark, self._entry_path(self._version + step)):
                self._version, step = self._version + step, step * 2
            else:
                step //= 2

    def _compacted(self, entry: dict) -> dict:
        """Run tiered compaction, merging the newest parts whenever ``parts_per_merge`` of them share a tier.

        This keeps both the number of parts read and the number of rewrites per row logarithmic.
        """
        older = entry["parts"][: -self.parts_per_merge]
        newest = entry["parts"][-self.parts_per_merge :]
        if (
            len(newest) < self.parts_per_merge
            or newest[0]["tier"] != newest[-1]["tier"]
        ):
            return entry
        compaction = self._new_commit(self._snapshot_of({**entry, "parts": newest}))
        for table in entry["schemas"]:
            compaction.add(table, compaction.before.read(table))
        return self._compacted(
            {**entry, "parts": [*older, compaction.as_part(newest[0]["tier"] + 1)]}
        )

    def _snapshot_of(self, entry: dict) -> Snapshot:
        return Snapshot(self.spark, self.path, self.tables, entry)

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/log/{version:08}.json"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
