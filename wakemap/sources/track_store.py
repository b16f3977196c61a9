"""The track store: validated tracks in Web Mercator, spatially clustered into files.

    store.json                   CRS, schema, and whether the last write completed
    rows/outcome=stored/         valid tracks with all attributes and their measures, as GeoParquet
    rows/outcome=quarantined/    invalid rows with their rejection reason and original bytes
    extents/                     the extent of each file of valid tracks

Streaming writes add a batch-N subfolder to each of the three folders, and store.json counts the committed batches.
"""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wakemap.functions import planar, shapes
from wakemap.functions.mercator import Crs
from wakemap.functions.planar import Rectangle
from wakemap.operators.joins import lookup_join
from wakemap.operators.layout import (
    partition_by_curve,
    curve_position,
    aggregate_extents,
)
from wakemap.operators.tracks import GEOMETRY, reproject_tracks, with_crs
from wakemap.sources import files
from wakemap.sources.geoparquet import (
    EXTENTS_SCHEMA,
    UNPACKED_GEOMETRY,
    prepare_for_wkb,
    read_declarations,
    write_partitions,
)
from wakemap.sources.scratch import materialise, short_lived_tables
from wakemap.sources.tables import read_paths, write_table

log = logging.getLogger(__name__)

# If an area overlaps more files than this, scan the whole folder and rely on Parquet statistics to skip the rest.
MAX_NAMED_FILES = 2048


class TrackStore:
    """A folder of preprocessed tracks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.data_set = f"{path}/rows/outcome=stored"

    def exists(self) -> bool:
        """Return whether the folder is a track store, even an incomplete one."""
        return files.exists(self.spark, f"{self.path}/store.json")

    def write(
        self,
        *track_sets: DataFrame,
        file_count: int | None = None,
        rejected: Iterable[DataFrame] = (),
    ) -> None:
        """Validate, reproject and sort track DataFrames in any CRS and encoding, then overwrite the store with them.

        Files are range-partitioned along the Z-order curve and sized by Spark unless ``file_count`` is given.
        Previously ``rejected`` rows, which have a ``reason``, are added to the quarantine.
        """
        track_sets = track_sets or [
            with_crs(read_paths(self.spark, f"{GEOMETRY} binary", []), Crs.MERCATOR)
        ]
        validated_dfs = [*map(_with_outcome, track_sets)]
        validated_dfs += [
            df.drop(*shapes.MEASURES).withColumn("outcome", F.lit("quarantined"))
            for df in rejected
        ]
        df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), validated_dfs
        )
        self._describe(df.drop(UNPACKED_GEOMETRY), complete=False)
        # Computing range boundaries takes an extra pass, so materialise to avoid decoding every geometry twice.
        df = materialise(df, "projected-tracks")
        write_table(
            df.filter("outcome = 'quarantined'").drop(UNPACKED_GEOMETRY),
            f"{self.path}/rows",
            "outcome",
            replace=True,
        )

        sorted_df = partition_by_curve(
            _drop_outcome_columns(df.filter("outcome = 'stored'")),
            curve_position(),
            file_count,
        )
        write_table(
            write_partitions(sorted_df, self.data_set),
            f"{self.path}/extents",
            replace=True,
        )
        self._describe(df.drop(UNPACKED_GEOMETRY), complete=True)

    def append_stream(self, tracks: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once, to either the tracks or the quarantine."""
        df = _with_outcome(tracks)
        if not self.exists():
            self._describe(df.drop(UNPACKED_GEOMETRY), complete=True, batches=0)
        elif "batches" not in self._description():
            raise ValueError(
                f"{self.path} was written in one batch; appending a stream would hide those tracks"
            )
        return df.writeStream.option(
            "checkpointLocation", f"{self.path}/progress"
        ).foreachBatch(self._append)

    def tracks(self, near: Rectangle | None = None) -> DataFrame:
        """Read the stored tracks, optionally only those whose extent overlaps ``near``, pruning files by extent."""
        if near is None:
            return _drop_outcome_columns(self._rows("stored"))
        overlap_filter = planar.overlaps(Rectangle(), near)
        file_names = [
            row.file
            for row in self.extents()
            .filter(overlap_filter)
            .select("file")
            .take(MAX_NAMED_FILES + 1)
        ]
        if len(file_names) > MAX_NAMED_FILES:
            return self.tracks().filter(overlap_filter)
        paths = [f"{self.data_set}/{name}" for name in file_names]
        return _drop_outcome_columns(
            read_paths(self.spark, self._schema(), paths).filter(overlap_filter)
        )

    def tracks_with_footers(self) -> DataFrame:
        """Read the stored tracks with their ``file_path`` and that file's GeoParquet footer metadata."""
        files.make_folder(self.spark, self.data_set)
        tracks = _drop_outcome_columns(
            self._rows("stored").withColumn("file_path", F.col("_metadata.file_path"))
        )
        return lookup_join(
            tracks, read_declarations(self.spark, [self.data_set]), ["file_path"]
        )

    def quarantine(self) -> DataFrame:
        """Read the invalid rows, with ``reason`` and ``rejected_shape``."""
        return self._rows("quarantined").drop("outcome", GEOMETRY, *shapes.MEASURES)

    def extents(self) -> DataFrame:
        """Read the extent of each track file, or compute it from the tracks' extent columns if none was recorded."""
        if "batches" in self._description() or files.exists(
            self.spark, f"{self.path}/extents/_SUCCESS"
        ):
            return read_paths(
                self.spark, EXTENTS_SCHEMA, self._finished_parts(f"{self.path}/extents")
            )
        log.warning("%s records no file extents; working them out", self.path)
        return self._measure_extents()

    def _measure_extents(self) -> DataFrame:
        return aggregate_extents(
            self._rows("stored"), F.col("_metadata.file_name").alias("file")
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._description()["batches"]:
            return
        batch_name = _format_batch_name(batch_id)
        with short_lived_tables(self.spark):
            batch_df = materialise(batch_df, "projected-tracks")
            invalid_df = batch_df.filter("outcome = 'quarantined'").drop(
                "outcome", UNPACKED_GEOMETRY
            )
            write_table(
                invalid_df,
                f"{self.path}/rows/outcome=quarantined/{batch_name}",
                replace=True,
            )
            if files.exists(self.spark, f"{self.data_set}/{batch_name}"):
                # Clear the output of an interrupted attempt by overwriting it with an empty partitioned table.
                write_table(
                    batch_df.limit(0),
                    f"{self.data_set}/{batch_name}",
                    "outcome",
                    replace=True,
                )
            sorted_df = partition_by_curve(
                _drop_outcome_columns(batch_df.filter("outcome = 'stored'")),
                curve_position(),
            )
            extents = write_partitions(
                sorted_df, self.data_set, stem=f"{batch_name}/part"
            )
            write_table(extents, f"{self.path}/extents/{batch_name}", replace=True)
        files.make_folder(self.spark, f"{self.data_set}/{batch_name}")
        self._describe(
            batch_df.drop(UNPACKED_GEOMETRY), complete=True, batches=batch_id + 1
        )

    def _rows(self, outcome: str) -> DataFrame:
        if "batches" not in self._description():
            return read_paths(self.spark, self._schema(), [f"{self.path}/rows"]).filter(
                F.col("outcome") == outcome
            )
        return read_paths(
            self.spark,
            self._schema(),
            self._finished_parts(f"{self.path}/rows/outcome={outcome}"),
        )

    def _finished_parts(self, folder: str) -> list[str]:
        num_batches = self._description().get("batches")
        return (
            [folder]
            if num_batches is None
            else [
                f"{folder}/{_format_batch_name(batch_id)}"
                for batch_id in range(num_batches)
            ]
        )

    def _describe(self, df: DataFrame, **state: bool | int) -> None:
        if not self.exists() and files.list_names(self.spark, self.path):
            raise FileExistsError(f"{self.path} is neither empty nor a track store")
        metadata = {"crs": Crs.MERCATOR.value, **state, "schema": df.schema.jsonValue()}
        files.replace_json_atomic(self.spark, f"{self.path}/store.json", metadata)

    def _description(self) -> dict:
        metadata = files.read_json(self.spark, f"{self.path}/store.json")
        if not metadata["complete"]:
            raise ValueError(
                f"the preprocess job that writes {self.path} has not finished"
            )
        return metadata

    def _schema(self) -> StructType:
        return StructType.fromJson(self._description()["schema"])


def _format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:08}"


def _with_outcome(tracks: DataFrame) -> DataFrame:
    outcome = F.expr("if(reason IS NULL, 'stored', 'quarantined')")
    return prepare_for_wkb(reproject_tracks(tracks)).withColumn("outcome", outcome)


def _drop_outcome_columns(df: DataFrame) -> DataFrame:
    return df.drop("outcome", "reason", "rejected_shape")
