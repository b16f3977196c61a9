"""A run folder: everything that one render and its post-processing produce.

metadata.json        when, from what and with which settings the run was made
counts/              the count store
tiles/               each finished tile with its statistics and georeference
png/Z/X/Y.png        map images, listed in the table png_index/
tiff/tile_Z_X_Y.tif  band rasters, listed in the table tiff_index/
zarr/zoom_Z.zarr     a level as one chunked array
mosaic.tif           all levels as one Cloud Optimized GeoTIFF
editions/            what each delivery has changed since the run was published
"""

import itertools
import sys
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.functions import grid
from wakemap.operators.tiles import with_georeference
from wakemap.sources import files
from wakemap.sources.count_store import CountStore, get_band_columns, get_value_column
from wakemap.sources.tables import write_table

TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


class RunFolder:
    """Read and write access to the outputs of an existing run."""

    def __init__(self, spark: SparkSession, path: str):
        if not files.exists(spark, f"{path}/metadata.json"):
            raise FileNotFoundError(f"{path} is not a run folder")
        self.spark = spark
        self.path = path
        self.record = files.read_json(spark, f"{path}/metadata.json")
        tile_size = self.record["config"]["visualization"].get(
            "tile_size", grid.TILE_SIZE
        )
        self.counts = CountStore(spark, f"{path}/counts", tile_size)

    @classmethod
    def create(
        cls, spark: SparkSession, output_dir: str, input_file: str, config: dict
    ) -> "RunFolder":
        """Create a run in a new timestamped folder under ``output_dir``."""
        record = _build_run_record(spark, input_file, config, attempt=1)
        base_path = f"{output_dir}/run_{record['timestamp']}"
        candidates = itertools.chain(
            [base_path], (f"{base_path}_{suffix}" for suffix in itertools.count(2))
        )
        path = next(
            candidate for candidate in candidates if not files.exists(spark, candidate)
        )
        files.create_json_atomic(spark, f"{path}/metadata.json", record)
        return cls(spark, path)

    def record_new_attempt(self, config: dict) -> None:
        """Rewrite the run record for a resumed run."""
        self.refuse_if_published()
        self.record = _build_run_record(
            self.spark, self.record["input_file"], config, self.record["attempt"] + 1
        )
        files.replace_json_atomic(self.spark, f"{self.path}/metadata.json", self.record)

    def finished_areas(self, zoom: int) -> list[Canvas]:
        """Return the fully rendered map areas, including their tiles with no traffic."""
        return [
            Canvas(**commit["canvas"]) for commit in self.counts.committed_strips(zoom)
        ]

    def write_area(self, canvas: Canvas, strip_index: int, pixels: DataFrame) -> None:
        """Write one area's pixels and tile statistics, overwriting any incomplete attempt at the same strip."""
        written_df = self.counts.write_strip(pixels, canvas.zoom, strip_index)
        metadata_columns = {
            "zoom": F.lit(canvas.zoom),
            "attempt": F.lit(self.record["attempt"]),
        }
        tiles = with_georeference(
            _summarise_tiles(written_df).withColumns(metadata_columns), canvas.tile_size
        )
        write_table(tiles, self._tiles_folder(strip_index), replace=True)

    def commit_area(self, canvas: Canvas, strip_index: int) -> None:
        """Mark a written area as complete. Areas are committed in ``strip_index`` order."""
        self.counts.commit_strip(
            canvas.zoom,
            strip_index,
            {"canvas": asdict(canvas), "attempt": self.record["attempt"]},
        )

    def finished_tiles(self) -> DataFrame:
        """Return the run's manifest: all completed tiles that contain traffic."""
        num_strips = len(
            self.finished_areas(self.record["config"]["visualization"]["zoom"])
        )
        return self.spark.read.parquet(*map(self._tiles_folder, range(num_strips)))

    def edition_folder(self, edition: int) -> str:
        return f"{self.path}/editions/{edition:05}"

    def is_published(self, edition: int = 0) -> bool:
        """Return whether the given edition has been published for this run."""
        return files.exists(self.spark, f"{self.edition_folder(edition)}/_applied.json")

    def refuse_if_published(self) -> None:
        """Raise if the run is published. Editions reference the run's counts, so those must not change."""
        if self.is_published():
            raise ValueError(
                f"{self.path} is published; republish it, or import its edition's counts into a new run"
            )

    def _tiles_folder(self, strip_index: int) -> str:
        return f"{self.path}/tiles/strip-{strip_index:05}"


def _summarise_tiles(pixels: DataFrame) -> DataFrame:
    value_col = get_value_column(pixels)
    band_stats = pixels.groupBy("tx", "ty", *get_band_columns(pixels)).agg(
        F.sum(value_col).alias("sum"), F.max(value_col).alias("max")
    )
    return band_stats.groupBy("tx", "ty").agg(
        F.count("*").cast("int").alias("bands"),
        F.sum("sum").alias("value_sum"),
        F.max("max").alias("value_max"),
    )


def _build_run_record(
    spark: SparkSession, input_file: str, config: dict, attempt: int
) -> dict:
    return {
        "timestamp": datetime.now(UTC).strftime(TIMESTAMP_FORMAT),
        "input_file": input_file,
        "config": config,
        "scheduler": spark.sparkContext.master,
        "command": " ".join(sys.argv),
        "attempt": attempt,
    }
