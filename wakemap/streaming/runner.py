"""Run a streaming job on a directory of incoming files, or backfill it from an archived table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakemap.sources import files
from wakemap.sources.deliveries import split_by_arrival
from wakemap.streaming.live_table import StreamingJob


def run_available_now(
    spark: SparkSession,
    job: StreamingJob,
    input_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Resume from the job's checkpoint, process the available Parquet files under ``input_dir``, and stop.

    ``files_per_batch`` splits a large backlog into multiple commits.
    """
    _build_stream_writer(spark, job, input_dir, files_per_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def start_stream(
    spark: SparkSession,
    job: StreamingJob,
    input_dir: str,
    trigger_interval: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the job in the background, polling for new files every ``trigger_interval`` (e.g. ``5 minutes``)."""
    return (
        _build_stream_writer(spark, job, input_dir, files_per_batch)
        .trigger(processingTime=trigger_interval)
        .start()
    )


def backfill(
    job: StreamingJob,
    df: DataFrame,
    arrival_column: str,
    work_dir: str,
    num_batches: int = 3,
) -> None:
    """Replay ``df`` through a job in batches ordered by ``arrival_column``, staging the files in ``work_dir``.

    The job stops after each batch and restarts from its checkpoint, as it would under a scheduler.
    """
    spark = df.sparkSession
    input_dir = f"{work_dir}/inbox"
    staged_paths = split_by_arrival(
        df, arrival_column, f"{work_dir}/waiting", num_batches
    )
    files.make_folder(spark, input_dir)
    for index, staged_path in enumerate(staged_paths):
        files.move(spark, staged_path, f"{input_dir}/{index:08}")
        run_available_now(spark, job, input_dir)


def _build_stream_writer(
    spark: SparkSession, job: StreamingJob, input_dir: str, files_per_batch: int | None
) -> DataStreamWriter:
    reader = spark.readStream.schema(job.schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return job.follow(reader.parquet(input_dir))
