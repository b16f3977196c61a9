"""Test that the number of rows scanned per batch stays roughly constant as history grows."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.shapes import line
from wakemap.canvas import Canvas
from wakemap.plans.merge import CurrentTracks
from wakemap.sources import touched
from wakemap.sources.tracks import to_tracks
from wakemap.streaming.activity import HourlyActivity
from wakemap.streaming.density import LiveDensity
from wakemap.streaming.lines import LiveLines
from wakemap.streaming.progress import RunProgress
from wakemap.streaming.visits import RegionVisits

ROWS_PER_DAY = 2000


def feed(spark: SparkSession, start: int, stop: int) -> DataFrame:
    """Generate rows usable as reports, tracks or log entries, at a rate of ``ROWS_PER_DAY``."""
    timestamp_expr = f"timestamp_seconds(id * {86400 / ROWS_PER_DAY})"
    return spark.range(start, stop, numPartitions=2).selectExpr(
        *(
            f"id AS {name}"
            for name in ("report_id", "record_id", "track_id", "log_id", "run_id")
        ),
        *(
            f"{timestamp_expr} AS {name}"
            for name in ("reported_at", "received_at", "logged_at")
        ),
        *("id % 100 AS vessel_id", "1D AS lon", "1D AS lat", "'Cargo' AS vessel_group"),
        *(
            f"X'{line([(1, 1), (2, 2)]).hex()}' AS shape",
            "'tile_0_0_0' AS tile_name",
            "'written' AS status",
        ),
    )


def count_rows_scanned_after(spark: SparkSession, baseline_id: int) -> tuple[int, int]:
    """Return the total Parquet scan output rows of SQL executions after ``baseline_id``, and the last execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    recent_executions = as_java(
        store.executionsList(max(0, store.executionsCount() - 40), 40)
    )
    execution_ids = [execution.executionId() for execution in recent_executions]
    row_count = 0
    for execution_id in (
        execution_id for execution_id in execution_ids if execution_id > baseline_id
    ):
        metric_values = dict(
            pair.split(" -> ")
            for pair in store.executionMetrics(execution_id).mkString("|").split("|")
            if pair
        )
        for scan in (
            node
            for node in as_java(store.planGraph(execution_id).allNodes())
            if "Scan parquet" in node.name()
        ):
            row_metrics = (
                metric
                for metric in as_java(scan.metrics())
                if metric.name() == "number of output rows"
            )
            row_count += sum(
                int(
                    metric_values.get(str(metric.accumulatorId()), "0").replace(",", "")
                )
                for metric in row_metrics
            )
    return row_count, max(execution_ids)


def visits(spark: SparkSession, folder: str) -> RegionVisits:
    return RegionVisits(
        spark,
        folder,
        spark.sql("SELECT 1L region_id, 0D west, 0D south, 2D east, 2D north"),
    )


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (HourlyActivity, [7]),
        (LiveLines, [Canvas.world(0)]),
        (visits, []),
        (LiveDensity, [Canvas.world(0)]),
        (RunProgress, []),
    ],
)
def test_rows_scanned_do_not_scale_with_history_size(spark, tmp_path, job, arguments):
    rows_scanned = []
    for history_size in (3 * ROWS_PER_DAY, 30 * ROWS_PER_DAY):
        streaming_job = job(spark, str(tmp_path / str(history_size)), *arguments)
        streaming_job.apply_batch(
            streaming_job.prepare(feed(spark, 0, history_size)), 0
        )
        _, baseline_id = count_rows_scanned_after(spark, 2**62)
        correction_df = feed(spark, 500, 501).replace(500, 10**9, ["record_id"])
        streaming_job.apply_batch(
            streaming_job.prepare(
                feed(spark, history_size - 50, history_size + 50).union(correction_df)
            ),
            1,
        )
        rows_scanned.append(count_rows_scanned_after(spark, baseline_id)[0])
    assert 0 < rows_scanned[1] <= 1.5 * rows_scanned[0]


def test_scattered_corrections_scan_only_matching_row_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(touched, "ROWS_PER_GROUP", 4)
    rows_scanned = []
    for history_size in (4000, 24_000):
        tracks_df = to_tracks(
            feed(spark, 0, history_size).select(
                "track_id", "record_id", "received_at", "shape"
            )
        )
        store = CurrentTracks(spark, str(tmp_path / str(history_size)))
        store.merge("history", tracks_df)
        _, baseline_id = count_rows_scanned_after(spark, 2**62)
        corrections_df = tracks_df.filter(f"track_id % {history_size // 1000} = 0")
        store.merge(
            "corrections",
            corrections_df.withColumn(
                "record_id", corrections_df.record_id + history_size
            ),
        )
        rows_scanned.append(count_rows_scanned_after(spark, baseline_id)[0])
        assert store.ledger.snapshot().rows("replaced").count() == 1000
    assert 0 < rows_scanned[1] <= 1.1 * rows_scanned[0]


@pytest.mark.parametrize("listed_keys", [10, 1000])
def test_key_filter_matches_all_non_null_keys_regardless_of_list_limit(
    spark, monkeypatch, listed_keys
):
    monkeypatch.setattr(touched, "MAX_LISTED_KEYS", listed_keys)
    batch_df = spark.range(-100, 100).selectExpr(
        "if(id = 0, NULL, id * id * id) AS key"
    )
    assert batch_df.filter(touched.build_key_filter(batch_df, "key")).count() == 199
