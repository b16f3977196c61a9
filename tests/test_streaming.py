"""Tests that streaming results match batch results, regardless of micro-batch boundaries and failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_table, run_sql
from wakemap.canvas import Canvas
from wakemap.queries import inputs, levels_sql, live_sql
from wakemap.streaming.activity import HourlyActivity
from wakemap.streaming.density import LiveDensity
from wakemap.streaming.lines import LiveLines
from wakemap.streaming.live_table import LiveTable
from wakemap.streaming.progress import RunProgress
from wakemap.streaming.pyramid import LivePyramid
from wakemap.streaming.runner import run_available_now, start_stream
from wakemap.streaming.visits import RegionVisits

NUM_BATCHES = 3


def feed_with_fault_injection(
    spark, live_table: LiveTable, source_path: str, input_dir
) -> None:
    """Stream rows in random order with frequent compaction, failing once after a commit to force a batch replay."""
    table = pq.read_table(source_path)
    shuffled_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    original_apply_batch = live_table.apply_batch
    seen_batch_ids = []

    def apply_then_fail_once(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        seen_batch_ids.append(batch_id)
        if seen_batch_ids == [0, 1]:
            raise ConnectionError("simulated outage")

    live_table.apply_batch, live_table.ledger.parts_per_merge = apply_then_fail_once, 2
    input_dir.mkdir()
    for batch_index in range(NUM_BATCHES):
        pq.write_table(
            table.take(shuffled_indices[batch_index::NUM_BATCHES]),
            input_dir / f"{batch_index}.parquet",
        )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="simulated outage"):
                run_available_now(spark, live_table, str(input_dir))
        else:
            run_available_now(spark, live_table, str(input_dir))
    assert seen_batch_ids == [0, 1, 1, 2]


@pytest.mark.parametrize(
    ("job", "arguments", "table", "statement"),
    [
        (
            LiveDensity,
            [Canvas.covering(inputs.ALL_WATERS, 7)],
            "raw_tracks",
            live_sql.STREAM_DENSITY_UPSERT,
        ),
        (
            LiveLines,
            [Canvas.world(7)],
            "position_reports",
            live_sql.STREAM_LIVE_LINE_COUNTS,
        ),
        (HourlyActivity, [7], "position_reports", live_sql.STREAM_HOURLY_TILE_ACTIVITY),
        (RunProgress, [], "tile_log", live_sql.STREAM_RUN_PROGRESS),
    ],
    ids=["density", "lines", "activity", "progress"],
)
def test_live_table_handles_out_of_order_rows_and_replay(
    spark, odd_dir, tmp_path, job, arguments, table, statement
):
    feed_with_fault_injection(
        spark,
        job(spark, str(tmp_path / "live"), *arguments),
        f"{odd_dir}/{table}.parquet",
        tmp_path / "inbox",
    )
    assert_same_table(
        job(spark, str(tmp_path / "live"), *arguments).read(),
        run_sql(statement, odd_dir),
    )


def test_late_reports_are_merged_into_visits(spark, odd_dir, tmp_path):
    visits = RegionVisits(spark, str(tmp_path / "live"), inputs.regions(spark, odd_dir))
    feed_with_fault_injection(
        spark, visits, f"{odd_dir}/position_reports.parquet", tmp_path / "inbox"
    )
    assert_same_table(visits.read(), run_sql(live_sql.STREAM_REGION_VISITS, odd_dir))


def test_live_pyramid_lists_changed_tiles_per_batch(spark, odd_dir, tmp_path):
    pyramid = LivePyramid(spark, str(tmp_path / "live"), 7)
    feed_with_fault_injection(
        spark, pyramid, f"{odd_dir}/tile_cells.parquet", tmp_path / "inbox"
    )
    expected = run_sql(levels_sql.STORED_PYRAMID, odd_dir)
    assert_same_table(pyramid.read().select(*expected.column_names), expected)
    changed_tiles = pyramid.changed_tiles().collect()
    assert sorted(row.batch_id for row in changed_tiles if row.zoom == 0) == list(
        range(NUM_BATCHES)
    )
    assert {row[1:] for row in changed_tiles} == {
        (row["zoom"], row["tx"], row["ty"]) for row in expected.to_pylist()
    }


def test_live_pyramid_builds_all_levels_from_high_base_zoom(spark, odd_dir, tmp_path):
    pyramid = LivePyramid(spark, str(tmp_path), 10)
    pyramid.apply_batch(
        pyramid.prepare(spark.read.parquet(f"{odd_dir}/tile_cells.parquet")), 0
    )
    expected = [(zoom, 301 >> (10 - zoom), 3) for zoom in range(11)]
    assert sorted(pyramid.read().select("zoom", "tx", "hits").collect()) == expected


def test_running_query_processes_files_as_they_arrive(spark, odd_dir, tmp_path):
    tile_log = pq.read_table(f"{odd_dir}/tile_log.parquet")
    progress = RunProgress(spark, str(tmp_path / "live"))
    (tmp_path / "inbox").mkdir()
    query = start_stream(spark, progress, str(tmp_path / "inbox"), "100 milliseconds")
    try:
        for batch_index, batch in enumerate(
            [tile_log[:0], tile_log[:40], tile_log[40:]]
        ):
            pq.write_table(batch, tmp_path / "upload")
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{batch_index}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(progress.read(), run_sql(live_sql.STREAM_RUN_PROGRESS, odd_dir))
