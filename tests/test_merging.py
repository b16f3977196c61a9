"""Test the ledger and the stores that use it to merge incremental batches."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql
from wakemap.plans.merge import CountArchive, CurrentTracks
from wakemap.queries import inputs, preprocessing_sql
from wakemap.sources.ledger import Ledger, TableSpec, range_partition_by, merge_by_sum

SUMS_TABLE = TableSpec(range_partition_by("key"), merge_by_sum("n"))


def make_add_callback(spark, **amounts):
    return lambda commit: commit.add(
        "sums", spark.createDataFrame(list(amounts.items()), "key string, n long")
    )


def content(ledger: Ledger) -> dict:
    return dict(ledger.snapshot().read("sums").collect())


def test_failed_commit_keeps_previous_version_and_can_be_retried(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), sums=SUMS_TABLE)
    ledger.apply("january", 0, make_add_callback(spark, a=1, b=2))

    def write_then_fail(commit):
        make_add_callback(spark, a=5)(commit)
        raise ConnectionError("simulated outage")

    with pytest.raises(ConnectionError):
        ledger.apply("february", 0, write_then_fail)
    reopened_ledger = Ledger(spark, str(tmp_path), sums=SUMS_TABLE)
    assert content(reopened_ledger) == {"a": 1, "b": 2}
    assert [
        reopened_ledger.apply("february", 0, make_add_callback(spark, a=5, b=-2))
        for _ in range(2)
    ] == [True, False]
    assert content(ledger) == {"a": 6}


def test_slower_concurrent_writer_fails_with_commit_conflict(spark, tmp_path):
    slow_writer, fast_writer = (
        Ledger(spark, str(tmp_path), sums=SUMS_TABLE) for _ in range(2)
    )
    with pytest.raises(FileExistsError):
        slow_writer.apply(
            "slow",
            0,
            lambda commit: fast_writer.apply("quick", 0, make_add_callback(spark, a=1)),
        )
    assert content(slow_writer) == {"a": 1}


@pytest.mark.parametrize(
    "schema", ["key string, n int", "key string, n long, extra long", "key string"]
)
def test_rejects_batch_with_mismatched_schema(spark, tmp_path, schema):
    ledger = Ledger(spark, str(tmp_path), sums=SUMS_TABLE)
    ledger.apply("january", 0, make_add_callback(spark, a=1))
    with pytest.raises(ValueError, match="columns"):
        ledger.apply(
            "february",
            0,
            lambda commit: commit.add("sums", spark.createDataFrame([], schema)),
        )
    assert content(ledger) == {"a": 1}


def test_compaction_limits_part_count_and_keeps_old_snapshots_readable(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), parts_per_merge=2, sums=SUMS_TABLE)
    ledger.apply("feed", 0, make_add_callback(spark, a=1))
    first_snapshot = ledger.snapshot()
    for batch_id in range(1, 7):
        ledger.apply(
            "feed", batch_id, make_add_callback(spark, a=1, b=(-1) ** batch_id)
        )
    assert [part["tier"] for part in ledger.snapshot().entry["parts"]] == [2, 1, 0]
    assert content(ledger) == {"a": 7}
    assert dict(first_snapshot.read("sums").collect()) == {"a": 1}


def test_writer_deletes_its_own_obsolete_parts_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wakemap.sources.ledger.RETAINED_COMMITS", 0)
    ledger = Ledger(spark, str(tmp_path), parts_per_merge=2, sums=SUMS_TABLE)
    for batch_id in range(3):
        ledger.apply("feed", batch_id, make_add_callback(spark, a=1))
    assert {path.name for path in tmp_path.glob("parts/*")} == {
        part["id"] for part in ledger.snapshot().entry["parts"]
    }
    assert content(ledger) == {"a": 3}


def test_track_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    tracks_df = inputs.read_tracks_with_attributes(spark, odd_dir, "raw_tracks")
    store = CurrentTracks(spark, str(tmp_path))
    store.ledger.parts_per_merge = 2
    store.merge("late", tracks_df.where("day(received_at) > 7"))
    store.merge("early", tracks_df.where("day(received_at) <= 7"))
    store.merge("everything under another name", tracks_df)

    expected = run_sql(preprocessing_sql.UPSERT_TRACK_STORE, odd_dir).drop_columns(
        "category"
    )
    assert_same_table(store.tracks().select(*expected.column_names), expected)
    invalid_pdf = (
        run_sql(preprocessing_sql.VALIDATE_TRACK_SHAPES, odd_dir)
        .to_pandas()
        .query("table_name == 'raw_tracks'")
    )
    assert sorted(row.record_id for row in store.quarantine().collect()) == sorted(
        invalid_pdf.row_id
    )


def test_merging_counts_does_not_rewrite_existing_files(spark, tmp_path):
    counts_df = spark.range(3).select(
        (F.col("id") * 1024).alias("gx"),
        F.col("id").alias("gy"),
        F.lit(2**31).alias("hits"),
    )
    archive = CountArchive(spark, str(tmp_path))
    archive.merge("archive", counts_df)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    archive.merge("new year", counts_df.where("gx = 0"))
    assert dict(archive.counts().select("tx", "hits").collect()) == {
        0: 2**32,
        1: 2**31,
        2: 2**31,
    }
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
