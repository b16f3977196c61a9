"""Tests for stored pyramids: sum validation on write, shuffle-free level aggregation, and single-tile reads."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, get_physical_plan, run_sql
from tests.test_batch_cost import count_rows_scanned_after
from tests.test_estimates import assert_scales_match_samples
from wakemap.operators import level_sums, pyramid
from wakemap.operators.scales import estimate_stored_level_scales
from wakemap.plans.post_process import write_pyramid
from wakemap.queries import inputs, levels, levels_sql
from wakemap.sources import tile_directory
from wakemap.sources.bucketed_counts import BucketedCounts
from wakemap.sources.count_store import CountStore
from wakemap.sources.tile_directory import read_directory, write_directory


@pytest.fixture
def store(spark, tmp_path) -> CountStore:
    count_store = CountStore(spark, str(tmp_path / "some counts"), tile_size=16)
    count_store.write_level(
        spark.range(5000).selectExpr(
            "id % 100 AS gx", "id div 100 AS gy", "3L AS hits"
        ),
        3,
    )
    return count_store


def test_sums_are_validated_without_extra_scan(spark, store):
    _, baseline = count_rows_scanned_after(spark, 2**62)
    assert write_pyramid(store, 3) == dict.fromkeys(range(4), 15_000)
    assert 5000 <= count_rows_scanned_after(spark, baseline)[0] < 2 * 5000
    assert store.zooms() == [0, 1, 2, 3]


def test_level_with_sum_mismatch_is_not_committed_until_successful_rerun(
    spark, store, monkeypatch
):
    original_levels = pyramid.levels
    with monkeypatch.context() as patch, pytest.raises(
        level_sums.LevelSumMismatchError, match=r"zooms \[1\]"
    ):
        patch.setattr(
            pyramid,
            "levels",
            lambda *args, **kwargs: original_levels(*args, **kwargs).filter(
                "zoom != 1 OR gx > 0"
            ),
        )
        write_pyramid(store, 3)
    reopened = CountStore(spark, store.path)
    assert dict(reopened.read().groupBy("zoom").sum("hits").collect()) == dict.fromkeys(
        [0, 2, 3], 15_000
    )
    assert reopened.read(1).isEmpty()
    write_pyramid(store, 3)
    assert reopened.zooms() == [0, 1, 2, 3]


def test_double_counted_task_metrics_do_not_fail_sum_validation(store, monkeypatch):
    original_watched = level_sums.watched

    def inflate_observed_sums(*args):
        observed_df, get_sums = original_watched(*args)
        return observed_df, lambda: {
            zoom: total + zoom for zoom, total in get_sums().items()
        }

    monkeypatch.setattr(level_sums, "watched", inflate_observed_sums)
    assert write_pyramid(store, 3) == dict.fromkeys(range(4), 15_000)


def test_levels_within_bucket_require_no_shuffle(spark, odd_dir, tmp_path):
    path = str(tmp_path / "it's bucketed")
    BucketedCounts(spark, path).write_base(
        inputs.read_stored_cells(spark, odd_dir), 7, buckets=4
    )
    reopened = BucketedCounts(spark.newSession(), path)
    lower_levels_df = reopened.levels(range(7))
    assert_same_table(
        lower_levels_df.drop("quad"), run_sql(levels_sql.PYRAMID_LEVELS, odd_dir)
    )
    assert "Exchange" not in get_physical_plan(lower_levels_df)
    assert "Exchange" not in get_physical_plan(
        pyramid.sum_pixel_totals(reopened.write_levels(range(7)), "quad", "zoom")
    )
    assert spark.catalog.listTables() == []
    with pytest.raises(FileExistsError):
        reopened.write_levels([0])
    with pytest.raises(ValueError, match="a bucket holds"):
        reopened.levels([8])


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_PUSHED_TILES": 1}, {"MAX_NAMED_TILES": 1}]
)
def test_selected_tiles_match_across_read_strategies(store, monkeypatch, limits):
    write_pyramid(store, 3)
    write_directory(store)
    for name, limit in limits.items():
        monkeypatch.setattr(tile_directory, name, limit)
    directory = read_directory(store)
    is_selected = F.expr("(zoom + tx + ty) % 2 = 0")
    assert_same_table(
        directory.read(directory.entries.filter(is_selected)),
        store.read().filter(is_selected).toArrow(),
    )


def test_sampled_scales_match_between_stored_pyramid_and_source_cells(
    spark, sample_dir
):
    stored_scales = levels.stored_scales_sampled(spark, sample_dir).collect()
    assert_scales_match_samples(stored_scales, sample_dir, 200, 1_000_000)
    assert sorted(stored_scales) == sorted(
        levels.robust_max_sampled(spark, sample_dir).collect()
    )


def test_rows_scanned_depend_on_sampled_tiles_not_table_size(spark, tmp_path):
    rows_per_tile, rows_scanned = 1 << 15, []
    for num_tiles in (12, 120):
        count_store = CountStore(spark, str(tmp_path / str(num_tiles)))
        coord_exprs = (
            f"id div {rows_per_tile} * 1024 + id % 1024 AS gx",
            f"id % {rows_per_tile} div 1024 AS gy",
        )
        count_store.write_level(
            spark.range(num_tiles * rows_per_tile).selectExpr(
                *coord_exprs, "id % 5 + 1 AS hits"
            ),
            7,
        )
        directory = write_directory(count_store)
        _, baseline = count_rows_scanned_after(spark, 2**62)
        (level,) = estimate_stored_level_scales(directory, [7], max_tiles=3).collect()
        assert (level.tiles, level.sample_size, level.robust_max) == (
            num_tiles,
            3 * rows_per_tile,
            5,
        )
        rows_scanned.append(count_rows_scanned_after(spark, baseline)[0])
    assert (
        3 * rows_per_tile <= min(rows_scanned)
        and max(rows_scanned) <= 7 * rows_per_tile
    )
