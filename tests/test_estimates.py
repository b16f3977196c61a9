"""Test that sample- and sketch-based estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest

from tests.compare import run_sql
from wakemap.operators.scales import estimate_level_scales
from wakemap.operators.traffic_maps import is_in_sample
from wakemap.queries import (
    geometry,
    geometry_sql,
    inputs,
    levels,
    levels_sql,
    preprocessing_sql,
    rendering,
    rendering_sql,
)


def assert_scales_match_samples(
    scale_rows, data_dir: str, max_tiles: int, max_values: int
) -> None:
    pyramid_pdf = run_sql(levels_sql.STORED_PYRAMID, data_dir).to_pandas()
    pixel_totals = pyramid_pdf.groupby(["zoom", "tx", "ty", "gy", "gx"]).hits.sum()
    sorted_totals = pixel_totals.sort_index(ascending=[True, True, True, False, True])
    totals_by_tile = {
        f"tile_{z}_{x}_{y}": list(values)
        for (z, x, y), values in sorted_totals.groupby(level=[0, 1, 2])
    }
    assert sorted(level.zoom for level in scale_rows) == list(range(8))
    for level in scale_rows:
        tile_names = {
            name for name in totals_by_tile if name.startswith(f"tile_{level.zoom}_")
        }
        sample = [
            total for name in level.sample_tiles for total in totals_by_tile[name]
        ][:max_values]
        assert (
            len(tile_names & set(level.sample_tiles))
            == len(level.sample_tiles)
            == min(max_tiles, len(tile_names))
        )
        assert (level.tiles, level.sample_size) == (len(tile_names), len(sample))
        assert level.robust_max == pytest.approx(np.percentile(sample, 98), rel=1e-9)


def test_sampled_scales_are_exact_for_small_levels(spark, data_dir):
    assert_scales_match_samples(
        levels.robust_max_sampled(spark, data_dir).collect(), data_dir, 200, 1_000_000
    )


def test_sampled_scales_respect_limits_and_are_deterministic(spark, sample_dir):
    cells_df = inputs.read_stored_cells(spark, sample_dir)
    scales, repartitioned_scales = (
        estimate_level_scales(df, 7, 5, 1500).collect()
        for df in (cells_df, cells_df.repartition(3))
    )
    assert_scales_match_samples(scales, sample_dir, 5, 1500)
    assert sorted(scales) == sorted(repartitioned_scales)


def test_sampled_scales_handle_empty_input(spark, empty_dir):
    assert sorted(levels.robust_max_sampled(spark, empty_dir).collect()) == [
        (zoom, 0, [], 0, 1) for zoom in range(8)
    ]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    hits_by_band = (
        run_sql(levels_sql.STORED_PYRAMID, data_dir)
        .to_pandas()
        .groupby(["zoom", "category"])
        .hits
    )
    quantile_rows = levels.level_quantiles_approx(spark, data_dir).collect()
    assert sorted((row.zoom, row.category) for row in quantile_rows) == sorted(
        hits_by_band.groups
    )
    for row in quantile_rows:
        counts = np.sort(hits_by_band.get_group((row.zoom, row.category)))
        assert row.pixels == len(counts)
        for quantile, estimate in ((0.02, row.p02), (0.5, row.p50), (0.98, row.p98)):
            assert (
                estimate
                in counts[
                    abs(np.arange(1, row.pixels + 1) - quantile * row.pixels)
                    <= 0.002 * row.pixels + 1
                ]
            )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_approx_distinct_vessels_are_within_tolerance_at_every_zoom(
    request, spark, tables
):
    input_dir = request.getfixturevalue(tables)
    exact_pdf, approx_pdf = (
        pdf.set_index(["zoom", "tx", "ty"]).sort_index()
        for pdf in (
            run_sql(geometry_sql.EXACT_VESSELS_PER_TILE, input_dir).to_pandas(),
            geometry.distinct_vessels_pyramid_approx(spark, input_dir).toPandas(),
        )
    )
    assert approx_pdf.vertices.equals(exact_pdf.vertices)
    error = (approx_pdf.vessels - exact_pdf.vessels).abs()
    assert (error <= np.maximum(0.05 * exact_pdf.vessels, 1)).mean() >= 0.95
    assert (error <= np.maximum(0.15 * exact_pdf.vessels, 3)).all()


def test_preview_scales_up_hits_from_unbiased_ten_percent_sample(spark, data_dir):
    valid_df = spark.createDataFrame(
        run_sql(preprocessing_sql.TRACK_QUADKEYS, data_dir)
    )
    sampled_ids = [
        row.record_id
        for row in valid_df.where(is_in_sample("record_id", 0.1)).collect()
    ]
    hits_pdf = (
        run_sql(rendering_sql.TRACK_HITS_PER_TILE, data_dir)
        .to_pandas()
        .set_index(["tx", "ty"])
    )
    preview_pdf = (
        rendering.preview_density_sampled(spark, data_dir)
        .toPandas()
        .set_index(["tx", "ty"])
    )

    def sum_by_tile(values):
        return values.groupby(["tx", "ty"]).sum()

    assert (
        abs(len(sampled_ids) - valid_df.count() / 10)
        <= 1.5 * math.sqrt(valid_df.count()) + 1
    )
    assert set(preview_pdf.kept_tracks) == {len(sampled_ids)}
    assert (
        preview_pdf.est_hits.to_dict()
        == sum_by_tile(
            10 * hits_pdf.hits[hits_pdf.record_id.isin(sampled_ids)]
        ).to_dict()
    )
    assert (
        sum_by_tile(hits_pdf.hits).sub(preview_pdf.est_hits, fill_value=0).abs()
        <= 18 * np.sqrt(sum_by_tile(hits_pdf.hits**2))
    ).all()
