"""Test model quality on held-out data, edge-case handling and reproducibility."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql
from wakemap.models import clustering, forecast, vessel_class
from wakemap.operators.tracks import measure_valid_tracks
from wakemap.queries import (
    inputs,
    learning,
    learning_sql,
    levels_sql,
    preprocessing_sql,
)
from wakemap.session import configured


def evaluate_clusters(
    vectors: pd.DataFrame, clusters: pd.Series
) -> tuple[np.ndarray, float, float]:
    """Return centroid distances, the fraction of rows assigned to their nearest centroid, and the unexplained variance ratio."""
    centroids = vectors.groupby(clusters).mean()
    assigned_dist = np.linalg.norm(
        vectors.to_numpy() - centroids.loc[clusters].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    return (
        assigned_dist,
        np.mean(assigned_dist <= nearest_dist + 1e-9),
        (assigned_dist**2).sum() / ((vectors - vectors.mean()) ** 2).to_numpy().sum(),
    )


def load_labels(sql: str, key_col: str, input_dir: str) -> pd.Series:
    labels = (
        run_sql(sql, input_dir).to_pandas().set_index(key_col).vessel_group.sort_index()
    )
    return labels.where(~labels.isin(["", "unknown"]), None)


def test_classes_are_predicted_for_every_track(spark, data_dir, sample_dir):
    train_labels = load_labels(
        preprocessing_sql.PREPROCESS_GEOPARQUET_TRACKS, "fid", data_dir
    ).dropna()
    declared_labels = load_labels(
        preprocessing_sql.PREPROCESS_WKB_TRACKS, "record_id", data_dir
    )
    predictions_pdf = (
        learning.predict_vessel_group(spark, data_dir)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )

    assert predictions_pdf.labelled.equals(declared_labels.notna())
    assert set(predictions_pdf.predicted) <= set(train_labels)
    assert predictions_pdf.filled_group.equals(
        declared_labels.fillna(predictions_pdf.predicted)
    )
    if data_dir == sample_dir:
        test_labels = declared_labels.dropna()
        assert (predictions_pdf.predicted[test_labels.index] == test_labels).mean() >= (
            test_labels == train_labels.mode()[0]
        ).mean() + 0.4


def test_saved_classifier_matches_model_retrained_on_repartitioned_data(
    spark, odd_dir, tmp_path
):
    tracks_df = measure_valid_tracks(
        inputs.read_tracks_with_attributes(spark, odd_dir, "geo_tracks")
    )
    vessel_class.train(tracks_df, trees=3).save(str(tmp_path / "model"))
    saved_model = PipelineModel.load(str(tmp_path / "model"))
    retrained_model = vessel_class.train(tracks_df.repartition(5), trees=3)
    expected = vessel_class.impute_classes(tracks_df, retrained_model, "fid").toArrow()
    assert_same_table(
        vessel_class.impute_classes(tracks_df, saved_model, "fid"), expected
    )


@pytest.mark.parametrize(
    ("label", "predicted"), [("unknown", None), ("Cargo", "Cargo")]
)
def test_training_handles_zero_or_one_class(spark, odd_dir, label, predicted):
    tracks_df = measure_valid_tracks(
        inputs.read_tracks_with_attributes(spark, odd_dir, "geo_tracks")
    )
    model = vessel_class.train(
        tracks_df.withColumn("vessel_group", F.lit(label)), trees=3
    )
    assert {
        row.predicted for row in vessel_class.impute_classes(tracks_df, model).collect()
    } == {predicted}


def test_zones_cluster_pixels_by_traffic_mix(spark, data_dir, sample_dir):
    pyramid_pdf = run_sql(levels_sql.STORED_PYRAMID, data_dir).to_pandas()
    counts_pdf = pyramid_pdf[pyramid_pdf.zoom == 3].pivot(
        index=["gx", "gy"], columns="category", values="hits"
    )
    counts_pdf = counts_pdf.fillna(0).sort_index()
    zones_pdf = (
        learning.cluster_traffic_mix(spark, data_dir)
        .toPandas()
        .set_index(["gx", "gy"])
        .sort_index()
    )
    distances, converged_fraction, unexplained_variance = evaluate_clusters(
        counts_pdf.div(counts_pdf.sum(axis=1), axis=0), zones_pdf.cluster_no
    )

    assert zones_pdf.total.to_dict() == counts_pdf.sum(axis=1).to_dict()
    assert set(zones_pdf.cluster_no) <= set(range(6))
    np.testing.assert_allclose(zones_pdf.mix_distance, distances, atol=1e-9)
    assert converged_fraction >= 0.95
    assert data_dir != sample_dir or unexplained_variance <= 0.55


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "large_dir"])
def test_routes_cluster_tracks_by_endpoints(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    endpoints = (
        run_sql(learning_sql.TRACK_ENDS, input_dir)
        .to_pandas()
        .set_index("fid")
        .sort_index()
        .to_numpy()
        .tolist()
    )
    routes_pdf = (
        learning.cluster_routes(spark, input_dir)
        .toPandas()
        .set_index("fid")
        .sort_index()
    )
    vectors = routes_pdf[list(clustering.ROUTE_ENDPOINT_COLUMNS)]
    _, converged_fraction, unexplained_variance = evaluate_clusters(
        vectors, routes_pdf.route_no
    )

    assert vectors.to_numpy().tolist() == [
        min(row, row[2:] + row[:2]) for row in endpoints
    ]
    assert set(routes_pdf.route_no) <= set(range(30))
    assert len(routes_pdf.drop_duplicates()) == len(vectors.drop_duplicates())
    assert converged_fraction >= 0.95
    assert unexplained_variance <= 0.005


@pytest.mark.parametrize("distinct", [1, 2, 200])
def test_clusters_are_independent_of_row_order(spark, distinct):
    points_df = spark.range(600).selectExpr(
        "id", f"array(sin(id % {distinct}), cos(id % {distinct} * 3)) AS place"
    )
    clustered_df, repartitioned_df = (
        clustering.with_clusters(df, "place", 5, "n")
        for df in (points_df, points_df.repartition(3))
    )
    assert_same_table(clustered_df, repartitioned_df.toArrow())
    assert clustered_df.select("n").distinct().count() == min(distinct, 5)


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_forecast_covers_every_tile_and_beats_seasonal_naive_baseline(
    request, spark, tables
):
    input_dir, (first_day, last_day) = (
        request.getfixturevalue(tables),
        learning.TRAINING_DAYS,
    )
    daily_departures = (
        run_sql(learning_sql.DAILY_DEPARTURES, input_dir)
        .to_pandas()
        .set_index(["tx", "ty", "start_date"])
        .departures
    )
    tiles = {
        (tx, ty)
        for tx, ty, day in daily_departures.index
        if first_day <= day <= last_day
    }
    expected_keys = [
        (*tile, last_day + timedelta(lead_days))
        for tile in tiles
        for lead_days in range(1, 29)
    ]
    rows = learning.forecast_tile_traffic(spark, input_dir).collect()

    assert sorted(row[:4] for row in rows) == sorted(
        (*key, daily_departures.get(key, 0)) for key in expected_keys
    )
    assert all(0 <= row.forecast < float("inf") for row in rows)
    if tables == "large_dir":
        naive_forecast = [
            daily_departures.get(
                (r.tx, r.ty, last_day - timedelta((last_day - r.start_date).days % 7)),
                0,
            )
            for r in rows
        ]
        actual = np.array([row.actual for row in rows])
        assert ((actual - [row.forecast for row in rows]) ** 2).sum() < (
            (actual - naive_forecast) ** 2
        ).sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    first_day = date(2024, 1, 1)
    last_day = date(2024, 10, 6)
    days = [first_day + timedelta(offset) for offset in range(300)]
    rows = [
        (1, 1, day, 9999 if day > last_day else 10 if day.weekday() > 4 else 40)
        for day in days
    ]
    rows[270] = (1, 1, days[270], 500_000)
    daily_df = spark.createDataFrame(
        rows, "tx int, ty int, start_date date, actual long"
    )
    for row in forecast.forecast_departures(
        daily_df, first_day, last_day, 14
    ).collect():
        assert row.forecast == pytest.approx(
            10 if row.start_date.weekday() > 4 else 40, rel=0.05
        )


def test_forecast_adapts_to_recent_level_shift(spark):
    first_day, last_day = learning.TRAINING_DAYS
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    history_by_tile = {
        1: dict.fromkeys(days, 5000),
        2: dict.fromkeys(days[-7:], 100),
        3: dict.fromkeys(days[:-14], 100),
    }
    rows = [
        (tile, 0, day, count)
        for tile, counts in history_by_tile.items()
        for day, count in counts.items()
    ]
    daily_df = spark.createDataFrame(
        rows, "tx int, ty int, start_date date, actual long"
    )
    for row in forecast.forecast_departures(
        daily_df, first_day, last_day, 28
    ).collect():
        assert row.forecast == pytest.approx(
            {1: 5000, 2: 100, 3: 0}[row.tx], rel=0.05, abs=1
        )


@pytest.mark.parametrize(
    "query",
    [
        learning.cluster_routes,
        learning.cluster_traffic_mix,
        learning.predict_vessel_group,
    ],
)
def test_models_and_legends_are_independent_of_shuffle_partition_count(
    spark, sample_dir, query, tmp_path, monkeypatch
):
    results = []
    for num_partitions in ("4", "16"):
        monkeypatch.setattr(
            learning, "new_folder", lambda *_, name=num_partitions: str(tmp_path / name)
        )
        with configured(spark, "spark.sql.shuffle.partitions", num_partitions):
            results.append(query(spark, sample_dir).toArrow())
    assert_same_table(*results)

    result_pdf = results[0].to_pandas()
    if query is learning.cluster_routes:
        legend_pdf = pd.read_parquet(tmp_path / "4").set_index("route_no").sort_index()
        endpoint_cols = list(clustering.ROUTE_ENDPOINT_COLUMNS)
        assert (
            legend_pdf.tracks.to_dict() == result_pdf.route_no.value_counts().to_dict()
        )
        np.testing.assert_allclose(
            legend_pdf[endpoint_cols],
            result_pdf.groupby("route_no")[endpoint_cols].mean(),
        )
    elif query is learning.cluster_traffic_mix:
        legend_pdf = pd.read_parquet(tmp_path / "4").pivot(
            index="cluster_no", columns="category", values="mean_share"
        )
        pixels_pdf = (
            run_sql(levels_sql.STORED_PYRAMID, sample_dir)
            .to_pandas()
            .query("zoom == 3")
            .merge(result_pdf)
        )
        shares_pdf = (
            pixels_pdf.eval("share = hits / total")
            .pivot(index=["cluster_no", "gx", "gy"], columns="category")
            .share
        )
        np.testing.assert_allclose(
            legend_pdf, shares_pdf.fillna(0).groupby("cluster_no").mean(), atol=1e-12
        )
