"""Model training and inference jobs: classification, clustering, anomaly scoring and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakemap.models import clustering, forecast, vessel_class
from wakemap.models.unusual_tracks import score_tracks
from wakemap.operators.tracks import measure_valid_tracks, vertices
from wakemap.queries import inputs
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import write_table

TRAINING_DAYS = (date(2024, 1, 1), date(2024, 12, 3))


def predict_vessel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a vessel classifier on ``geo_tracks``, save it, and impute the missing classes in ``raw_tracks``."""
    training_tracks, inference_tracks = (
        measure_valid_tracks(inputs.read_tracks_with_attributes(spark, data_dir, table))
        for table in ("geo_tracks", "raw_tracks")
    )
    model = vessel_class.train(training_tracks)
    if model:
        model.save(new_folder(spark, "vessel-class-model"))
    return vessel_class.impute_classes(inference_tracks, model, "record_id")


def cluster_traffic_mix(
    spark: SparkSession, data_dir: str, zoom: int = 3, zones: int = 6
) -> DataFrame:
    """Cluster pixels into zones by their mix of vessel categories, and write each zone's mix as a legend."""
    pixels, legend = clustering.cluster_traffic_zones(
        inputs.read_stored_counts(spark, data_dir, zoom), zones
    )
    write_table(legend, new_folder(spark, "zone-legend"))
    return pixels


def cluster_routes(spark: SparkSession, data_dir: str, routes: int = 30) -> DataFrame:
    """Cluster ``geo_tracks`` into routes by their endpoints, and write each cluster's mean endpoints and size."""
    route_clusters = clustering.route_families(
        measure_valid_tracks(inputs.tracks(spark, data_dir, "geo_tracks", "fid")),
        routes,
        "fid",
    )
    write_table(
        clustering.route_legend(route_clusters), new_folder(spark, "route-legend")
    )
    return route_clusters


def score_unusual_tracks(
    spark: SparkSession, data_dir: str, zoom: int = 5
) -> DataFrame:
    """Compute anomaly scores for ``raw_tracks``, higher where the stored density is low overall or for their class."""
    points = vertices(
        inputs.tracks(spark, data_dir, "raw_tracks", "record_id", "category")
    )
    return score_tracks(
        points, inputs.read_stored_counts(spark, data_dir, zoom), zoom, "record_id"
    )


def forecast_tile_traffic(
    spark: SparkSession, data_dir: str, zoom: int = 5, days_ahead: int = 28
) -> DataFrame:
    """Forecast each tile's daily departures for the last four weeks of the year, alongside the actuals."""
    tracks = measure_valid_tracks(
        inputs.tracks(spark, data_dir, "raw_tracks", "start_time")
    )
    return forecast.forecast_departures(
        forecast.count_daily_departures(tracks, zoom), *TRAINING_DAYS, days_ahead
    )
