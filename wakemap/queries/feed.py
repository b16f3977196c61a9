"""Batch queries over the position feed: ingestion, track assembly and density maps built directly from fixes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions.columns import label_to_category
from wakemap.operators import encounters, fixes
from wakemap.operators.components import find_density_clusters
from wakemap.plans.ingest_reports import ingest_reports
from wakemap.sources.report_csv import FIELDS
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import read_table, write_table

STATIONARY_SPEED_KN = 0.5


def ingest_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``report_lines`` into a typed table and a quarantine table, and return every line with its status."""
    reports, rejected = ingest_reports(
        read_table(spark, data_dir, "report_lines"), new_folder(spark, "reports")
    )
    return reports.unionByName(rejected, allowMissingColumns=True).select(
        "line_id", "status", *FIELDS
    )


def build_tracks_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vessel's continuous sequences of fixes as tracks for the preprocess job; return their attributes."""
    tracks = fixes.assemble_tracks(_read_fixes(spark, data_dir))
    return write_table(tracks, new_folder(spark, "assembled-tracks")).drop("shape")


def render_reports_by_registry(
    spark: SparkSession, data_dir: str, zoom: int = 7
) -> DataFrame:
    """Count fixes and vessels per pixel, grouped by each vessel's registered class as of the fix time."""
    registry = read_table(spark, data_dir, "vessel_registry")
    enriched = fixes.with_registry_entry(
        _read_fixes(spark, data_dir), registry, "vessel_group"
    )
    return fixes.point_density(
        enriched.withColumn("category", label_to_category("vessel_group")),
        zoom,
        "category",
    )


def vessel_time_density(spark: SparkSession, data_dir: str, zoom: int = 7) -> DataFrame:
    """Compute dwell time and mean speed per pixel, to reveal waiting areas that track counts miss."""
    return fixes.time_density(_read_fixes(spark, data_dir, "speed_kn"), zoom)


def encounter_density(
    spark: SparkSession, data_dir: str, zoom: int = 7, max_distance_m: float = 300
) -> DataFrame:
    """Return the location, frequency and proximity of same-minute vessel encounters, for safety monitoring."""
    return encounters.encounter_density(
        encounters.encounters(_read_fixes(spark, data_dir), max_distance_m, zoom)
    )


def anchorage_clusters(
    spark: SparkSession,
    data_dir: str,
    zoom: int = 10,
    radius_px: int = 5,
    min_fixes: int = 20,
) -> DataFrame:
    """Find anchorages and berths by density-based clustering of the pixels that contain stationary fixes."""
    stationary = _read_fixes(spark, data_dir, "speed_kn").filter(
        (F.col("speed_kn") >= 0) & (F.col("speed_kn") < STATIONARY_SPEED_KN)
    )
    pixels = (
        fixes.with_pixel(stationary, zoom)
        .groupBy("gx", "gy")
        .agg(F.count("*").alias("fixes"))
    )
    return find_density_clusters(pixels, "fixes", radius_px**2, min_fixes)


def _read_fixes(spark: SparkSession, data_dir: str, *value_columns: str) -> DataFrame:
    return fixes.fixes(read_table(spark, data_dir, "position_reports"), *value_columns)
