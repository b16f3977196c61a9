"""Analytical queries over the stored density map."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions.mercator import Crs
from wakemap.operators import contours, density, routes
from wakemap.operators.components import label_connected_pixels
from wakemap.operators.regions import compute_zonal_statistics
from wakemap.operators.tiles import with_footprints
from wakemap.plans.export_tracks import export_geoparquet
from wakemap.queries import inputs
from wakemap.queries.inputs import STORED_ZOOM
from wakemap.sources.scratch import materialise, new_folder

CONTOUR_LEVELS = (1, 5, 25, 100)

HUB_FRACTION = Fraction(1, 50)


def pixel_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty pixel's total, bounds in metres and centre in degrees, for use outside the tile grid."""
    return with_footprints(inputs.read_stored_totals(spark, data_dir), STORED_ZOOM)


def dominant_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant vessel category and its share of hits for each non-empty pixel."""
    return density.find_dominant_categories(inputs.read_stored_counts(spark, data_dir))


def busiest_pixels(
    spark: SparkSession, data_dir: str, peaks_per_category: int = 20
) -> DataFrame:
    """Return the top traffic peaks per category, using non-maximum suppression to exclude each peak's neighbours."""
    return density.find_peaks(
        inputs.read_stored_counts(spark, data_dir), peaks_per_category
    )


def smooth_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the density into a heat map that is continuous across tile boundaries."""
    return density.smooth_totals(
        inputs.read_stored_totals(spark, data_dir), STORED_ZOOM
    )


def region_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zonal statistics for each region: total traffic, its distribution and the top category."""
    return compute_zonal_statistics(
        inputs.read_stored_counts(spark, data_dir),
        STORED_ZOOM,
        inputs.regions(spark, data_dir),
    )


def traffic_lane_components(
    spark: SparkSession, data_dir: str, min_total: int = 5
) -> DataFrame:
    """Find shipping lanes and harbour areas as connected components of dense pixels, with their size and traffic."""
    dense_pixels = inputs.read_stored_totals(spark, data_dir).filter(
        F.col("total") >= min_total
    )
    return label_connected_pixels(dense_pixels, "total").withColumnsRenamed(
        {
            "root_gx": "lane_gx",
            "root_gy": "lane_gy",
            "component_pixels": "lane_pixels",
            "component_weight": "lane_hits",
        }
    )


def density_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contour rings at each density threshold, and export them as GeoParquet lines for GIS tools."""
    rings = contours.contour_rings(
        inputs.read_stored_totals(spark, data_dir), CONTOUR_LEVELS
    )
    rings = materialise(rings, "contour-rings")
    export_geoparquet(
        contours.rings_to_lines(rings, STORED_ZOOM),
        new_folder(spark, "contours"),
        Crs.MERCATOR,
    )
    return rings


def sea_route_distances(spark: SparkSession, data_dir: str, zoom: int = 4) -> DataFrame:
    """Compute shortest-path distances over non-empty pixels to the nearest hub (the top 2% of pixels by traffic)."""
    return routes.compute_hub_distances(
        routes.with_hub_flag(
            inputs.read_stored_totals(spark, data_dir, zoom), HUB_FRACTION
        )
    )
