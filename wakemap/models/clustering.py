"""K-means clustering of tracks into route families and of pixels into zones with similar traffic."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.models.training import repartition_deterministically
from wakemap.operators.joins import lookup_join
from wakemap.operators.numbering import numbered
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import cached

ROUTE_ENDPOINT_COLUMNS = ("x0", "y0", "x1", "y1")


def with_clusters(
    points: DataFrame,
    vector_column: str,
    num_clusters: int,
    output_column: str,
    tries: int = 1,
) -> DataFrame:
    """Add a 0-based id for up to ``num_clusters`` clusters of an array column, using the best of ``tries`` seeds."""
    features = array_to_vector(vector_column).alias("features")
    with cached(
        repartition_deterministically(points.select(vector_column)).select(features)
    ) as training:
        if not training.count():
            return points.withColumn(output_column, F.lit(0))
        models = [
            KMeans(
                k=num_clusters, predictionCol=output_column, initSteps=4, seed=seed
            ).fit(training)
            for seed in range(tries)
        ]
    # Compare costs to six significant digits, so that rounding error cannot reorder runs that found the same clusters.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
    )
    return best_model.transform(points.select("*", features)).drop("features")


def route_families(tracks: DataFrame, num_routes: int, *keep_columns: str) -> DataFrame:
    """Cluster measured tracks into ``route_no`` by ``ROUTE_ENDPOINT_COLUMNS``, west end first to ignore direction."""
    start, end = (
        F.struct(F.col(f"{prefix}_x").alias("x"), F.col(f"{prefix}_y").alias("y"))
        for prefix in ("start", "end")
    )
    west = F.least(start, end)
    east = F.greatest(start, end)
    endpoints = tracks.withColumns(
        dict(zip(ROUTE_ENDPOINT_COLUMNS, (west.x, west.y, east.x, east.y), strict=True))
    )
    vectors = materialise(
        endpoints.select(*keep_columns, *ROUTE_ENDPOINT_COLUMNS), "route-ends"
    ).withColumn("ends", F.array(*ROUTE_ENDPOINT_COLUMNS))
    return with_clusters(vectors, "ends", num_routes, "route_no").drop("ends")


def route_legend(clustered_tracks: DataFrame) -> DataFrame:
    """Return each route's mean endpoints and number of ``tracks``."""
    mean_endpoints = (F.avg(column).alias(column) for column in ROUTE_ENDPOINT_COLUMNS)
    return clustered_tracks.groupBy("route_no").agg(
        F.count("*").alias("tracks"), *mean_endpoints
    )


def cluster_traffic_zones(
    counts: DataFrame, num_zones: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster pixels by their category shares.

    Returns the pixels with ``total``, ``cluster_no`` and their ``mix_distance`` from the cluster centroid, and a
    legend with the ``mean_share`` per cluster and category.
    """
    counts = materialise(counts, "mix-counts")
    bands, num_bands = numbered(
        counts.select("category").distinct(), "band", "category"
    )
    pixel_shares = materialise(
        _compute_category_shares(lookup_join(counts, bands, ["category"]), num_bands),
        "pixel-mixes",
    )
    clustered = with_clusters(pixel_shares, "mix", num_zones, "cluster_no", tries=3)

    shares = clustered.select("cluster_no", F.posexplode("mix").alias("place", "share"))
    means = shares.groupBy("cluster_no", F.expr("place + 1L AS band")).agg(
        F.avg("share").alias("mean_share")
    )
    means = materialise(means, "mean-mixes")
    legend = means.join(bands, "band").select("cluster_no", "category", "mean_share")
    return (
        _with_distance_to_mean(clustered, means).select(
            "gx", "gy", "total", "cluster_no", "mix_distance"
        ),
        legend,
    )


def _compute_category_shares(banded_counts: DataFrame, num_bands: int) -> DataFrame:
    hits_by_band = F.map_from_entries(F.collect_list(F.struct("band", "hits")))
    pixels = banded_counts.groupBy("gx", "gy").agg(
        F.sum("hits").alias("total"), hits_by_band.alias("hits")
    )
    shares_sql = (
        f"transform(sequence(1L, {num_bands}), band -> coalesce(hits[band], 0) / total)"
    )
    return pixels.selectExpr("gx", "gy", "total", f"{shares_sql} AS mix")


def _with_distance_to_mean(clustered: DataFrame, means: DataFrame) -> DataFrame:
    ordered_shares = F.sort_array(F.collect_list(F.struct("band", "mean_share")))[
        "mean_share"
    ]
    centroids = means.groupBy("cluster_no").agg(ordered_shares.alias("mean"))
    squared_diffs = F.zip_with(
        "mix", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster_no").withColumn(
        "mix_distance", distance
    )
