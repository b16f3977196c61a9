"""Origin-destination flows between regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import clock
from wakemap.functions.mercator import Crs
from wakemap.operators.quantiles import summarise_distribution
from wakemap.operators.regions import join_points_to_regions
from wakemap.operators.tracks import measure_valid_tracks
from wakemap.operators.versions import newest_versions
from wakemap.sources.scratch import materialise

_FLOW_KEYS = ["origin_id", "destination_id", "category"]


def compute_flow_matrix(tracks: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute ``trips``, distinct ``vessels`` and ``median_seconds`` by origin, destination and ``category``.

    A trip is the latest valid version of a track. It is counted for every pair of regions that contain its first
    and last vertex. Null and negative durations are excluded from the median.
    """
    trips = newest_versions(measure_valid_tracks(tracks, Crs.NAD83))
    trips = trips.withColumn("micros", clock.micros_between("start_time", "end_time"))
    for endpoint, region_col in (("start", "origin_id"), ("end", "destination_id")):
        points = trips.withColumns(
            {"lon": F.col(f"{endpoint}_x"), "lat": F.col(f"{endpoint}_y")}
        )
        trips = join_points_to_regions(points, regions).withColumnRenamed(
            "region_id", region_col
        )
    trips = materialise(trips.select(*_FLOW_KEYS, "vessel_id", "micros"), "trips")

    # Shift by 1 because exact quantiles require positive values and a trip can have zero duration.
    durations = trips.filter("micros >= 0").withColumn("shifted", F.expr("micros + 1D"))
    medians = summarise_distribution(durations, "shifted", 0.5, *_FLOW_KEYS)
    medians = medians.selectExpr(
        *_FLOW_KEYS, f"(quantile - 1) / {clock.MICROS_PER_SECOND} AS median_seconds"
    )
    counts = trips.groupBy(*_FLOW_KEYS).agg(
        F.count("*").alias("trips"), F.count_distinct("vessel_id").alias("vessels")
    )
    return counts.join(medians, _FLOW_KEYS, "left")
