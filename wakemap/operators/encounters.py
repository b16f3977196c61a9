"""Detect close encounters between vessels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.functions import clock, mercator
from wakemap.operators.fixes import with_pixel
from wakemap.operators.joins import salted_join
from wakemap.sources.scratch import materialise

VESSELS_PER_SALT = 500

_ECEF_AXES = ("ex", "ey", "ez")
_ROUNDING_TOLERANCE_M = 0.001


def encounters(
    fixes: DataFrame,
    max_distance_m: float,
    zoom: int,
    vessels_per_salt: int = VESSELS_PER_SALT,
) -> DataFrame:
    """Find pairs of vessels whose first fixes in the same clock minute are at most ``max_distance_m`` apart.

    Each pair appears once per minute, at the pixel of its smaller ``vessel_id``, with ``other_id`` and ``distance_m``.
    Fixes are only compared within the same or adjacent ECEF grid cubes which, unlike map cells, need no special
    handling at the poles or the antimeridian. Skewed cubes are salted to spread them across several tasks.
    """
    radius_m = max_distance_m + _ROUNDING_TOLERANCE_M
    points = materialise(
        _with_ecef_coordinates(with_pixel(_first_fix_per_minute(fixes), zoom)),
        "minute-fixes",
    )

    def cube_index(axis: str, offset: float = 0) -> Column:
        return F.floor((F.col(axis) + offset) / (2 * radius_m))

    left = points.withColumns({f"{axis}_cube": cube_index(axis) for axis in _ECEF_AXES})
    right = points.drop("gx", "gy")
    for axis in _ECEF_AXES:
        right = right.withColumn(
            f"{axis}_cube",
            F.explode(
                F.sequence(cube_index(axis, -radius_m), cube_index(axis, radius_m))
            ),
        )
    right = right.withColumnsRenamed(
        {
            "vessel_id": "other_id",
            **{c: f"other_{c}" for c in ("lon", "lat", *_ECEF_AXES)},
        }
    )

    chord_squared = " + ".join(
        f"({axis} - other_{axis}) * ({axis} - other_{axis})" for axis in _ECEF_AXES
    )
    return (
        salted_join(
            left,
            right,
            ["minute", *(f"{axis}_cube" for axis in _ECEF_AXES)],
            rows_per_salt=vessels_per_salt,
        )
        .filter(f"vessel_id < other_id AND {chord_squared} <= {radius_m * radius_m!r}D")
        .withColumn(
            "distance_m",
            mercator.great_circle_m("lon", "lat", "other_lon", "other_lat"),
        )
        .filter(F.col("distance_m") <= max_distance_m)
        .select("minute", "gx", "gy", "vessel_id", "other_id", "distance_m")
    )


def encounter_density(encounters: DataFrame) -> DataFrame:
    """Aggregate ``encounters``, distinct ``vessel_pairs`` and ``min_distance_m`` per pixel."""
    return encounters.groupBy("gx", "gy").agg(
        F.count("*").alias("encounters"),
        F.count_distinct("vessel_id", "other_id").alias("vessel_pairs"),
        F.min("distance_m").alias("min_distance_m"),
    )


def _first_fix_per_minute(fixes: DataFrame) -> DataFrame:
    minute = clock.time_bucket_index("reported_at", clock.SECONDS_PER_MINUTE).alias(
        "minute"
    )
    first_position = (
        F.min_by(name, "reported_at").alias(name) for name in ("lon", "lat")
    )
    return fixes.groupBy("vessel_id", minute).agg(*first_position)


def _with_ecef_coordinates(points: DataFrame) -> DataFrame:
    """Add Earth-centred, Earth-fixed (ECEF) coordinates in metres as the three ``_ECEF_AXES`` columns."""
    lon, lat = F.radians("lon"), F.radians("lat")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return points.withColumns(
        {
            axis: component * mercator.MEAN_EARTH_RADIUS_M
            for axis, component in zip(_ECEF_AXES, unit_vector, strict=True)
        }
    )
