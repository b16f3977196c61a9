"""Anomaly scores for tracks, based on historical traffic density."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators.joins import lookup_join
from wakemap.operators.pyramid import sum_pixel_totals
from wakemap.sources.scratch import materialise


def score_tracks(
    vertices: DataFrame, counts: DataFrame, zoom: int, track_key: str
) -> DataFrame:
    """Score each track by the mean surprisal of its vertices under add-one smoothed ``counts``; higher is more unusual.

    ``place_score`` is the surprisal of the location, ``class_score`` that of the ``category`` given the location,
    and ``unseen_share`` the fraction of the track's vertices in pixels with no recorded traffic.
    """
    model = materialise(counts, "density-model")
    total_hits, num_categories = model.agg(
        F.coalesce(F.sum("hits"), F.lit(0)), F.count_distinct("category")
    ).first()
    pixels_per_side = grid.pixels_per_side(zoom)
    vertex_pixels = vertices.withColumns(
        {
            "gx": grid.cell_x("x", pixels_per_side),
            "gy": grid.cell_y("y", pixels_per_side),
        }
    )
    track_pixels = vertex_pixels.groupBy(track_key, "category", "gx", "gy").agg(
        F.count("*").alias("vertices")
    )
    track_pixels = lookup_join(
        materialise(track_pixels, "track-pixels"),
        sum_pixel_totals(model),
        ["gx", "gy"],
        "left",
    )
    track_pixels = lookup_join(
        track_pixels, model, ["gx", "gy", "category"], "left"
    ).fillna({"total": 0, "hits": 0})
    score_exprs = {
        "place_score": f"ln({total_hits + 1}D / (total + 1))",
        "class_score": f"ln((total + {num_categories + 1}) / (hits + 1))",
        "unseen_share": "int(total = 0)",
    }
    mean_scores = (
        F.expr(f"sum(vertices * {expr}) / sum(vertices) AS {name}")
        for name, expr in score_exprs.items()
    )
    return track_pixels.groupBy(track_key, "category").agg(*mean_scores)
