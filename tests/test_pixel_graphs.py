"""Test lanes, anchorages and sailing distances against reference flood fill, DBSCAN and breadth-first search.

Tiny block sizes force many iterations on a small grid; production block sizes only need that many on a large one.
"""

import math
import random
from collections import Counter

import pytest

from tests import brute_force
from tests.compare import collect_by_pixel, run_sql
from wakemap.operators.components import label_connected_pixels, find_density_clusters
from wakemap.operators.routes import compute_hub_distances
from wakemap.queries import density, feed, feed_sql, levels_sql


def generate_random_pixels(
    seed: int, size: int, fill_ratio: float
) -> dict[tuple[int, int], int]:
    rng = random.Random(seed)
    return {
        (x, y): rng.randint(1, 9)
        for x in range(size)
        for y in range(size)
        if rng.random() < fill_ratio
    }


def create_pixels_df(spark, weights: dict):
    return spark.createDataFrame(
        [(*pixel, weight) for pixel, weight in weights.items()],
        "gx long, gy long, n long",
    )


def reference_components(weights: dict, distance_squared: int) -> dict:
    roots = brute_force.flood_fill(weights, distance_squared)
    sums = Counter()
    for pixel, root in roots.items():
        sums[root] += weights[pixel]
    sizes = Counter(roots.values())
    return {pixel: (*root, sizes[root], sums[root]) for pixel, root in roots.items()}


def read_pixel_totals(data_dir: str, zoom: int) -> dict:
    pyramid = run_sql(levels_sql.STORED_PYRAMID, data_dir).to_pandas()
    return pyramid[pyramid.zoom == zoom].groupby(["gx", "gy"]).hits.sum().to_dict()


@pytest.mark.parametrize(
    ("share", "distance_squared", "max_links"), [(0.42, 2, 0), (0.05, 25, 30)]
)
def test_components_merge_across_blocks_of_growing_size(
    spark, share, distance_squared, max_links
):
    weights = generate_random_pixels(1, 90, share)
    actual = label_connected_pixels(
        create_pixels_df(spark, weights),
        "n",
        distance_squared,
        block_px=6,
        max_links=max_links,
    )
    assert collect_by_pixel(actual, *actual.columns[2:]) == reference_components(
        weights, distance_squared
    )


def test_dbscan_labels_core_border_and_noise_pixels(spark):
    weights = generate_random_pixels(2, 120, 0.03)
    expected = brute_force.dbscan(weights, 25, 20)
    point_types = {(is_core, gx is None) for _, is_core, gx, _ in expected.values()}
    assert point_types == {(True, False), (False, False), (False, True)}
    actual = find_density_clusters(create_pixels_df(spark, weights), "n", 25, 20)
    assert (
        collect_by_pixel(actual, "n", "is_core", "cluster_gx", "cluster_gy") == expected
    )


def test_hub_distances_propagate_across_many_blocks(spark):
    pixels = (
        generate_random_pixels(3, 24, 0.45)
        | {(x, 30 + x % 2): 1 for x in range(90)}
        | {(200, 200): 1}
    )
    hubs = {(0, 30), *list(pixels)[:200:45]}
    pixels_df = spark.createDataFrame(
        [(*pixel, pixel in hubs) for pixel in pixels],
        "gx long, gy long, is_hub boolean",
    )
    actual = compute_hub_distances(pixels_df, block_px=9, halo_px=1)
    assert collect_by_pixel(
        actual, "n_steps", "hub_gx", "hub_gy"
    ) == brute_force.bfs_nearest_hubs(pixels, hubs)


def test_traffic_lanes(spark, data_dir):
    busy_pixels = {
        pixel: total
        for pixel, total in read_pixel_totals(data_dir, 7).items()
        if total >= 5
    }
    lanes = density.traffic_lane_components(spark, data_dir)
    assert collect_by_pixel(
        lanes, "lane_gx", "lane_gy", "lane_pixels", "lane_hits"
    ) == reference_components(busy_pixels, 2)


def test_sea_routes(spark, data_dir):
    totals = read_pixel_totals(data_dir, 4)
    ranked = sorted(
        totals, key=lambda pixel: (-totals[pixel], brute_force.north_west_first(pixel))
    )
    expected = brute_force.bfs_nearest_hubs(
        totals, ranked[: math.ceil(len(ranked) / 50)]
    )
    assert (
        collect_by_pixel(
            density.sea_route_distances(spark, data_dir), "n_steps", "hub_gx", "hub_gy"
        )
        == expected
    )


def test_anchorages(spark, data_dir):
    pixels = run_sql(feed_sql.MOTIONLESS_FIXES_PER_PIXEL, data_dir).to_pylist()
    expected = brute_force.dbscan(
        {(pixel["gx"], pixel["gy"]): pixel["fixes"] for pixel in pixels}, 25, 20
    )
    actual = feed.anchorage_clusters(spark, data_dir)
    assert (
        collect_by_pixel(actual, "fixes", "is_core", "cluster_gx", "cluster_gy")
        == expected
    )
