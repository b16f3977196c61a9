"""Test the code paths for large or skewed data, triggered on small data by lowering their thresholds."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql
from tests.odd_tables import START_TIME
from tests.shapes import parse_wkb_lines
from wakemap.canvas import Canvas
from wakemap.operators import encounters, fixes
from wakemap.operators.joins import lookup_join, salted_join
from wakemap.operators.numbering import numbered
from wakemap.operators.quantiles import summarise_distribution
from wakemap.operators.raster import rasterise_tracks
from wakemap.plans.preprocess import preprocess
from wakemap.queries import feed_sql
from wakemap.sources.tables import read_table


@pytest.fixture
def facts(spark):
    return spark.range(6000).selectExpr("if(id < 4000, 0, id % 50) AS key", "id")


@pytest.fixture
def lookup(spark):
    return spark.range(60).selectExpr("id % 30 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_limit_matches_plain_join(facts, lookup, how):
    assert_same_table(
        lookup_join(facts, lookup, ["key"], how, max_rows=10),
        facts.join(lookup, "key", how).toArrow(),
    )


def test_salted_join_spreads_hot_key_across_partitions(facts, lookup):
    joined_df = salted_join(facts, lookup, ["key"], rows_per_salt=100)
    assert_same_table(joined_df, facts.join(lookup, "key").toArrow())
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < joined_df.count() / 3


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(400_000).selectExpr("id", "sha2(string(id), 256) AS ballast")
    ranked_df, row_count = numbered(df, "rank", F.desc("id"))
    assert len(ranked_df.inputFiles()) > 1
    assert ranked_df.filter(F.col("rank") == row_count - F.col("id")).count() == 400_000


@pytest.mark.parametrize("share", [0, 0.5, 0.98, 1])
def test_quantiles_are_exact_regardless_of_histogram_binning(spark, share):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.lognormal(-3, 2, 5000),
        "within one bar": 1 + rng.random(2000) * 1e-7,
        "across a gap": np.repeat([3.0, 3.0000001, 9e9, 9.0000001e9], 25),
        "single": np.array([7.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = spark.createDataFrame(rows, "name string, n double")
    for name, *stats in summarise_distribution(df, "n", share, "name").collect():
        values = groups.pop(name)
        assert stats == pytest.approx(
            [len(values), values.sum(), values.max(), np.quantile(values, share)],
            rel=1e-13,
        )
    assert not groups


def test_encounters_are_unchanged_when_dense_cells_are_salted(spark, odd_dir):
    positions_df = fixes.fixes(read_table(spark, odd_dir, "position_reports"))
    density_df = encounters.encounter_density(
        encounters.encounters(positions_df, 300, 7, vessels_per_salt=1)
    )
    assert_same_table(density_df, run_sql(feed_sql.ENCOUNTER_DENSITY, odd_dir))


def test_track_spanning_many_slices_is_one_line_without_duplicate_vertices(
    spark, tmp_path
):
    vertices = [(step / 1000, -step / 500) for step in range(900)]
    rows = [
        (7, START_TIME + timedelta(minutes=5 * step), *lon_lat)
        for step, lon_lat in enumerate(vertices)
    ]
    positions_df = spark.createDataFrame(
        rows, "vessel_id long, reported_at timestamp, lon double, lat double"
    )
    fixes.assemble_tracks(positions_df).write.parquet(str(tmp_path / "lines"))
    (track,) = spark.read.parquet(str(tmp_path / "lines")).collect()
    assert (track.n_vertices, parse_wkb_lines(track.shape)) == (900, [vertices])

    stored_df = preprocess(
        spark, str(tmp_path / "lines"), str(tmp_path / "store")
    ).tracks()
    assert stored_df.count() == 1
    assert (
        rasterise_tracks(stored_df, Canvas.world(10)).agg(F.max("hits")).first()[0] == 1
    )
