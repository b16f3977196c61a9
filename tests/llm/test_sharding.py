"""Tests for exact shard sizes and shuffle uniformity."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from wakemap.llm.queries import shuffled_shards
from wakemap.llm.robust_covariance import chi_square_quantile
from wakemap.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    sample_hypergeometric,
    write_shards,
)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sample_counts = Counter(
        tuple(sample_hypergeometric(np.array([3, 0, 2, 5]), 4, rng))
        for _ in range(10_000)
    )
    for (k0, k1, k2, k3), count in sample_counts.items():
        n_combinations = (
            math.comb(3, k0) * math.comb(0, k1) * math.comb(2, k2) * math.comb(5, k3)
        )
        assert count / 10_000 == pytest.approx(
            n_combinations / math.comb(10, 4), abs=0.015
        )


def test_communication_matrix_preserves_marginals_for_trillions_of_rows():
    row_totals = np.full(1000, 3 * 10**9)
    column_totals = np.full(8, 375 * 10**9)
    matrix = sample_communication_matrix(
        row_totals, column_totals, np.random.default_rng(0)
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == row_totals).all()
        and (matrix.sum(axis=0) == column_totals).all()
    )


@pytest.mark.parametrize(
    ("rows", "shards"), [(0, 8), (3, 8), (1003, 8), (1003, 70), (50, 1)]
)
def test_assigns_unique_slots_with_exact_shard_sizes(spark, rows, shards):
    duplicate_or_null_id = F.when(F.col("id") % 7 > 0, F.floor(F.col("id") / 2))
    df = spark.range(rows).withColumns(
        {
            "doc_id": duplicate_or_null_id,
            "shard": F.lit("stale"),
            "row": F.lit(1),
            "a.b": F.lit(2),
        }
    )
    sharded_df = assign_shards(df, shards, ["doc_id"])
    assert sharded_df.columns == [*df.columns, "slot"]
    actual = sharded_df.collect()
    assert sorted(row.id for row in actual) == list(range(rows))
    assert sorted((row.shard, row.slot) for row in actual) == sorted(
        (i % shards, i // shards) for i in range(rows)
    )


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def collect_assignments(input_df, seed: int) -> np.ndarray:
        return np.array(
            sorted(assign_shards(input_df, 4, ["id"], seed, blocks=16).collect())
        )

    df = spark.range(8000)
    baseline = collect_assignments(df, 0)
    repartitioned = collect_assignments(df.repartition(3), 0)
    reseeded = collect_assignments(df, 1)
    assert (baseline == repartitioned).all()
    assert (
        np.abs(
            np.corrcoef(np.column_stack([baseline, reseeded[:, 1:]]).T) - np.eye(5)
        ).max()
        < 0.05
    )
    assert np.mean(baseline[1:, 1] == baseline[:-1, 1]) == pytest.approx(0.25, abs=0.03)


def test_plan_has_no_python_operators_and_parts_are_written_in_slot_order(
    spark, tmp_path
):
    sharded_df = assign_shards(spark.range(100), 2, ["id"])
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_part=20)
    second_part = spark.read.parquet(str(tmp_path / "shards/shard=1/part=1"))
    assert [row.slot for row in second_part.collect()] == [*range(20, 40)]


def test_permutations_of_four_adjacent_rows_are_equally_likely(spark):
    assignments = [
        (shard, slot)
        for _, shard, slot in sorted(
            assign_shards(spark.range(24_000), 3, ["id"]).collect()
        )
    ]
    permutation_counts = Counter(
        tuple(sorted(range(4), key=batch.__getitem__))
        for batch in itertools.batched(assignments, 4)
    )
    chi_square = sum(
        (permutation_counts[permutation] - 250) ** 2 / 250
        for permutation in itertools.permutations(range(4))
    )
    assert chi_square < chi_square_quantile(0.999, 23)


def test_write_preserves_existing_part_column(spark, tmp_path):
    df = spark.range(5).withColumn("part", F.lit("chapter one"))
    write_shards(assign_shards(df, 2, ["id"]), str(tmp_path / "shards"))
    assert [
        row.part for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    ] == ["chapter one"] * 5


def test_shards_null_and_long_texts_with_correct_size_and_checksum(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long é " * 500_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_texts = [(text or "").encode() for text in texts]
    actual = collect_by_doc_id(
        shuffled_shards(spark, str(tmp_path)), "size", "text_crc32"
    )
    assert actual == [(len(text) + 1, zlib.crc32(text)) for text in encoded_texts]
