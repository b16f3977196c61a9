"""Tests for source mixing targets and hash thresholds, checked against a sort-based reference."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents
from wakemap.llm.mixing import (
    HASH_BITS,
    compute_capped_targets,
    assign_cyclic_weights,
    compute_hash_thresholds,
    mix_sources,
    explode_copies,
)
from wakemap.llm.queries import with_size

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(name,) for name in ["b", None, "", "B", "é", "b", "a10", "a9"]],
        "source string",
    )
    weights = dict(assign_cyclic_weights(docs, (3, 1, 2)).collect())
    assert weights == {"": 3, "B": 1, "a10": 2, "a9": 3, "b": 1, "é": 2, None: 3}


@pytest.mark.parametrize(
    ("ratio", "targets"),
    [(0.01, [4, 4, 2, 0, 0]), (1.5, [20, 580, 900, 0, 0]), (9, [20, 580, 1200, 0, 0])],
)
def test_excess_budget_from_capped_sources_is_redistributed(spark, ratio, targets):
    sources = spark.createDataFrame(
        [(10, 2), (290, 2), (600, 1), (100, None), (0, 5)],
        "source_size long, weight int",
    )
    assert [
        row.target
        for row in compute_capped_targets(sources, ratio, max_passes=2).collect()
    ] == pytest.approx(targets)


def test_thresholds_match_sorted_reference_and_are_monotonic(spark):
    rng = random.Random(0)
    rows = sorted(
        ("a", rng.getrandbits(HASH_BITS), rng.choice([0, 1, 5, 400]))
        for _ in range(300)
    )
    prefix_sums = [0, *itertools.accumulate(size for *_, size in rows)]
    budgets = [
        0.25,
        17.0,
        float(prefix_sums[100]),
        prefix_sums[-1] / 2,
        prefix_sums[-1] - 0.25,
    ]
    sizes_df = spark.createDataFrame(rows, "source string, hash long, size long")
    budgets_df = spark.createDataFrame(
        [("a", budget) for budget in budgets], ["source", "budget"]
    )
    actual = compute_hash_thresholds(sizes_df, budgets_df, bucket_bits=5)
    actual = sorted(actual.select("budget", "threshold").collect())
    assert [budget for budget, _ in actual] == sorted(budgets)
    assert [threshold for _, threshold in actual] == sorted(
        threshold for _, threshold in actual
    )
    for budget, threshold in actual:
        sampled_size = sum(
            size for _, hash_value, size in rows if hash_value < threshold
        )
        assert abs(sampled_size - budget) == min(
            abs(total - budget) for total in prefix_sums
        )


def test_mix_of_edge_case_rows_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot", "hot", "hot", "b", "", None]), rng.randint(0, 40))
        for i in range(900)
    ]
    rows += [
        (900, "void", 0),
        (901, "void", None),
        (902, "b", -5),
        (None, "b", 7),
        (903, "hot", 9),
        (903, "hot", 9),
    ]
    docs = spark.createDataFrame(rows, DOC_SIZE_SCHEMA).withColumns(
        dict.fromkeys(["key", "plan", "target", "hash"], F.lit(1))
    )
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    mixed = mix_sources(docs, weights, budget_ratio=1.5, max_passes=2)
    actual = mixed.collect()
    assert Counter(actual) == Counter(
        mix_sources(docs.repartition(3), weights, 1.5, 2).collect()
    )
    assert len(actual) == len(rows) and {
        (row.key, row.plan, row.hash) for row in actual
    } == {(1, 1, 1)}
    assert {row.copies for row in actual} <= {0, 1, 2}
    assert explode_copies(mixed).count() == sum(row.copies for row in actual)

    targets = {row.source: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(max(size or 0, 0) for *_, size in rows)
    )
    for source, target in targets.items():
        assert (
            abs(
                sum(
                    row.copies * max(row.size or 0, 0)
                    for row in actual
                    if row.source == source
                )
                - target
            )
            <= 20
        )


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], DOC_SIZE_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []


@pytest.mark.parametrize(("ratio", "copies"), [(0.49, 0), (0.5, 1), (1.5, 2)])
def test_long_document_is_sampled_when_at_least_half_fits_budget(spark, ratio, copies):
    docs = with_size(
        documents(spark, ["word " * 1_000_000]).withColumn("source", F.lit("a"))
    )
    (mixed,) = (
        mix_sources(docs, assign_cyclic_weights(docs, (1,)), ratio, max_passes=2)
        .select("size", "copies")
        .collect()
    )
    assert mixed == (1_000_000, copies)
