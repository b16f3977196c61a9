"""Mix sources to target weights using one hash threshold per source, which avoids sorting documents.

Each document has a deterministic hash. A source contributes zero or more full passes over its documents, plus the
documents whose hash is below its threshold. A larger budget only raises thresholds, so a smaller mix is always a
subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.operators.joins import lookup_join, table_join
from wakemap.operators.numbering import numbered
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import unique_column_name

HASH_BITS = 60
BUCKET_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
    size_column: str = "size",
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each document's ``source_size``, its source's ``target`` size, and its number of ``copies`` in the mix.

    The budget is ``budget_ratio`` times the total document size, allocated to sources by ``weights``, a table of
    ``source`` and ``weight``. Each target is capped at ``max_passes`` times the source's size, and the excess is
    redistributed to the other sources. Documents are never split, so a source misses its target by at most half a
    document; a document is included if exactly half of it fits.

    Null is treated as a separate source. A source with no weight or zero size contributes nothing. Null and negative
    sizes count as 0. Rows with the same id (including null) count as one document and get the same number of copies.
    """
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("mix"), F.lit(seed), id_column), 64 - HASH_BITS
    )
    size = F.greatest(F.col(size_column).cast("long"), F.lit(0))
    doc_sizes = materialise(
        docs.select(_null_safe_key(source_column), doc_hash, size).toDF(
            "source", "hash", "size"
        ),
        "sizes",
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_null_safe_key("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    targets = compute_capped_targets(
        materialise(sources.join(weights, "source", "left"), "sources"),
        budget_ratio,
        max_passes,
    )

    full_passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumns(
        {
            "passes": full_passes,
            "budget": F.col("target") - full_passes * F.col("source_size"),
        }
    )
    thresholds = compute_hash_thresholds(
        doc_sizes, targets.filter("budget > 0").select("source", "budget")
    )
    plans = targets.join(thresholds.drop("budget"), "source", "left").fillna(
        {"threshold": 0}
    )

    join_key = unique_column_name(docs, "key")
    plan_column = unique_column_name(docs, "plan")
    plans = plans.select(
        "source", F.struct("source_size", "target", "passes", "threshold")
    ).toDF(join_key, plan_column)
    docs_with_plan = lookup_join(
        docs.withColumn(join_key, _null_safe_key(source_column)), plans, [join_key]
    )
    copies = F.col(plan_column)["passes"] + (
        doc_hash < F.col(plan_column)["threshold"]
    ).cast("long")
    output_columns = {
        "source_size": F.col(plan_column)["source_size"],
        "target": F.col(plan_column)["target"],
        "copies": copies,
    }
    return docs_with_plan.withColumns(output_columns).drop(join_key, plan_column)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 0-based ``copy`` index."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(0L, copies - 1))")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    sources, _ = numbered(sources, "number", F.asc_nulls_last("source"))
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("number") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def compute_capped_targets(
    sources: DataFrame, budget_ratio: float, max_passes: float
) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    Uses water-filling: every source gets the same size per unit of weight, up to its cap. That rate is raised until
    the budget is allocated or every source is capped. Each iteration collects one aggregate row to the driver.
    """
    if budget_ratio < 0 or max_passes < 0:
        raise ValueError("the budget and the number of passes cannot be negative")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_passes)
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget_ratio)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def compute_hash_thresholds(
    doc_sizes: DataFrame, budgets: DataFrame, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Find, per ``source`` and ``budget``, the ``hash`` ``threshold`` below which ``size`` sums closest to the budget.

    A source may have several budgets, each less than its size, and their thresholds select nested subsets. Sizes are
    aggregated into a histogram over the hash's leading bits. Only the bucket in which a budget is exhausted is
    refined using the next bits, until it contains a single hash. A window partition never exceeds one histogram.
    """
    thresholds = []
    pending = budgets.selectExpr(
        "source", "budget", "budget AS unspent", "0L AS prefix"
    )
    for remaining_bits in range(HASH_BITS, 0, -bucket_bits):
        with_prefix = doc_sizes.withColumn(
            "prefix", F.shiftright("hash", remaining_bits)
        )
        bucket = F.shiftright("hash", max(0, remaining_bits - bucket_bits))
        histogram = (
            table_join(with_prefix, pending, ["source", "prefix"])
            .groupBy("source", "budget", "unspent", bucket.alias("prefix"))
            .agg(
                F.sum("size").alias("size"),
                F.min("hash").alias("lowest"),
                F.max("hash").alias("highest"),
            )
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source", "budget").orderBy("prefix")
        ) - F.col("size")
        histogram = histogram.withColumn("unspent", F.col("unspent") - preceding_size)
        boundary_buckets = materialise(
            histogram.filter("unspent >= 0 AND unspent < size"), "boundary-buckets"
        )
        resolved = boundary_buckets.filter("lowest = highest")
        thresholds.append(
            resolved.selectExpr(
                "source", "budget", "lowest + int(2 * unspent >= size) AS threshold"
            )
        )
        pending = boundary_buckets.filter("lowest < highest").select(*pending.columns)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, thresholds)


def _null_safe_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key, since null struct fields compare equal."""
    return F.struct(F.col(source_column).alias("name"))
