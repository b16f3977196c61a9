"""Prefix filtering for dissimilar documents that collide in LSH buckets, such as pages sharing a template.

Shingles are ordered globally by ascending frequency. If two sets share ``o`` shingles, their first common shingle is
at least ``o`` positions from the end of each. A match requires a large overlap, so that shingle must be in a prefix of
each set, and in an even shorter prefix of the smaller set (Xiao et al., 2008). Template shingles sort to the end and
produce no buckets, without introducing false negatives.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakemap.llm.shingles import SimilarityConfig, compute_shingle_sets
from wakemap.llm.word_arrays import iter_row_slices
from wakemap.operators.joins import lookup_join
from wakemap.sources.scratch import materialise


def build_prefix_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket`` and ``id`` rows such that any two near-duplicate texts with an ``id`` share a bucket."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text"):
            shingle_sets = [
                shingles.view("i8")
                for shingles in compute_shingle_sets(
                    batch["text"], similarity.shingle_words
                )
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    versioned_texts = texts.select("id", F.xxhash64("text").alias("version"), "text")
    shingle_sets = materialise(
        versioned_texts.mapInArrow(
            extract_shingles, "id long, version long, shingles array<long>"
        ),
        "crowded-sets",
    )
    shingles = shingle_sets.selectExpr(
        "id", "version", "bigint(size(shingles)) AS size", "explode(shingles) AS bucket"
    )
    shared_shingles = lookup_join(
        shingles, shingles.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )

    percent = similarity.percent
    frequency_window = Window.partitionBy("id", "version").orderBy(
        F.desc("count"), "bucket"
    )
    ranked = shared_shingles.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    in_short_prefix = (
        f"{100 + percent} * rest >= {2 * percent} * size AS may_be_smaller"
    )
    prefixes = ranked.filter(f"100 * rest >= {percent} * size").selectExpr(
        "bucket", "id", in_short_prefix
    )
    prefixes = materialise(prefixes, "prefixes")
    short_prefix_buckets = prefixes.filter("may_be_smaller").select("bucket").distinct()
    return lookup_join(
        prefixes.select("bucket", "id"), short_prefix_buckets, ["bucket"], "left_semi"
    )
