"""Cluster near-duplicate documents using banded min-max hash signatures (LSH), verified on full shingle sets.

Documents that match in a band share a bucket. Only enough edges to connect each cluster are needed, so a bucket's
pairs are never fully enumerated. The search runs in passes:

1. Each component proposes a few of its best candidate pairs with other components in its buckets.
2. The candidates are verified on the full shingle sets, and verified edges merge components.
3. A document is removed from a bucket once the bucket is a single component or has no unchecked pair involving it.

The first pass only probes large buckets and allows one pair per component. This already connects most of a large
duplicate cluster, at a cost linear in its size. Later passes raise the quota until every candidate has been checked.
Documents still unmatched in a large bucket by then are searched again, bucketed by their rarest shingles.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.llm.bucket_search import (
    propose_pairs,
    explode_to_tiles,
    with_bucket_layout,
)
from wakemap.llm.components import connected_components
from wakemap.llm.prefix_filter import build_prefix_buckets
from wakemap.llm.shingles import (
    MinMaxHasher,
    SimilarityConfig,
    build_parity_bitmap,
    compute_shingle_sets,
)
from wakemap.llm.word_arrays import iter_row_slices
from wakemap.operators.joins import lookup_join, table_join
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import quoted, unique_column_name

BLOCK_SIZE = 256
WIDENING = 32

_BEYOND_ANY_TILE = 2**30


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each document's integer id with ``n_shingles``, ``component_id`` and ``kept``.

    The component id is the smallest id in the connected component, and the document with that id is kept.
    Null texts and texts without words match nothing. Rows with a null id also match nothing; they have a null
    component and are kept. Rows with the same id form one graph node, and duplicate rows are searched only once.
    """
    if not 0 < similarity.percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    texts = docs.select(F.col(id_column).cast("long"), text_column).toDF("id", "text")
    sketches = materialise(_compute_sketches(texts, similarity), "sketches")

    identical_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id"), F.max("id"))
    )
    identical_sets = (
        identical_sets.toDF("digest", "first", "last")
        .filter("first < last")
        .drop("last")
    )
    sketches = lookup_join(sketches, identical_sets, ["digest"], "left")
    sketches = sketches.withColumn(
        "first", F.expr("if(id IS NULL, NULL, coalesce(first, id))")
    )
    roots = _find_components(
        sketches.filter("id = first"), texts, similarity, block_size
    ).toDF("first", "root")

    with_roots = table_join(
        sketches.select("id", "n_shingles", "first"), roots, ["first"], "left"
    )
    component = F.coalesce("root", "first")
    is_kept = component.eqNullSafe(F.col("id"))
    return with_roots.select("id", "n_shingles", component, is_kept).toDF(
        id_column, "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates`` with all their columns, deduplicating repeated rows."""
    keep_flags = find_near_duplicates(
        docs, similarity, text_column=text_column, id_column=id_column
    )
    keep_flags = (
        keep_flags.groupBy(id_column)
        .agg(F.max("kept"), F.count("*"))
        .toDF("id", "kept", "copies")
    )
    keep_column = unique_column_name(docs, "stays")
    duplicate_ids = materialise(
        keep_flags.filter("NOT kept OR copies > 1")
        .drop("copies")
        .toDF(id_column, keep_column),
        "copies",
    )
    flagged_docs = table_join(docs, duplicate_ids, [id_column], "left")
    doc_columns = [*map(quoted, docs.columns)]
    unique_docs = flagged_docs.filter(F.col(keep_column).isNull()).select(doc_columns)
    if duplicate_ids.filter(F.col(keep_column)).isEmpty():
        return unique_docs
    duplicate_groups = flagged_docs.filter(F.col(keep_column)).groupBy(
        id_column, text_column
    )
    return unique_docs.unionByName(
        duplicate_groups.agg(F.first(F.struct(doc_columns)).alias(keep_column)).select(
            f"{keep_column}.*"
        )
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinMaxHasher(similarity)
        for batch in iter_row_slices(batches, "text"):
            shingle_sets = list(
                compute_shingle_sets(batch["text"], similarity.shingle_words)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "buckets": [hasher.buckets(shingles) for shingles in shingle_sets],
                    "bitmap": [
                        build_parity_bitmap(shingles) for shingles in shingle_sets
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "id long, n_shingles long, digest binary, buckets array<long>, bitmap binary",
    )


class _LinkSearch:
    """Tracks the candidate pairs checked so far and the connected ``components`` formed by the matching ones."""

    def __init__(
        self,
        texts: DataFrame,
        bitmaps: DataFrame,
        similarity: SimilarityConfig,
        block_size: int,
    ) -> None:
        self._texts = texts
        self._bitmaps = bitmaps
        self._similarity = similarity
        self._block_size = block_size
        self._tried = texts.limit(0).selectExpr("id AS a", "id AS b", "true AS linked")
        self.components = texts.limit(0).selectExpr("id", "id AS component")

    def connect(self, members: DataFrame, leave_crowded: bool) -> list[DataFrame]:
        """Run search passes over ``members`` (``bucket``, ``id``, ``component``) until none are pending.

        If ``leave_crowded`` is set, buckets flagged ``is_crowded`` are only probed and their member ids are returned.
        """
        members = members.withColumn("earlier", F.lit(None).cast("double"))
        quota = 1
        deferred_ids = []
        while not members.isEmpty():
            members = with_bucket_layout(members, self._block_size)
            if (
                leave_crowded
                and quota > 1
                and not members.filter("is_crowded").isEmpty()
            ):
                deferred_ids.append(members.filter("is_crowded").select("id"))
                members = members.filter("NOT is_crowded")
            members = self._pass_over(members, quota)
            quota = min(quota * WIDENING, _BEYOND_ANY_TILE)
        return deferred_ids

    def _pass_over(self, members: DataFrame, quota: int) -> DataFrame:
        tiles = explode_to_tiles(members, self._block_size, seed=quota).join(
            self._bitmaps, "id"
        )
        candidates = materialise(
            propose_pairs(tiles, self._similarity, quota), "proposals"
        )
        pairs = materialise(
            _select_best_pairs(
                candidates.join(self._tried, ["a", "b"], "left_anti"), quota**2
            ),
            "pairs",
        )
        if not pairs.isEmpty():
            checked_pairs = materialise(
                _confirmed(pairs, self._texts, self._similarity), "tried-pairs"
            )
            self._tried = self._tried.unionByName(checked_pairs)
            self.components = connected_components(
                self._tried.filter("linked").select("a", "b")
            )
        return _select_pending_members(
            members,
            candidates.join(self._tried, ["a", "b"], "left_anti"),
            self.components,
        )


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the ``component`` of each ``id`` that has at least one near-duplicate."""
    members = materialise(
        _find_shared_buckets(
            sketches.select(F.explode("buckets").alias("bucket"), "id")
        ),
        "buckets",
    )
    candidate_ids = materialise(members.select("id").distinct(), "candidates")
    texts, bitmaps = (
        materialise(table_join(df, candidate_ids, ["id"], "left_semi"), "candidates")
        for df in (texts, sketches.select("id", "n_shingles", "bitmap"))
    )
    # Duplicate rows would fan out in every join. Comparing counts detects them without shuffling the texts.
    if texts.count() > candidate_ids.count():
        members, texts, bitmaps = (
            materialise(df.distinct(), "candidates") for df in (members, texts, bitmaps)
        )
    search = _LinkSearch(texts, bitmaps, similarity, block_size)
    if deferred_ids := search.connect(
        members.withColumn("component", F.col("id")), leave_crowded=True
    ):
        deferred_texts = lookup_join(
            texts, reduce(DataFrame.union, deferred_ids).distinct(), ["id"], "left_semi"
        )
        members = _find_shared_buckets(build_prefix_buckets(deferred_texts, similarity))
        search.connect(
            _with_components(members, search.components), leave_crowded=False
        )
    return search.components


def _select_pending_members(
    members: DataFrame, unchecked_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members to process in the next pass, with their updated components."""
    unchecked_members = unchecked_pairs.select(
        "bucket", F.explode(F.array_distinct(F.array("a", "b"))).alias("id")
    )
    exhaustive_pending = lookup_join(
        members.filter("is_exhaustive"),
        unchecked_members,
        ["bucket", "id"],
        "left_semi",
    )
    pending = exhaustive_pending.unionByName(
        members.filter("NOT is_exhaustive")
    ).selectExpr("bucket", "id", "disorder AS earlier")
    return _with_components(pending, components)


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = table_join(members, components, ["id"], "left")
    return materialise(
        joined.withColumn("component", F.coalesce("component", "id")), "buckets"
    )


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``id`` for buckets with multiple documents, deduplicating buckets with the same members."""
    fingerprint = F.struct(
        F.count("*").alias("size"),
        F.min("id").alias("first"),
        F.sum(F.hash("id")).alias("checksum"),
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(fingerprint.alias("roll"), F.max("id").alias("last"))
        .filter("roll.first < last")
    )
    distinct_buckets = (
        shared_buckets.groupBy("roll")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return lookup_join(members, distinct_buckets, ["bucket"], "left_semi")


def _select_best_pairs(candidates: DataFrame, num_slots: int) -> DataFrame:
    """Hash each component's pairs from all buckets and tiles into ``num_slots`` slots and keep the best per slot."""
    pairs_by_slot = candidates.filter("owner IS NOT NULL").groupBy(
        "owner", F.pmod(F.xxhash64("a", "b"), F.lit(num_slots))
    )
    return pairs_by_slot.agg(
        F.min(F.struct("differences", "a", "b")).alias("best")
    ).select("best.a", "best.b")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each pair ``a``, ``b`` on its full shingle sets and record the result in ``linked``."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "b_text"):
            shingle_sets = (
                compute_shingle_sets(batch[name], similarity.shingle_words)
                for name in ("a_text", "b_text")
            )
            yield batch.select(["a", "b"]).append_column(
                "linked", pa.array(map(similarity.links, *shingle_sets), pa.bool_())
            )

    with_texts = pairs
    for side in ("a", "b"):
        side_texts = table_join(
            texts.toDF(side, f"{side}_text"), pairs.select(side), [side], "left_semi"
        )
        with_texts = with_texts.join(side_texts, side)
    return with_texts.mapInArrow(verify_pairs, "a long, b long, linked boolean")
