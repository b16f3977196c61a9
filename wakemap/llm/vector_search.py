"""Exact top-k inner product search over a forest of M-trees stored as a table of pages.

Vectors are partitioned into Voronoi cells around pivots, with one or more trees per cell. A query first searches one
tree of its most promising cell. The k-th score found there is a lower bound that prunes every cell unable to match it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wakemap.llm.m_tree import MTree, Page, build_tree
from wakemap.llm.routing import (
    VoronoiCells,
    choose_pivots,
    pad_or_truncate,
    find_nearest_pivots,
)
from wakemap.llm.shipping import BroadcastObject
from wakemap.llm.word_arrays import expand_counts
from wakemap.operators.joins import lookup_join, table_join
from wakemap.session import get_num_partitions
from wakemap.sources.scratch import materialise

TREE_SIZE = 8000
PAGE_SIZE = 256
QUERIES_PER_TASK = 4096
# These limits bound the pivot sample, and therefore everything that is collected or broadcast.
MAX_CELLS = 4096
MAX_SAMPLE_VALUES = 1 << 22
SAMPLES_PER_CELL = 32

_LEAST_LONG, _GREATEST_LONG = -(2**63), 2**63 - 1
_PAGE_SCHEMA = (
    "tree long, page long, reach double, is_leaf boolean, entries array<long>, vectors array<long>, "
    "radii array<double>, parent_distances array<double>, pivot array<double>, cover double"
)
_RESULT_COLUMNS = ("query_id", "vec_id", "score", "least_score")
_VECTORS_PER_BATCH = 512


def quantise(
    df: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)``, so that scores and ties are exact.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Components are clamped to
    the range of a long.
    """
    components = F.col(vector_column).cast("array<double>")
    valid_rows = df.filter(
        F.col(id_column).isNotNull()
        & F.forall(components, lambda x: F.abs(x) < math.inf)
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return valid_rows.select(
        F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")
    )


def build_index(
    vectors: DataFrame, tree_size: int = TREE_SIZE, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Index the quantised ``vectors``, returning one row per tree page. Write it out to reuse it across searches.

    Pivots come from a bounded sample, but every vector is indexed. Each cell is hash-partitioned by id into trees of up
    to about ``tree_size`` vectors, so duplicate vectors cause no skew. A root page also stores its cell's ``pivot`` and
    the tree's covering radius around it, ``cover``. Vectors of different lengths are padded with zeros.
    """
    pivots = BroadcastObject(vectors.sparkSession, _sample_pivots(vectors, tree_size))

    @F.arrow_udf("long")
    def assign_cell(batch: pa.Array) -> pa.Array:
        chunks = (
            _pad_vectors(batch[start : start + _VECTORS_PER_BATCH])
            for start in range(0, len(batch), _VECTORS_PER_BATCH)
        )
        return pa.chunked_array(
            [find_nearest_pivots(chunk, pivots.value) for chunk in chunks], pa.int64()
        ).combine_chunks()

    def build_tree_pages(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        tree_vectors = _pad_vectors(rows["vector"].combine_chunks())
        pivot = pivots.value[rows["tree"][0].as_py() % MAX_CELLS]
        tree = build_tree(rows["vec_id"].to_numpy(), tree_vectors, page_size)
        width = max(tree_vectors.shape[1], len(pivot))
        covering_radius = np.linalg.norm(
            pad_or_truncate(tree_vectors, width) - pad_or_truncate(pivot, width), axis=1
        ).max()
        non_root_nulls = [None] * (len(tree.pages) - 1)
        is_leaf, entries, page_vectors, radii, parent_distances = zip(*tree.pages)
        return pa.table(
            {
                "tree": pa.repeat(rows["tree"][0], len(tree.pages)),
                "page": np.arange(len(tree.pages)),
                "reach": pa.repeat(tree.reach, len(tree.pages)),
                "is_leaf": is_leaf,
                "entries": entries,
                "vectors": [matrix.ravel() for matrix in page_vectors],
                "radii": radii,
                "parent_distances": parent_distances,
                "pivot": [*non_root_nulls, pivot],
                "cover": [*non_root_nulls, covering_radius],
            }
        )

    with_cell = materialise(
        vectors.select("vec_id", "vector", assign_cell("vector").alias("cell")),
        "placed-vectors",
    )
    with_tree = with_cell.join(
        F.broadcast(_count_partitions(with_cell, "cell", tree_size)), "cell"
    )
    with_tree = with_tree.select(
        "vec_id",
        "vector",
        (F.col("cell") + MAX_CELLS * _hash_partition_id()).alias("tree"),
    )
    return _group_without_coalescing(with_tree, "tree").applyInArrow(
        build_tree_pages, _PAGE_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Find the ``k`` highest-scoring vectors for each quantised query, or all of them if there are fewer.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. With
    ``exclude_self``, vectors with the query's id are skipped. A duplicate vector can match once per row, while
    duplicate queries are deduplicated. Scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    initial_results, visits = plan_search(
        index, queries, k, exclude_self, queries_per_task
    )
    candidates = initial_results.unionByName(
        _search_trees(index, visits, k, exclude_self, queries_per_task)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def plan_search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    queries_per_task: int = QUERIES_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Return each query's results from its initial tree, and one row for each other ``tree`` it must still visit."""
    roots = index.filter("cover IS NOT NULL").withColumn(
        "cell", F.col("tree") % MAX_CELLS
    )
    cell_stats = (
        roots.groupBy("cell")
        .agg(F.first("pivot"), F.max("cover"), F.max("reach"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, pivots, covering_radii, reaches = (
        column.combine_chunks() for column in cell_stats.columns
    )
    cells = VoronoiCells(
        cell_ids.to_numpy(),
        _pad_vectors(pivots),
        covering_radii.to_numpy(),
        reaches.to_numpy(),
    )
    broadcast_cells = BroadcastObject(index.sparkSession, cells)

    @F.arrow_udf("long")
    def find_initial_cell(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_cells.value.most_promising(query.values.to_numpy())
                for query in batch
            ],
            pa.int64(),
        )

    @F.arrow_udf("array<long>")
    def find_candidate_cells(batch: pa.Array, scores: pa.Array) -> pa.Array:
        candidates = map(
            broadcast_cells.value.able_to_reach,
            (query.values.to_numpy() for query in batch),
            scores.to_pylist(),
        )
        return pa.array(list(candidates), pa.list_(pa.int64()))

    queries = (
        queries.select("vec_id", "vector")
        .filter(F.lit(cell_stats.num_rows > 0))
        .distinct()
    )
    initial_trees = roots.groupBy("cell").agg(F.min("tree").alias("tree"))
    routed = (
        queries.withColumn("cell", find_initial_cell("vector"))
        .join(F.broadcast(initial_trees), "cell")
        .drop("cell")
    )
    routed = materialise(routed, "queries")
    unbounded = routed.withColumn("least_score", F.lit(None).cast("long"))
    initial_results = materialise(
        _search_trees(index, unbounded, k, exclude_self, queries_per_task),
        "first-results",
    )

    lower_bounds = (
        initial_results.groupBy("query_id")
        .agg(F.max("least_score"))
        .toDF("vec_id", "least_score")
    )
    bounded = routed.withColumnRenamed("tree", "searched").join(
        lower_bounds, "vec_id", "left"
    )
    query_cells = bounded.withColumn(
        "cell", F.explode(find_candidate_cells("vector", "least_score"))
    )
    visits = lookup_join(query_cells, roots.select("cell", "tree"), ["cell"]).filter(
        "tree != searched"
    )
    return initial_results, materialise(visits.select(unbounded.columns), "tree-visits")


def _sample_pivots(vectors: DataFrame, tree_size: int) -> np.ndarray:
    """Choose two pivots per full tree from a bounded sample, so that few cells have to be split."""
    num_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_cells = min(math.ceil(2 * num_vectors / tree_size), MAX_CELLS)
    sample_size = min(
        SAMPLES_PER_CELL * num_cells, max(MAX_SAMPLE_VALUES // (width or 1), 1)
    )
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    )
    return choose_pivots(_pad_vectors(sample["vector"].combine_chunks()), num_cells)


def _search_trees(
    index: DataFrame,
    visits: DataFrame,
    k: int,
    exclude_self: bool,
    queries_per_task: int,
) -> DataFrame:
    """Return up to ``k`` results per query-tree pair. Each tree is replicated once per block of its queries."""

    def search_block(pages: pa.Table, block: pa.Table) -> pa.Table:
        tree, results = _deserialise_tree(pages), []
        for query_id, query, min_score in zip(
            block["vec_id"].to_pylist(), block["vector"], block["least_score"]
        ):
            top_k, _ = tree.search(
                query.values.to_numpy(),
                k,
                query_id if exclude_self else None,
                min_score.as_py(),
            )
            scores = [
                min(max(score, _LEAST_LONG), _GREATEST_LONG) for _, score in top_k
            ]
            lower_bound = (
                scores[-1] if len(top_k) == k and scores[-1] > _LEAST_LONG else None
            )
            results += [
                (query_id, vec_id, score, lower_bound)
                for (vec_id, _), score in zip(top_k, scores)
            ]
        return pa.Table.from_struct_array(
            pa.array(results, pa.struct(dict.fromkeys(_RESULT_COLUMNS, pa.int64())))
        )

    block_counts = materialise(
        _count_partitions(visits, "tree", queries_per_task), "query-blocks"
    )
    pages = table_join(index, block_counts, ["tree"]).withColumn(
        "block", F.expr("explode(sequence(0L, parts - 1))")
    )
    queries = table_join(visits, block_counts, ["tree"]).withColumn(
        "block", _hash_partition_id()
    )
    cogrouped = _group_without_coalescing(pages.drop("parts"), "tree", "block").cogroup(
        _group_without_coalescing(queries, "tree", "block")
    )
    return cogrouped.applyInArrow(
        search_block, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )


def _count_partitions(
    df: DataFrame, group_column: str, rows_per_partition: int
) -> DataFrame:
    return df.groupBy(group_column).agg(
        F.ceil(F.count("*") / rows_per_partition).alias("parts")
    )


def _hash_partition_id() -> Column:
    return F.pmod(F.xxhash64("vec_id"), "parts")


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count. The groups are small but compute-heavy, so AQE must not coalesce them."""
    return df.repartition(get_num_partitions(df.sparkSession), *keys).groupBy(*keys)


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[expand_counts(lengths)] = values
    return matrix


def _deserialise_tree(rows: pa.Table) -> MTree:
    rows = rows.sort_by("page")
    pages = []
    for is_leaf, *list_fields in zip(*rows.select(Page._fields).columns):
        entries, vectors, radii, parent_distances = (
            field.values.to_numpy() for field in list_fields
        )
        vectors = vectors.reshape(len(entries), len(vectors) // len(entries))
        pages.append(Page(is_leaf.as_py(), entries, vectors, radii, parent_distances))
    return MTree(rows["reach"][0].as_py(), pages)
