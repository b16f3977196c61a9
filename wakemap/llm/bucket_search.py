"""Search buckets of similar documents for candidate pairs that could merge two connected components.

Buckets are split into blocks of bounded size, and a task processes one tile (a pair of blocks) at a time. It skips
pairs that are already connected, and prunes those whose sizes or parity bitmaps prove them too different. Neither
filter can cause a missed link.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.llm.shingles import SimilarityConfig, symmetric_difference_lower_bound
from wakemap.operators.joins import lookup_join
from wakemap.session import get_num_partitions

_TILE_KEYS = ("bucket", "low_block", "high_block")
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(("bucket", "owner", "differences", "a", "b"), pa.int64())
)
_CANDIDATES_PER_BATCH = 10_000
_MAX_EXHAUSTIVE_BLOCKS = 8


class _BucketMember(NamedTuple):
    size: int
    id: int
    block: int
    component: int
    bitmap: int
    bits: int


def with_bucket_layout(members: DataFrame, block_size: int) -> DataFrame:
    """Return each ``id`` in a ``bucket`` with more than one ``component``, along with the bucket's search strategy.

    Comparing all blocks is quadratic in bucket size, so a large bucket is only sampled while each pass at least halves
    its ``disorder`` relative to the ``earlier`` pass. After that, ``is_exhaustive`` is set.

    ``is_crowded`` flags an expensive exhaustive search: the members outside the largest component (``strangers``) fill
    many blocks, or more than one block when sampling has merged hardly any of them, which indicates a shared template.
    """
    is_expensive = f"strangers > {block_size} * if(4 * components > 3 * size, 1, {_MAX_EXHAUSTIVE_BLOCKS})"
    stop_sampling = (
        f"strangers <= {_MAX_EXHAUSTIVE_BLOCKS * block_size} OR 2 * disorder > earlier"
    )
    layouts = (
        members.groupBy("bucket", "earlier", "component")
        .count()
        .groupBy("bucket", "earlier")
        .agg(F.sum("count"), F.count("*"), F.max(F.struct("count", "component")))
        .toDF("bucket", "earlier", "size", "components", "top")
        .filter("components > 1")
        .withColumn("strangers", F.expr("size - top.count"))
        .withColumn("disorder", F.expr("double(components) * strangers"))
        .withColumn(
            "is_exhaustive",
            F.expr(
                f"size <= {block_size} OR (earlier IS NOT NULL AND ({stop_sampling}))"
            ),
        )
        .withColumns(
            {
                "largest": F.col("top.component"),
                "is_crowded": F.expr(f"is_exhaustive AND {is_expensive}"),
            }
        )
        .drop("earlier", "components", "top")
    )
    return lookup_join(members, layouts, ["bucket"])


def explode_to_tiles(members: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Explode members, which must have their bucket layout, into one row per tile in which they are compared.

    In an exhaustive search, the last blocks of a large bucket are reserved for its largest component and are never
    compared with each other. A sampled search hashes a random half of the members outside the largest component, and
    at most as many from inside it, into blocks that are only compared with themselves.
    """
    hash_expr = f"xxhash64(bucket, id, {seed})"
    exhaustive = members.filter("is_exhaustive").selectExpr(
        "*",
        f"ceil(strangers / {block_size}) AS mixed",
        f"if(size > {block_size}, ceil((size - strangers) / {block_size}), 0) AS own",
    )
    block = F.expr(
        f"if(component = largest AND own > 0, mixed + pmod({hash_expr}, own), pmod({hash_expr}, mixed))"
    )
    partner_blocks = F.expr(
        "explode(sequence(0L, mixed - 1 + if(block < mixed, own, 0)))"
    )
    exhaustive = exhaustive.withColumn("block", block).withColumn(
        "partner", partner_blocks
    )

    population_size = (
        "if(component = largest, greatest(size - strangers, strangers), strangers)"
    )
    sampled = members.filter(
        f"NOT is_exhaustive AND pmod(xxhash64({hash_expr}), 2 * {population_size}) < strangers"
    )
    block = F.expr(f"pmod({hash_expr}, ceil(strangers / {2 * block_size}))")
    sampled = sampled.withColumns({"block": block, "partner": block})

    tile_exprs = (
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )
    return (
        exhaustive.drop("mixed", "own")
        .unionByName(sampled)
        .selectExpr("bucket", *tile_exprs, "id", "block", "component")
    )


def propose_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, quota: int
) -> DataFrame:
    """Return up to ``quota`` candidate pairs ``a``, ``b`` per tile and ``owner`` (the pair's larger component id).

    Rows of ``tiles`` must include their document's ``n_shingles`` and ``bitmap``. The pairs with the fewest
    ``differences`` are selected. Each document in a pair beyond the quota is emitted once per tile as a self-pair
    with a null owner.
    """

    def iter_candidates(rows: Iterable[dict]) -> Iterator[dict]:
        for (bucket, low, high), tile in groupby(rows, itemgetter(*_TILE_KEYS)):
            deferred_ids = set()
            for owner, pairs in _find_candidate_pairs(
                sorted(map(_parse_member, tile)), low == high, similarity
            ).items():
                pairs.sort()
                for differences, a, b in pairs[:quota]:
                    yield {
                        "bucket": bucket,
                        "owner": owner,
                        "differences": differences,
                        "a": a,
                        "b": b,
                    }
                deferred_ids.update(
                    doc_id for _, *doc_ids in pairs[quota:] for doc_id in doc_ids
                )
            yield from (
                {"bucket": bucket, "a": doc_id, "b": doc_id} for doc_id in deferred_ids
            )

    def iter_candidate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for candidates in batched(iter_candidates(rows), _CANDIDATES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(candidates), _CANDIDATE_SCHEMA)

    sorted_tiles = tiles.repartition(
        get_num_partitions(tiles.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS)
    return sorted_tiles.mapInArrow(
        iter_candidate_batches,
        ", ".join(f"{name} long" for name in _CANDIDATE_SCHEMA.names),
    )


def _parse_member(row: dict) -> _BucketMember:
    bitmap = int.from_bytes(row["bitmap"], "little")
    bits = 8 * len(row["bitmap"])
    return _BucketMember(
        row["n_shingles"], row["id"], row["block"], row["component"], bitmap, bits
    )


def _find_candidate_pairs(
    members_by_size: list[_BucketMember],
    is_single_block: bool,
    similarity: SimilarityConfig,
) -> dict[int, list[tuple]]:
    pairs_by_owner = defaultdict(list)
    for index, (size, doc_id, block, component, bitmap, bits) in enumerate(
        members_by_size
    ):
        for other in members_by_size[index + 1 :]:
            if 100 * size < similarity.percent * other.size:
                break
            if component != other.component and (
                is_single_block or block != other.block
            ):
                differences = symmetric_difference_lower_bound(
                    bitmap, bits, other.bitmap, other.bits
                )
                if differences <= similarity.most_differences(size, other.size):
                    pairs_by_owner[max(component, other.component)].append(
                        (differences, doc_id, other.id)
                    )
    return pairs_by_owner
