"""Connected components of a graph of ids, by contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.operators.components import MAX_LINKS_PER_TASK, union_roots
from wakemap.operators.joins import lookup_join, table_join
from wakemap.sources.scratch import materialise


def connected_components(
    edges: DataFrame, max_links: int = MAX_LINKS_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Label each node ``id`` in the edge list (columns ``a`` and ``b``) with the smallest id in its ``component``.

    Each node selects the node with the minimum hash among itself and its neighbours as its representative, and nodes
    with the same representative are contracted. This shrinks even a long chain by a constant factor. Contraction
    repeats until at most ``max_links`` edges remain, which a single task resolves with union-find.
    """
    if edges.count() <= max_links:
        return materialise(
            edges.coalesce(1).mapInArrow(_union_find, "id long, component long"),
            "components",
        )

    endpoints = F.explode(F.array("a", "b"))
    neighbours = edges.withColumn("id", endpoints).withColumn("neighbour", endpoints)
    representatives = neighbours.groupBy("id").agg(
        F.min_by("neighbour", F.xxhash64(F.lit(iteration), "neighbour")).alias("pick")
    )
    representatives = materialise(representatives, "picks")
    for endpoint in ("a", "b"):
        edges = (
            table_join(edges, representatives.toDF(endpoint, "pick"), [endpoint])
            .withColumn(endpoint, F.col("pick"))
            .drop("pick")
        )
    edges = (
        edges.filter("a != b")
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
        .distinct()
    )

    contracted_labels = connected_components(
        materialise(edges, "links"), max_links, iteration + 1
    ).toDF("pick", "label")
    labelled = table_join(
        representatives, contracted_labels, ["pick"], "left"
    ).selectExpr("id", "coalesce(label, pick) AS label")
    labelled = materialise(labelled, "labels")
    min_ids = labelled.groupBy("label").agg(F.min("id").alias("component"))
    return materialise(
        lookup_join(labelled, min_ids, ["label"]).select("id", "component"),
        "components",
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        yield pa.record_batch(
            {
                "id": ids,
                "component": ids[
                    union_roots(np.arange(len(ids)), *endpoints.reshape(2, -1))
                ],
            }
        )
