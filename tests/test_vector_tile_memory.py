"""Tests that vector tile encoding processes edges in chunks, keeping memory bounded regardless of batch size."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.readers import read_vector_tile
from wakemap.formats import mvt
from wakemap.operators import vector_tiles
from wakemap.operators.batches import slice_by_weight
from wakemap.session import configured


def test_task_encodes_many_edges_within_memory_limit(spark, monkeypatch):
    original_commands = vector_tiles._commands

    def encode_with_memory_limit(geometries):
        original_commands(geometries[:1])
        tracemalloc.start()
        encoded, (_, peak_bytes) = (
            original_commands(geometries),
            tracemalloc.get_traced_memory(),
        )
        tracemalloc.stop()
        if peak_bytes > 20e6:
            raise MemoryError(f"{peak_bytes} bytes")
        return encoded

    monkeypatch.setattr(vector_tiles, "_commands", encode_with_memory_limit)
    start_points_df = spark.range(200_000).selectExpr(
        *(f"0 AS {name}" for name in vector_tiles.TILE),
        *(
            "string(id % 50) AS category",
            "int(id % 500 * 8 - 4) AS u0",
            "int(id div 500 * 8 - 4) AS v0",
        ),
    )
    edges_df = start_points_df.withColumns({"u1": F.col("u0") + 8, "v1": F.col("v0")})
    with configured(spark, "spark.sql.shuffle.partitions", "1"):
        (tile,) = vector_tiles.vector_tiles(
            edges_df, vector_tiles.group_tracks_by_tile(edges_df)
        ).collect()
    assert (tile.features, tile.tracks, len(read_vector_tile(bytes(tile.mvt)))) == (
        50,
        50,
        50,
    )


def test_vectorised_varint_encoding_matches_scalar_encoding():
    values = [
        0,
        *(
            (1 << bits) + offset
            for bits in (7, 8, 14, 21, 28, 32)
            for offset in (-1, 0)
        ),
    ]
    data, bounds = mvt._encode_varints(np.array(values))
    assert [part.tobytes() for part in np.split(data, bounds[1:-1])] == [
        mvt._encode_varint(value) for value in values
    ]


@pytest.mark.parametrize(
    ("weights", "expected"),
    [([], []), ([2, 2, 30, 0, 1, 4], [[2, 2, 30], [0, 1], [4]])],
)
def test_slice_by_weight_covers_every_row_exactly_once(weights, expected):
    assert [
        weights[chunk] for chunk in slice_by_weight(np.array(weights, int), 5)
    ] == expected
