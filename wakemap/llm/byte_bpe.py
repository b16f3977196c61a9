"""Byte-level BPE encoding and decoding, using a file of merge ranks."""

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.llm.character_classes import split_pattern
from wakemap.llm.rank_queue import PairMerger
from wakemap.llm.segments import (
    ENCODE_BATCH_BYTES,
    TOKEN_IDS_TYPE,
    TokenCache,
    map_in_batches,
    split_segments,
)
from wakemap.llm.shipping import BroadcastObject
from wakemap.llm.word_arrays import slice_by_bytes, iter_text_slices

# Maximum pre-token bytes per merge queue. Merging needs roughly 200 times its input size in memory.
MERGE_BATCH_BYTES = 32 << 10


class BytePairCodec:
    """Encodes and decodes Arrow arrays. A token's rank is its id, and there are no special tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._merger = PairMerger(ranks)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._pattern = re.compile(split_pattern())
        self._segments = TokenCache()
        self._pre_tokens = TokenCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._segments.encode_lists(split_segments(texts), self._encode_segments)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.array(ids.offsets), tokens, mask=ids.is_null()),
            b"",
        )

    def _encode_segments(self, segments: pa.BinaryArray) -> pa.ListArray:
        pre_tokens = map_in_batches(self._split, segments, pa.list_(pa.binary()))
        return self._pre_tokens.encode_lists(pre_tokens, self._merge)

    def _split(self, segments: list[bytes]) -> list[list[str]]:
        return [
            self._pattern.findall(segment.decode(errors="replace"))
            for segment in segments
        ]

    def _merge(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        merged = [
            self._merger.encode(pre_tokens[batch].to_pylist())
            for batch in slice_by_bytes(pre_tokens, MERGE_BATCH_BYTES)
        ]
        return pa.chunked_array(merged, TOKEN_IDS_TYPE).combine_chunks()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode_texts(
    docs: DataFrame, ranks_file: str, text_column: str = "text"
) -> DataFrame:
    """Tokenise each full text into a ``token_ids`` column, without a shuffle. Null or empty text has no tokens.

    Special-token strings are treated as ordinary text, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = BroadcastObject(docs.sparkSession, BytePairCodec(read_ranks(ranks_file)))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.value.encode, iter_text_slices(batches, ENCODE_BATCH_BYTES))

    return docs.withColumn("token_ids", encode(text_column))


def decode_ids(
    df: DataFrame, ranks_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of ids into a binary ``decoded`` column, which may end in a partial character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    codec = BroadcastObject(df.sparkSession, BytePairCodec(read_ranks(ranks_file)))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return df.withColumn("decoded", decode(ids_column))


def round_trip(
    docs: DataFrame, ranks_file: str, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in a single UDF, using one Python worker per task instead of two."""
    codec = BroadcastObject(docs.sparkSession, BytePairCodec(read_ranks(ranks_file)))

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(
            codec.value.encode, iter_text_slices(batches, ENCODE_BATCH_BYTES)
        ):
            yield pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["token_ids", "decoded"]
            )

    result = encode_and_decode(text_column)
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
