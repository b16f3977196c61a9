"""Tests that byte-level BPE matches tiktoken and round-trips to the original bytes."""

import itertools
from unittest import mock

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_code_point_texts,
    generate_prose,
    edge_case_text_strategy,
)
from wakemap.llm.byte_bpe import (
    MERGE_BATCH_BYTES,
    BytePairCodec,
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip,
)
from wakemap.llm.queries import RANKS_FILE
from wakemap.llm.rank_queue import PairMerger, RankQueue
from wakemap.llm.segments import (
    SPLIT_PATTERN,
    TOKEN_IDS_TYPE,
    TokenCache,
    split_segments,
    resolve_vocabulary_path,
)

_SHORT_TOKENS = [
    bytes(token)
    for size in (2, 3, 4)
    for token in itertools.product(b"ab", repeat=size)
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(read_ranks(resolve_vocabulary_path(RANKS_FILE)))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return build_tiktoken_encoding()


def build_tiktoken_encoding() -> tiktoken.Encoding:
    ranks = read_ranks(resolve_vocabulary_path(RANKS_FILE))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(itertools.pairwise(parts))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@given(
    strategies.lists(
        strategies.tuples(strategies.integers(0, 299_999), strategies.integers(0, 5))
    )
)
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(300_000)
    for rank, position in entries * 2:
        queue[rank].append(position)
    low, high = (
        [(rank, pos) for rank, bucket in queue.drain(limit) for pos in bucket]
        for limit in (5000, 300_000)
    )
    assert low + high == sorted(entries * 2)
    assert len(low) == 2 * sum(rank < 5000 for rank, _ in entries)


@settings(deadline=None)
@given(
    strategies.permutations(_SHORT_TOKENS),
    strategies.lists(strategies.text("ab", max_size=40).map(str.encode)),
)
def test_merges_match_reference_when_they_create_lower_rank_pairs(tokens, pieces):
    ranks = {token: 997 * i for i, token in enumerate([b"a", b"b", *tokens[:18]])}
    expected = [
        [ranks[piece]] if piece in ranks else reference_bpe_merge(piece, ranks)
        for piece in pieces
    ]
    assert PairMerger(ranks).encode(pieces).to_pylist() == expected


def test_new_lower_rank_pair_merges_before_rest_of_current_bucket():
    ranks = {b"a": 0, b"b": 1, b"aba": 2, b"ab": 3}
    assert PairMerger(ranks).encode([b"abab", b"ab", b"abb"]).to_pylist() == [
        [2, 1],
        [3],
        [3, 1],
    ]


@settings(deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_token_ids_match_tiktoken_and_round_trip(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("unit", ["a", " ", "日本", "thequickbrownfox"])
def test_very_long_pre_token_matches_tiktoken(codec, library, unit):
    text = unit * (40_000 // len(unit))
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


def test_long_pre_tokens_are_merged_in_bounded_batches(codec, library):
    text = " ".join("日本" * length for length in range(200, 300))
    with mock.patch.object(
        PairMerger, "encode", autospec=True, side_effect=PairMerger.encode
    ) as encode_spy:
        assert codec.encode(pa.array([text])).to_pylist() == [
            library.encode_ordinary(text)
        ]
    assert (
        max(len(b"".join(call.args[1])) for call in encode_spy.call_args_list)
        < MERGE_BATCH_BYTES + 2000
        < len(text)
    )


def test_cache_eviction_does_not_change_results():
    cache = TokenCache(max_bytes=200)
    for text in (generate_prose(100, seed % 2) for seed in range(4)):
        segments = split_segments(pa.array([text]))
        ids = cache.encode_lists(
            segments,
            lambda misses: pa.array(map(list, misses.to_pylist()), TOKEN_IDS_TYPE),
        )
        assert ids.to_pylist() == [list(text.encode())]


def test_edge_case_and_duplicate_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_prose(50_000, 1)]
    ranks_file = resolve_vocabulary_path(RANKS_FILE)
    docs = documents(spark, texts).withColumn("token_ids", F.lit("stale"))
    expected = [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert (
        collect_by_doc_id(
            round_trip(docs.union(docs), ranks_file), "token_ids", "decoded"
        )[::2]
        == expected
    )
    assert (
        collect_by_doc_id(
            decode_ids(encode_texts(docs, ranks_file), ranks_file),
            "token_ids",
            "decoded",
        )
        == expected
    )
    assert round_trip(docs.limit(0), ranks_file).collect() == []


def test_unknown_ids_decode_to_null(codec):
    ids = pa.array(
        [[64], None, [], [64, None], [-1], [10**7], [64, 65]], TOKEN_IDS_TYPE
    )
    assert codec.decode(ids[1:]).to_pylist() == [None, b"", None, None, None, b"ab"]


def test_all_code_points_match_tiktoken(spark, library):
    texts = generate_code_point_texts()
    actual = (
        encode_texts(documents(spark, texts), resolve_vocabulary_path(RANKS_FILE))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["token_ids"].to_pylist() == library.encode_ordinary_batch(texts)
