"""Tests for the backtracking SentencePiece encoder against the SentencePiece library and a naive BPE merge."""

import functools
import itertools
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    edge_case_text_strategy,
)
from wakemap.llm.backtracking import BacktrackingEncoder
from wakemap.llm.piece_model import read_model
from wakemap.llm.queries import PIECES_FILE
from wakemap.llm.segments import resolve_vocabulary_path
from wakemap.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    round_trip,
)

SPECIAL_TOKEN_TEXTS = [
    "▁",
    "a▁b ▁▁c",
    "<s>x</s> <unk> <0x41>",
    "�﻿",
    *(" " * count + "x" for count in range(50)),
]


@functools.cache
def library_processor() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_vocabulary_path(PIECES_FILE)
    )


@functools.cache
def codec() -> PieceCodec:
    return PieceCodec(read_model(resolve_vocabulary_path(PIECES_FILE)))


def encode_texts(texts: list[str]) -> list[list[int]]:
    return codec().encode(pa.array(texts, pa.string())).to_pylist()


def reference_bpe_merge(text: str, scores: dict[str, int]) -> list[str]:
    parts = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(itertools.pairwise(parts))
        if a + b in scores
    ]:
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_with_tied_scores_and_unreachable_tokens(
    seed,
):
    rng = random.Random(seed)
    vocabulary = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        }
    )
    scores = {piece: rng.randint(0, 6) for piece in vocabulary}
    encoder = BacktrackingEncoder(
        {piece: token_id for token_id, piece in enumerate(vocabulary)}, scores
    )
    for text in ("".join(rng.choices("ab", k=length)) for length in range(80)):
        assert [
            vocabulary[token_id] for token_id in encoder.encode(text)
        ] == reference_bpe_merge(text, scores)


@settings(deadline=None, max_examples=300)
@given(strategies.lists(edge_case_text_strategy | strategies.text(), max_size=5))
def test_encode_matches_sentencepiece_for_arbitrary_text(texts):
    assert encode_texts(texts) == [library_processor().encode(text) for text in texts]


def test_encode_matches_sentencepiece_for_every_code_point_and_piece():
    processor = library_processor()
    rng = random.Random(0)
    chars = (
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    texts = [*map("".join, itertools.batched(chars, 500)), *pieces]
    texts += ["".join(rng.choices(pieces, k=20)).replace("▁", "") for _ in range(2000)]
    assert encode_texts(texts) == processor.encode(texts)


@settings(deadline=None, max_examples=500)
@given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from(
                [0, 1, 2, 3, 35, 132, 153, 172, 198, 229, 258, 259, 272, 28705, 274]
            )
        ),
        max_size=4,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(id_lists):
    decoded = codec().decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_processor().decode(ids) if ids else "" for ids in id_lists
    ]


def test_round_trips_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TOKEN_TEXTS,
        generate_prose(200_000, 1),
        "ab" * 200_000,
        " " * 100_001,
        "=" * 50_001,
        "word",
    ]
    docs = documents(spark, texts).withColumns(
        {"token_ids": F.lit("theirs"), "decoded": F.lit(1), "other": F.lit(2)}
    )
    processor = library_processor()
    model_path = resolve_vocabulary_path(PIECES_FILE)
    expected = [
        (processor.encode(text or ""), (text or "").replace("▁", " "), 2)
        for text in texts
    ]
    assert (
        collect_by_doc_id(round_trip(docs, model_path), "token_ids", "decoded", "other")
        == expected
    )
    assert (
        collect_by_doc_id(
            decode_pieces(encode_pieces(docs, model_path), model_path),
            "token_ids",
            "decoded",
            "other",
        )
        == expected
    )
    assert round_trip(docs.limit(0), model_path).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [None], [272, 32_000], [-1], [], [1, 272, 2]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    assert collect_by_doc_id(
        decode_pieces(df.coalesce(1), resolve_vocabulary_path(PIECES_FILE)), "decoded"
    ) == [None] * 4 + ["", "the"]


def write_modified_model(output_dir: Path, override_bytes: bytes) -> str:
    """Write a copy of the model with ``override_bytes`` appended; later protobuf fields override earlier ones."""
    path = output_dir / "altered.model"
    path.write_bytes(
        Path(resolve_vocabulary_path(PIECES_FILE)).read_bytes() + override_bytes
    )
    return str(path)


def test_model_without_dummy_prefix_matches_sentencepiece(tmp_path):
    path = write_modified_model(tmp_path, b"\x1a\x02\x18\x00")
    piece_codec = PieceCodec(read_model(path))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [text for text in EDGE_CASE_TEXTS + SPECIAL_TOKEN_TEXTS if text]
    ids = piece_codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert piece_codec.decode(ids).to_pylist() == processor.decode(ids.to_pylist())


@pytest.mark.parametrize(
    ("change", "need"),
    [(b"\x12\x02\x18\x01", "BPE"), (b"\x1a\x02\x20\x01", "all spaces kept")],
)
def test_rejects_unsupported_model_settings(tmp_path, change, need):
    with pytest.raises(ValueError, match=need):
        read_model(write_modified_model(tmp_path, change))
