"""Tests that chunked token counting matches tokenizing each text in full."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_code_point_texts,
    generate_prose,
)
from wakemap.llm.queries import TOKENIZER_FILE
from wakemap.llm.segments import resolve_vocabulary_path
from wakemap.llm.token_counts import count_tokens


def reference_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    return [
        *map(
            len,
            tokenizer.encode_batch_fast(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    ]


def jumbled(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choices(
            [*EDGE_CASE_TEXTS[1:], *"a1'日🙂 \n", "'s", "<|endoftext|>", "x" * 40],
            k=rng.randint(5, 80),
        )
    )


@pytest.mark.parametrize("sizes", [{}, {"chunk_bytes": 67, "overlap_bytes": 41}])
def test_token_count_is_independent_of_chunk_size(spark, sizes):
    long_run_texts = ["a" * 3000, " " * 900 + "x", "語" * 700, "<|endoftext|>" * 99]
    long_run_texts.append(generate_prose(99, 1) + "z" * 500 + generate_prose(99, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *long_run_texts,
        *map(jumbled, range(150)),
        generate_prose(15_000, 3),
        generate_prose(15_000, 3),
    ]
    docs = documents(spark, texts).withColumns(
        {"n_tokens": F.lit("stale"), "digest": F.lit(7)}
    )
    counts_df = count_tokens(
        docs.union(docs), resolve_vocabulary_path(TOKENIZER_FILE), **sizes
    )
    assert collect_by_doc_id(counts_df, "n_tokens", "digest") == [
        (count, 7) for count in reference_token_counts(texts) for _ in range(2)
    ]


def test_counts_match_reference_tokenizer_for_every_code_point(spark):
    texts = generate_code_point_texts()
    counts_df = count_tokens(
        documents(spark, texts),
        resolve_vocabulary_path(TOKENIZER_FILE),
        chunk_bytes=1000,
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(texts)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_vocabulary_path(TOKENIZER_FILE)
        ).collect()
        == []
    )


def test_rejects_tokenizer_without_guaranteed_token_boundaries(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_vocabulary_path("word_bpe_49k.json"))
