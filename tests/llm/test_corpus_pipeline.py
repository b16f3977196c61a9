"""Integration tests for the corpus pipeline stages on typical and edge-case rows."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_byte_bpe import build_tiktoken_encoding
from tests.llm.test_repeated_passages import reference_substring_dedup
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_prose, words_of
from wakemap.sources.scratch import materialise

CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "kept",
    "stays",
    "doc",
    "size",
    "copies",
    "copy",
    "n_words",
    "kept_text",
    "key",
    "id",
]


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if row["quality"]
    }
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    rows = [row for row in rows if row[0] in high_quality_ids][:120]
    first, second, third = sorted((row[1] for row in rows), key=len)[-3:]
    # Synthetic documents derived from the sample: low-quality text, a near duplicate, and a repeated passage.
    synthetic_texts = [
        first.upper().replace(" ", "!! "),
        second + " The end.",
        f"{first[::-1][:1500].lower()} {third[:900]}",
    ]
    rows += [
        (5000 + i, text, "en", "src0", len(text))
        for i, text in enumerate(synthetic_texts)
    ]

    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialise(stage(spark, docs, sample_dir), name)
        results.append(sorted(docs.collect()))
    filtered, near_deduped, substring_deduped, mixed, encoded = results

    assert {row.doc_id for row in filtered} & {5000, 5001, 5002} == {
        5001,
        5002,
    } and len(filtered) >= 118
    assert {row.doc_id for row in near_deduped} & {5001, 5002} == {5002} and set(
        near_deduped
    ) <= set(filtered)
    expected = zip(
        near_deduped, reference_substring_dedup([row.text for row in near_deduped], 35)
    )
    expected_texts = {
        row.doc_id: kept_text for row, (*_, kept_text) in expected if kept_text
    }
    assert {
        row.doc_id: " ".join(words_of(row.text)) for row in substring_deduped
    } == expected_texts and len(substring_deduped) == len(expected_texts)
    assert third[100:800] not in substring_deduped[-1].text and all(
        row.n_chars == len(row.text) for row in substring_deduped
    )
    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 2
    encoding = build_tiktoken_encoding()
    assert [row.token_ids for row in encoded] == [
        encoding.encode_ordinary(row.text) for row in mixed
    ]


def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, sample_dir
):
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(150_000, 0)])
    ]
    docs = spark.createDataFrame(
        [*rows, rows[3], (None, "no id", "en", "a", 5)], DOCUMENT_SCHEMA
    )
    docs = materialise(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))), "odd"
    )
    results = {
        name: stage(spark, docs, sample_dir)
        for name, stage in corpus_pipeline.PIPELINE_STAGES
    }
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])
    rows_by_stage = {name: result.collect() for name, result in results.items()}
    assert {
        row[name]
        for rows in rows_by_stage.values()
        for row in rows
        for name in CONFLICTING_COLUMNS
    } == {"own"}
    assert Counter(rows_by_stage["near_dedup"]) == Counter(set(docs.collect()))
    assert Counter(rows_by_stage["substring_dedup"]) == Counter(docs.collect())
    assert len(rows_by_stage["bpe_encoding"]) == len(rows) + 2


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("labels", "doc_id long, quality int"),
    ):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns[-2:], result.collect()) == (["token_ids", "n_tokens"], [])
