"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages but the
last preserve the input columns, regardless of their names. Texts are never truncated, and every stage accepts an
empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.llm import queries
from wakemap.llm.byte_bpe import encode_texts
from wakemap.llm.mixing import explode_copies
from wakemap.llm.near_duplicates import drop_near_duplicates
from wakemap.llm.quality_classifier import score_quality
from wakemap.llm.repeated_passages import remove_repeated_passages
from wakemap.llm.segments import resolve_vocabulary_path
from wakemap.sources.scratch import materialise_step
from wakemap.sources.tables import read_table, rebalance_scan


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the documents and labels in ``data_dir``.

    Null text is scored as empty text, a score of exactly 0.5 passes, and duplicate rows are kept or dropped together.
    """
    scored = score_quality(
        _pack_input_row(rebalance_scan(docs), "text"),
        queries.fit_corpus_quality_model(spark, data_dir),
    )
    return scored.filter("predicted = 1").select("doc.*")


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Duplicate rows are reduced to one.

    Rows with a null id, null text or text without words are never treated as duplicates.
    """
    return drop_near_duplicates(rebalance_scan(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` for modified texts, and drop documents that lose all their words.

    Passages in duplicate rows count as repeats. Null texts and texts shorter than a passage are left unchanged.
    """
    passthrough = F.struct("*").withField("text", F.lit(""))
    deduped = remove_repeated_passages(
        rebalance_scan(docs).select("doc_id", "text", passthrough.alias("doc"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(
        F.col("doc.n_chars")
    )
    doc = (
        F.col("doc").withField("text", F.col("kept_text")).withField("n_chars", n_chars)
    )
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each document zero, one or two times.

    Null is treated as a separate source, null text has zero words, and rows with the same id get the same copy count.
    """
    mixed = queries.plan_weighted_mix(
        queries.with_size(_pack_input_row(docs, "doc_id", "source", "text")).drop(
            "text"
        )
    )
    return explode_copies(mixed).select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``. Null text yields no tokens.

    Existing columns with those two names are overwritten. Duplicate rows are each encoded.
    """
    encoded = encode_texts(
        rebalance_scan(docs), resolve_vocabulary_path(queries.RANKS_FILE)
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialised as Parquet and deleted once the next stage has written its own output.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        return materialise_step(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(PIPELINE_STAGES)


def _pack_input_row(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns and pack the full row into a ``doc`` struct so output columns cannot overwrite it."""
    return docs.select(*required_columns, F.struct("*").alias("doc"))
