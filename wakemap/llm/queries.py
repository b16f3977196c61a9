"""Corpus queries over a directory's ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.llm import byte_bpe, columns, mixing, sentence_pieces, vector_search
from wakemap.llm.lexical_search import search_documents
from wakemap.llm.near_duplicates import find_near_duplicates
from wakemap.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from wakemap.llm.quality_rules import evaluate_quality
from wakemap.llm.repeated_passages import remove_repeated_passages
from wakemap.llm.segments import resolve_vocabulary_path
from wakemap.llm.sharding import assign_shards
from wakemap.llm.token_counts import count_tokens
from wakemap.llm.url_filter import Rule, classify_urls
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import read_table, rebalance_scan

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 8


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests for verifying both steps."""
    return _select_digests(
        byte_bpe.round_trip(
            _read_documents(spark, data_dir), resolve_vocabulary_path(RANKS_FILE)
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = vector_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    index = materialise(vector_search.build_index(vectors), "vector-index")
    return vector_search.search_index(index, vectors.filter("vec_id % 50 = 0"), k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as kept if they pass the base rules and are not outliers for their language and source."""
    return evaluate_quality(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag the third that is held out from training."""
    scored = score_quality(
        _read_documents(spark, data_dir), fit_corpus_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    mixed = plan_weighted_mix(
        materialise(
            with_size(_read_documents(spark, data_dir)).select(
                "doc_id", "source", "size"
            ),
            "sizes",
        )
    )
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have Jaccard similarity >= 0.75, and keep the first of each group."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by at most one."""
    size = columns.byte_count("text") + 1
    checksum = F.crc32(columns.null_to_empty("text"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(docs, SHARDS, keys=["doc_id"])
    return sharded.selectExpr(
        *docs.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages, returning each document's word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    digest = F.sha2(columns.normalise_whitespace("kept_text"), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context limit."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", columns.byte_count("text").alias("n_bytes")
    )
    counts = count_tokens(docs, resolve_vocabulary_path(TOKENIZER_FILE))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    return _select_digests(
        sentence_pieces.round_trip(
            _read_documents(spark, data_dir), resolve_vocabulary_path(PIECES_FILE)
        )
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item, as candidates for contamination checks."""
    return search_documents(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), k=10
    )


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the ``labels`` table, excluding the held-out set."""
    return fit_quality_model(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic third of the ids, held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def with_size(docs: DataFrame) -> DataFrame:
    """Add each document's ``size`` in words."""
    return docs.withColumn("size", columns.word_count("text"))


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a source mix with a budget of 1.5 times the total ``size``, using each document at most twice."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_ratio=1.5,
        max_passes=2,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_scan(read_table(spark, data_dir, "documents"))


def _select_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
