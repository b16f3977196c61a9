"""Unsupervised quality rules: two fixed thresholds, plus robust outlier detection per language and source.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.functions.columns import let, make_struct
from wakemap.llm import columns
from wakemap.llm.robust_covariance import fit_groups, squared_distance
from wakemap.operators.joins import table_join
from wakemap.sources.scratch import materialise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Outlier features: log rates that also vary among clean texts, so their variance can be estimated. Symbols count
# toward marks, repetition lowers variety, and duplicate lines add words without adding distinct lines.
FEATURES = {
    "length": "ln(n_words)",
    "word_length": "ln(word_chars / n_words)",
    "marks": "ln((n_marks + 1) / n_words)",
    "variety": "ln(n_distinct_words) / ln(n_words)",
    "line_length": "ln(n_words / n_distinct_lines)",
}
# Standard deviation floor for features that are constant across documents.
MIN_STDDEV = 0.002

_LETTERS_AND_SPACE_PATTERN = r"[\p{L}\p{M}\x20\x09-\x0D]+"


def evaluate_quality(
    docs: DataFrame,
    group_columns: Sequence[str] = ("lang", "source"),
    support: float = 0.75,
    max_distance: float = 8.0,
    prior_rows: int = 10,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each document's id, ``STATISTICS``, ``base_failed``, ``kept`` and ``distance``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or if
    over ``MAX_REPEAT_PERCENT`` of its words are in repeated trigrams; its distance is then null. The rest are used to
    fit a minimum covariance determinant estimate per group, based on the most central ``support`` fraction. They are
    kept if their Mahalanobis ``distance`` is at most ``max_distance``, which allows for tails far heavier than Gaussian.

    Every group, however small, gets its own estimate. This is shrunk toward the estimate of the parent group (without
    the last grouping column), which has the weight of ``prior_rows`` documents. Null is a distinct grouping value.
    Duplicate texts and rows get the same result and count once in a group's estimate, so they cannot dominate it.
    """
    if not 0.5 <= support <= 1 or max_distance <= 0 or prior_rows < 0:
        raise ValueError(
            "support must be from 0.5 to 1, the distance above 0, and the prior's rows at least 0"
        )
    group_path = F.array(*(F.col(name).cast("string") for name in group_columns)).cast(
        "array<string>"
    )
    doc_stats = docs.select(id_column, group_path, text_statistics(text_column)).toDF(
        "id", "path", "statistics"
    )
    doc_stats = materialise(doc_stats, "text-statistics").select(
        "id", "path", "statistics.*"
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    doc_stats = doc_stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    features = {
        name: F.when(~F.col("base_failed"), F.expr(formula))
        for name, formula in FEATURES.items()
    }
    scored = doc_stats.withColumns(
        {**features, "group": _group_key(len(group_columns))}
    )

    points = materialise(
        scored.filter("NOT base_failed").select("path", *FEATURES).distinct(),
        "quality-features",
    )
    scored = table_join(
        scored,
        _fit_hierarchical_estimates(points, len(group_columns), support, prior_rows),
        ["group"],
        "left",
    )
    distance_sq = squared_distance(
        [F.col(name) for name in FEATURES], F.col("centre"), F.col("factor")
    )
    is_kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    scored = scored.withColumn("distance", F.sqrt(distance_sq))
    return scored.select(
        F.col("id").alias(id_column),
        *STATISTICS,
        "base_failed",
        is_kept.alias("kept"),
        "distance"
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts computed over the full text.

    The ``STATISTICS`` fields count words, code points in words, ``SYMBOL_PATTERN`` matches, non-blank lines that
    duplicate an earlier line, and words covered by a repeated trigram. The remaining fields count marks (all
    characters except letters and whitespace), distinct words, and distinct non-blank lines.
    """
    text = columns.null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN))
    parts = make_struct(
        words=columns.words(text),
        lines=lines,
        marks=F.regexp_replace(text, _LETTERS_AND_SPACE_PATTERN, ""),
    )

    def compute_statistics(parsed: Column) -> Column:
        words = parsed["words"]
        n_distinct_lines = F.size(F.array_distinct(parsed["lines"]))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(parsed["marks"], F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(parsed["lines"]) - n_distinct_lines,
            "n_repeat_words": _count_repeated_words(words),
            "n_marks": F.length(parsed["marks"]),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_distinct_lines": n_distinct_lines,
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    return let(parts, compute_statistics)


def _fit_hierarchical_estimates(
    points: DataFrame, depth: int, support: float, prior_rows: int
) -> DataFrame:
    """Fit an estimate per group of the first ``depth`` grouping columns, using the parent's estimate as a prior."""
    priors = None
    if depth > 0:
        parents = _fit_hierarchical_estimates(
            points, depth - 1, support, prior_rows
        ).withColumnRenamed("group", "parent")
        hierarchy = points.select(
            _group_key(depth).alias("group"), _group_key(depth - 1).alias("parent")
        ).distinct()
        priors = table_join(hierarchy, parents, ["parent"])
    grouped = points.withColumn("group", _group_key(depth))
    min_stddevs = dict.fromkeys(FEATURES, MIN_STDDEV)
    return materialise(
        fit_groups(grouped, min_stddevs, support, priors, prior_rows), "estimates"
    )


def _group_key(depth: int) -> Column:
    return F.to_json(F.slice("path", 1, depth))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams. For speed, sort by a short hash and compare text only on matches."""

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*trigram_at(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_duplicate_entries(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    candidates = F.transform(
        candidates, lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    trigrams = F.transform(
        candidates,
        lambda i: F.struct(
            F.concat_ws(" ", *trigram_at(i)).alias("run"), i.alias("start")
        ),
    )
    repeated_starts = F.sort_array(
        _filter_duplicate_entries(trigrams, lambda entry: entry["run"])["start"]
    )

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
        )
        return F.aggregate(word_counts, F.lit(0), lambda total, count: total + count)

    return F.when(
        F.size(words) > 3, let(repeated_starts, count_covered_words)
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array entries whose key occurs more than once. Entries must sort by their key first."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), find_duplicates)
