"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def byte_count(text: Column | str) -> Column:
    """Return the length of the text in UTF-8 bytes."""
    return F.octet_length(null_to_empty(text)).cast("long")


def words(text: Column | str) -> Column:
    """Split the text into an array of words, preserving order."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text."""
    return F.size(words(text)).cast("long")


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(
        F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
