"""Synthetic texts, edge cases and DataFrame helpers shared by the tests."""

import itertools
import random
import re

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  leading and trailing  \n",
    "it's we'll don't !!'s 'll''re",
    "no\xa0break\u2003 wide\u3000\u3000 spaces\x85 \x1c next\u2028 line",
    "nul\x00byte and \x00",
    "日本語のテキスト、句読点。🙂🙂 emoji é ß İ",
    "a<|endoftext|>b <|endoftext|> <|endof text|>",
    "12345 3.14 1,000 x86_64 ٣٤",
    "\n\n\n  \n x \r\n\r\n",
]

_TEXT_FRAGMENTS = [
    *"ab s't1,é日🙂\n\t\xa0\u2003\x85\x1c",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(_TEXT_FRAGMENTS), max_size=60
).map("".join)


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random words. Different seeds are very unlikely to produce the same sentence."""
    rng = random.Random(seed)
    suffixes = ["", "", "", "", "", "", "", ",", ".", ".\n"]
    words = (
        "".join(rng.choices("etaoinshré", k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(suffixes) for word in words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's list index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as scalars for a single column and tuples otherwise."""
    rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is None, row[0]),
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def generate_code_point_texts() -> list[str]:
    """Generate texts with every Unicode character in a context where its character class determines the split."""
    chars = (
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    return [
        "".join(f" {char}'s" for char in batch)
        for batch in itertools.batched(chars, 8192)
    ]
