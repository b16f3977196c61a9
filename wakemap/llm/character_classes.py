"""Letter, digit and whitespace character classes as defined by tiktoken.

Regex engines ship different Unicode versions, so thousands of recent characters are letters in one engine and
unassigned in another. Token ids must not depend on that, so the three classes are derived from the installed tiktoken.
This is the only use of tiktoken.
"""

import functools
from itertools import groupby

import tiktoken

from wakemap.llm.segments import SPLIT_PATTERN


@functools.cache
def split_pattern() -> str:
    """Return ``SPLIT_PATTERN`` with its character classes expanded to explicit code point ranges."""
    letters, digits, spaces = map(_get_class_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    expansions = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{digits}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{digits}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    return functools.reduce(
        lambda pattern, name: pattern.replace(name, expansions[name]),
        expansions,
        SPLIT_PATTERN,
    )


def _get_class_ranges(name: str) -> str:
    """Find a class's code point ranges by round-tripping all characters, as tiktoken drops any that do not match."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    code_points = map(ord, encoding.decode(encoding.encode_ordinary(all_chars)))
    runs = (
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda entry: entry[1] - entry[0])
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
