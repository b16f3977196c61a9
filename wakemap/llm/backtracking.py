"""Single-pass backtracking BPE encoder, equivalent to merging by score (van Antwerpen and Neubeck, 2024).

Two tokens are compatible if running BPE on their concatenation returns the same two tokens. A token sequence is the
BPE encoding of a text if and only if all adjacent pairs are compatible: the first merge across a token boundary
would also happen in that pair alone. Each prefix of the text therefore has only one valid sequence, and a position
from which it cannot be extended never needs to be revisited.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

# Sentinel for an out-of-vocabulary character, which never takes part in a merge.
UNKNOWN_TOKEN = -1

_PAIR_CACHE_SIZE = 1 << 19


class BacktrackingEncoder:
    """Greedy longest-match encoder that backtracks to shorter tokens when there is no compatible continuation."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]) -> None:
        self._scores = dict(scores)
        reachable = {
            text: token for text, token in ids.items() if self.merged(text) == [text]
        }
        self._texts = {token: text for text, token in reachable.items()}
        self._lengths = {UNKNOWN_TOKEN: 1} | {
            token: len(text) for text, token in reachable.items()
        }
        self._next_shorter: dict[int, int | None] = {UNKNOWN_TOKEN: None}
        self._automaton = ahocorasick.Automaton()
        for text, token in reachable.items():
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
            self._automaton.add_word(text, (len(text) - 1, token))
        self._automaton.make_automaton()
        self._verdicts: dict[int, bool] = {}

    def encode(self, text: str) -> list[int]:
        """Encode text of any length as token ids in linear time."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self.compatible
        longest_match = [UNKNOWN_TOKEN] * len(text)
        for end, (end_offset, token) in self._automaton.iter(text):
            longest_match[end - end_offset] = token
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens: list[int] = []
        position = 0
        while position < len(text):
            token = longest_match[position]
            while True:
                end = position + lengths[token]
                if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                    not tokens or compatible(tokens[-1], token)
                ):
                    break
                while (token := next_shorter[token]) is None:
                    failed_bitset[position >> 3] |= 1 << (position & 7)
                    token = tokens.pop()
                    position -= lengths[token]
            tokens.append(token)
            position = end
        return tokens

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a valid encoding."""
        cache_key = (left << 32) + right
        if (is_compatible := self._verdicts.get(cache_key)) is None:
            if len(self._verdicts) >= _PAIR_CACHE_SIZE:
                self._verdicts.clear()
            texts = [self._texts.get(left), self._texts.get(right)]
            is_compatible = self._verdicts[cache_key] = (
                None in texts or self.merged("".join(texts)) == texts
            )
        return is_compatible

    def merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest score first, breaking ties by leftmost position."""
        parts, get_score = list(text), self._scores.get
        scores = [get_score(left + right, -math.inf) for left, right in pairwise(parts)]
        while scores and (best_score := max(scores)) > -math.inf:
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index > 0:
                scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -math.inf
                )
            if index < len(scores):
                scores[index] = get_score(parts[index] + parts[index + 1], -math.inf)
        return parts
