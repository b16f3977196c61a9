"""Allow and block rules for URLs, indexed by token so that a long rule list costs little more than a short one."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.llm.columns import null_to_empty
from wakemap.llm.shipping import BroadcastObject
from wakemap.operators.joins import lookup_join
from wakemap.sources.scratch import materialise

VERDICTS = ("allow", "block")
# Rule lists up to this size are broadcast. Larger lists and rule DataFrames are matched with a join.
MAX_RULE_CHARACTERS = 32 << 20

_TOKEN = re.compile("[A-Za-z0-9]+")
_TOKEN_CLEAR_OF_WILDCARDS = re.compile("(?<![*A-Za-z0-9])[A-Za-z0-9]+(?![*A-Za-z0-9])")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """A verdict for a host and all its subdomains, on paths that start with ``path``.

    ``*`` matches any sequence of characters in the host or the path.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def pattern(self) -> str:
        """The concatenated host and path, which identifies the rule in results."""
        return self.host + self.path

    def tokens(self) -> set[str]:
        """Return whole tokens that every matching URL contains. A token ending the path is a prefix, so is excluded."""
        return set(_TOKEN_CLEAR_OF_WILDCARDS.findall(f"{self.host}{self.path or '/'}*"))

    def expression(self) -> re.Pattern:
        """Compile the rule to a regex that matches a prefix of a URL's host and path."""
        host = "[^/]*".join(map(re.escape, self.host.split("*")))
        prefix, *rest = map(re.escape, self.path.split("*"))
        path = prefix + "".join(f"(?>.*?{literal})" for literal in rest)
        return re.compile(rf"(?:[^/]*\.)?{host}(?![^/]){path}", re.DOTALL)


class RuleIndex:
    """Inverted index of rules, keyed by their rarest token. Rules without tokens are candidates for every URL."""

    def __init__(
        self, rules: Iterable[Rule], urls_per_token: Mapping[str, int]
    ) -> None:
        self.rules = sorted(
            rules,
            key=lambda rule: (
                -len(rule.pattern),
                rule.verdict != "block",
                rule.pattern,
            ),
        )
        rules_per_token = Counter(
            token for rule in self.rules for token in rule.tokens()
        )

        def frequency_key(token: str) -> tuple[int, int, str]:
            return urls_per_token.get(token, 0), rules_per_token[token], token

        self._filed: dict[str, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(self.rules):
            self._filed[min(rule.tokens(), key=frequency_key, default="")].append(
                rule_id
            )
        self._compiled: dict[Rule, re.Pattern] = {}

    def candidates(self, address: str) -> list[Rule]:
        """Return the rules indexed under the tokens of a host and path, in priority order."""
        rule_ids = (
            rule_id
            for token in {"", *_TOKEN.findall(address)}
            for rule_id in self._filed.get(token, ())
        )
        return [self.rules[rule_id] for rule_id in sorted(rule_ids)]

    def strongest(self, address: str) -> Rule | None:
        """Return the highest-priority matching rule, if any. Regexes are compiled lazily and cached."""
        for rule in self.candidates(address):
            if rule not in self._compiled:
                self._compiled[rule] = rule.expression()
            if self._compiled[rule].match(address):
                return rule
        return None


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] | DataFrame,
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule``, if any, and the ``verdict``.

    The longest matching rule wins; ties go to a block rule, then to the first in code point order. If no rule
    matches, the verdict is ``default``. The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``
    and is ASCII-lowercased. The path runs from there to ``?`` or ``#``. A null URL, or one without ``://``, has
    an empty host and path.

    ``rules`` is a list, or a DataFrame of any size with ``verdict``, ``host`` and ``path`` (a null path is treated as
    empty). One pass counts the URLs containing each rule token, to find the rare ones. A short list is then broadcast
    and applied without a shuffle. Otherwise the rules are joined on the token, which gives the same verdicts.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(null_to_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = _ascii_lower(host)
    address = F.concat(host, path)
    if not isinstance(rules, DataFrame):
        rules = set(map(_checked, rules))
        if sum(len(rule.pattern) for rule in rules) > MAX_RULE_CHARACTERS:
            rules = pages.sparkSession.createDataFrame(
                pa.table(list(map(list, zip(*rules))), Rule._fields)
            )
    if isinstance(rules, DataFrame):
        parsed = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
        classified = lookup_join(
            parsed,
            _match_rules_by_join(parsed, _validate_rule_table(rules)),
            ["host", "path"],
            "left",
        )
        return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))

    index = BroadcastObject(
        pages.sparkSession,
        RuleIndex(rules, _count_urls_per_token(pages, address, rules)),
    )

    @F.arrow_udf("rule string, verdict string")
    def classify_batch(addresses: pa.Array) -> pa.Array:
        matched_rules = map(index.value.strongest, addresses.to_pylist())
        decisions = [
            (rule.pattern, rule.verdict) if rule else (None, default)
            for rule in matched_rules
        ]
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    decision = classify_batch(address)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )


def _checked(rule: Rule) -> Rule:
    if (
        rule.verdict not in VERDICTS
        or not rule.host
        or "/" in rule.host
        or rule.path[:1] not in ("", "/")
    ):
        raise ValueError(
            f"{rule} needs one of {VERDICTS}, a host without '/', and no path or one from '/'"
        )
    return rule._replace(host=rule.host.translate(_LOWER_CASE))


def _validate_rule_table(rules: DataFrame) -> DataFrame:
    """Validate the rules and return ``verdict``, ``rule``, ``expression`` and ``tokens``, mirroring ``Rule`` in SQL."""
    rules = rules.select(
        "verdict", _ascii_lower(null_to_empty("host")), null_to_empty("path")
    ).toDF(*Rule._fields)
    is_valid = null_to_empty("verdict").isin(*VERDICTS) & F.expr(
        "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    for invalid_row in rules.filter(~is_valid).take(1):
        _checked(Rule(*invalid_row))
    host, path = (
        F.regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")
        for part in ("host", "path")
    )
    host = F.regexp_replace(host, r"\*", "[^/]*")
    path = F.regexp_replace(path, r"\*([^*]*)", "(?>.*?$1)")
    prefix_pattern = F.expr("host || if(path = '', '/', path) || '*'")
    return rules.select(
        "verdict",
        F.concat("host", "path").alias("rule"),
        F.format_string(r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s", host, path).alias(
            "expression"
        ),
        _tokens(prefix_pattern, _TOKEN_CLEAR_OF_WILDCARDS).alias("tokens"),
    )


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each distinct ``host`` and ``path`` with a match."""
    address = F.concat("host", "path")
    addresses = materialise(urls.select("host", "path").distinct(), "addresses")
    url_tokens = addresses.withColumn(
        "token", F.explode(F.array_append(_tokens(address), ""))
    )
    rule_tokens = rules.select(
        "verdict", "rule", "expression", F.explode_outer("tokens").alias("token")
    )
    rule_tokens = materialise(rule_tokens.fillna("", "token"), "rule-tokens")

    occurrences = url_tokens.selectExpr("token", "1 AS urls", "0 AS rules").union(
        rule_tokens.selectExpr("token", "0", "1")
    )
    token_counts = occurrences.groupBy("token").agg(
        F.sum("urls").alias("urls"), F.sum("rules").alias("rules")
    )
    by_rule = lookup_join(
        rule_tokens, token_counts.filter("rules > 0"), ["token"]
    ).groupBy("verdict", "rule", "expression")
    rule_index = by_rule.agg(
        F.min(F.struct("urls", "rules", "token")).alias("rarest")
    ).filter("rarest.urls > 0")

    candidates = lookup_join(
        url_tokens,
        rule_index.select("rarest.token", "verdict", "rule", "expression"),
        ["token"],
    )
    best_rule = F.min(
        F.struct(-F.length("rule"), F.col("verdict") != "block", "rule", "verdict")
    ).alias("strongest")
    matches = candidates.filter(F.regexp_like(address, "expression")).groupBy(
        "host", "path"
    )
    return matches.agg(best_rule).select(
        "host", "path", "strongest.rule", "strongest.verdict"
    )


def _count_urls_per_token(
    pages: DataFrame, address: Column, rules: set[Rule]
) -> dict[str, int]:
    rule_tokens = pa.table(
        {"token": pa.array(set().union(*map(Rule.tokens, rules)), pa.string())}
    )
    url_tokens = pages.select(F.explode(_tokens(address)).alias("token"))
    url_tokens = url_tokens.join(
        F.broadcast(pages.sparkSession.createDataFrame(rule_tokens)),
        "token",
        "left_semi",
    )
    return dict(url_tokens.groupBy("token").count().collect())


def _tokens(text: Column, token: re.Pattern = _TOKEN) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(token.pattern), 0))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
