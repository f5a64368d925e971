"""URL filtering with allow and block rules, indexed so that each URL is checked against only a few of them.

Each rule lists the whole tokens (runs of ASCII letters and digits) that a matching URL must contain, and is indexed
by the token that is rarest in the input URLs. A URL's tokens are used to look up candidate rules, and only those
rules' regexes are evaluated. Classification is a single projection of built-in functions: no shuffle or Python UDF.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Rules are sent to every task, so rule lists larger than this are rejected.
MAX_RULE_BYTES = 64 << 20
# Keywords that identify gambling, adult, pharmacy spam and advertising hosts.
UNWANTED_HOST_WORDS = (
    *("casino", "bets", "betting", "poker"),
    *("adult", "porn", "xxx"),
    *("pills", "viagra", "spam"),
    *("ads", "adserver"),
)
# Full-URL patterns that identify advertising, tracking, login pages, cart and checkout pages, and pirated downloads.
UNWANTED_URL_PATTERNS = (
    *(
        "/ads/*^banner^",
        "^affiliate^*^click^",
        "://track.*/pixel^",
        "://click.*/redirect^",
    ),
    *("/wp-login.php^", "/wp-admin/", "/login^*^redirect_to=", "/account/*/password/"),
    *("/cart/add^", "/checkout/*^session="),
    *("^free^*^download^*.exe^", "^crack^*^keygen^"),
)

_TOKEN_REGEX = "[a-z0-9]+"
_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"
_SEPARATOR_OR_END_REGEX = r"(?:\A|[^a-z0-9]|(?!.))"
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEXED_RULE_TYPE = "struct<precedence int, token string, name string, verdict string, part string, regex string>"


@dataclass(frozen=True)
class Rule:
    """A rule that searches one ``part`` of a URL for ``regex``. A matching URL must contain all ``tokens``.

    The regex uses Java syntax and runs in DOTALL mode, so ``.`` also matches line breaks.
    """

    name: str
    verdict: str
    part: Literal["site", "host", "url"]
    regex: str
    tokens: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule that matches ``host`` and all its subdomains when the URL path starts with ``path``."""
    host = host.translate(_ASCII_LOWER_TABLE)
    regex = rf"\A(?:[^/]*\.)?{re.escape(host)}(?![^/]){re.escape(path)}"
    return Rule(
        host + path,
        verdict,
        "site",
        regex,
        _extract_whole_tokens(f"^{host}^{path.translate(_ASCII_LOWER_TABLE)}"),
    )


def pattern_rule(
    verdict: str, pattern: str, part: Literal["host", "url"] = "url"
) -> Rule:
    """Build a rule that matches ``pattern`` anywhere in ``part``, ignoring ASCII case.

    ``*`` matches any text; ``^`` matches a separator or the start or end of the string.
    """
    lowered = pattern.translate(_ASCII_LOWER_TABLE)
    first, *rest = (
        _SEPARATOR_OR_END_REGEX.join(map(re.escape, segment.split("^")))
        for segment in lowered.split("*")
    )
    # Atomic groups commit to each segment's first match, which prevents catastrophic backtracking with many wildcards.
    regex = (
        "".join([r"\A", *(f"(?>.*?{segment})" for segment in (first, *rest))])
        if rest
        else first
    )
    return Rule(pattern, verdict, part, regex, _extract_whole_tokens(lowered))


def unwanted_host_rules() -> list[Rule]:
    return [pattern_rule(BLOCK, f"^{word}^", "host") for word in UNWANTED_HOST_WORDS]


def unwanted_url_rules() -> list[Rule]:
    return [pattern_rule(BLOCK, pattern) for pattern in UNWANTED_URL_PATTERNS]


class RuleIndex:
    """An index of rules by their rarest token. The few rules without a whole token are candidates for every URL.

    Spark map lookups are linear scans, so the rules are stored in an array of buckets indexed by token hash.
    """

    def __init__(self, rules: Sequence[Rule], frequencies: Mapping[str, int]):
        rule_counts = Counter(token for rule in rules for token in set(rule.tokens))
        buckets = [[] for _ in range(2 * len(rules) + 1)]
        for precedence, rule in enumerate(sorted(rules, key=_precedence)):
            rarest = min(
                rule.tokens,
                key=lambda token: (frequencies.get(token, 0), rule_counts[token]),
                default="",
            )
            entry = {
                "name": rule.name,
                "verdict": rule.verdict,
                "part": rule.part,
                "regex": f"(?s){rule.regex}",
            }
            buckets[zlib.crc32(rarest.encode()) % len(buckets)].append(
                {"precedence": precedence, "token": rarest, **entry}
            )
        self._slots = F.from_json(
            F.lit(json.dumps(buckets)), f"array<array<{_INDEXED_RULE_TYPE}>>"
        )
        self._size = len(buckets)

    def candidates(self, lowered_url: Column) -> Column:
        """Return the rules indexed by any of the URL's tokens."""

        def lookup_rules(token: Column) -> Column:
            bucket = F.get(self._slots, (F.crc32(token) % self._size).cast("int"))
            return F.filter(bucket, lambda rule: rule["token"] == token)

        return F.flatten(
            F.transform(F.array_append(_tokens(lowered_url), ""), lookup_rules)
        )

    def fitting(self, lowered_url: Column, host: Column, path: Column) -> Column:
        """Return the candidate rules whose regexes match, highest precedence first."""

        def matches_url(rule: Column) -> Column:
            target = F.when(rule["part"] == "site", F.concat(host, path)).when(
                rule["part"] == "host", host
            )
            return F.regexp_like(target.otherwise(lowered_url), rule["regex"])

        return F.sort_array(F.filter(self.candidates(lowered_url), matches_url))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Classify each ``url``, adding or overwriting ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z lowercased; the path follows, up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. ``rule`` is the longest matching site rule
    and ``pattern`` the longest matching pattern rule, or null if none matches; block rules win ties. The verdict
    comes from the site rule, falling back to the pattern rule and then ``default``. All rows are preserved,
    including duplicates, and long URLs are never truncated. Empty input returns no rows.
    """
    if sum(len(rule.name) + len(rule.regex) for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(f"The rules take more than {MAX_RULE_BYTES} bytes.")
    index = RuleIndex(rules, token_frequencies(pages, rules))
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_REGEX, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    # Temporarily store all matching rules in "rule" so they are computed once for the three output columns.
    matched = parsed.withColumn(
        "rule", index.fitting(_ascii_lower(url), F.col("host"), F.col("path"))
    )
    return matched.withColumns(
        {
            "rule": F.get(F.filter("rule", lambda rule: rule["part"] == "site"), 0)[
                "name"
            ],
            "pattern": F.get(F.filter("rule", lambda rule: rule["part"] != "site"), 0)[
                "name"
            ],
            "verdict": F.coalesce(F.get("rule", 0)["verdict"], F.lit(default)),
        }
    )


def token_frequencies(pages: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count the URLs that contain each rule token. Other tokens are filtered out before the shuffle."""
    rule_tokens = pa.table(
        {
            "token": pa.array(
                sorted({token for rule in rules for token in rule.tokens}), pa.string()
            )
        }
    )
    url_tokens = pages.select(
        F.explode(_tokens(_ascii_lower(F.col("url")))).alias("token")
    )
    matched_tokens = url_tokens.join(
        F.broadcast(pages.sparkSession.createDataFrame(rule_tokens)),
        "token",
        "left_semi",
    )
    return dict(matched_tokens.groupBy("token").count().collect())


def _precedence(rule: Rule) -> tuple:
    """Return a sort key that orders site rules before patterns, longer rules before shorter, and block before allow."""
    return rule.part != "site", -len(rule.name), rule.verdict != BLOCK, rule.name


def _ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster than ``translate``, but is equivalent only for ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _tokens(lowered_url: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(lowered_url, F.lit(_TOKEN_REGEX), 0))


def _extract_whole_tokens(pattern: str) -> tuple[str, ...]:
    """Extract the tokens that have a separator on both sides.

    Tokens next to a wildcard or at either end of the pattern are skipped, as they may be part of a longer token.
    """
    return tuple(re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern))
