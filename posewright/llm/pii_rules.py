"""The kinds of personal data that have a fixed form: how to find, check and disguise them."""

from __future__ import annotations

import re
from collections.abc import Callable
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _PiiRule(NamedTuple):
    # Prefilter regex. Every valid match contains it, so texts without it can be skipped.
    sign: str
    # A match counts only if group 1 is captured. Other matches consume characters where no valid match can start,
    # which keeps the search linear.
    pattern: re.Pattern
    valid: Callable[[str], bool]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_valid_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


_PII_RULES = {
    "email": _PiiRule(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        bool,
    ),
    "ip": _PiiRule(
        r"[0-9]\.[0-9]+\.[0-9]", re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), _is_valid_ip
    ),
    "card": _PiiRule(
        "[0-9](?:[ -]?[0-9]){12}", re.compile("([0-9](?:[ -]?[0-9])++)"), _is_valid_card
    ),
    "phone": _PiiRule(
        r"\+[0-9]",
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
KINDS = tuple(_PII_RULES)

_NATIONAL_PHONE_PATTERN = re.compile(
    r"(\([0-9]{2,4}\) ?|[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{4}"
)
_SPELT_AT = (" [at] ", "[at]", "(at)")
_SPELT_DOT = (".", " [dot] ", "[.]")


def find_rule_spans(batch: pa.Array) -> list[list[Span]]:
    """Return each text's valid leftmost non-overlapping matches per kind, ordered by kind and start."""
    spans = [[] for _ in range(len(batch))]
    for kind, rule in _PII_RULES.items():
        for row in np.flatnonzero(
            pc.match_substring_regex(batch, rule.sign).fill_null(False)
        ):
            matches = rule.pattern.finditer(batch[row].as_py())
            spans[row] += [
                Span(kind, *match.span())
                for match in matches
                if match[1] and rule.valid(match[0])
            ]
    return spans


def is_plausible_span(text: str, span: Span) -> bool:
    """Check that a span lies on word boundaries and, for fixed-format kinds, is valid after deobfuscation."""
    if any(
        0 < offset < len(text) and text[offset - 1 : offset + 1].isalnum()
        for offset in (span.start, span.end)
    ):
        return False
    if span.kind not in _PII_RULES:
        return True
    normalized = re.sub(
        r" ?[\[(]at[\])] ?", "@", text[span.start : span.end], flags=re.IGNORECASE
    )
    normalized = re.sub(r" ?[\[(](dot|\.)[\])] ?", ".", normalized, flags=re.IGNORECASE)
    if span.kind == "card":
        normalized = normalized.replace(".", " ")
    elif span.kind == "phone" and _NATIONAL_PHONE_PATTERN.fullmatch(normalized):
        return True
    match = _PII_RULES[span.kind].pattern.fullmatch(normalized)
    return bool(match and match[1] and _PII_RULES[span.kind].valid(normalized))


def obfuscate_value(kind: str, value: str, rng: Random) -> str:
    """Rewrite a labelled value in a common format that the rules would miss, to augment the tagger's training data."""
    if kind == "email":
        return value.replace(".", rng.choice(_SPELT_DOT)).replace(
            "@", rng.choice(_SPELT_AT)
        )
    if kind == "ip":
        return value.replace(".", "[.]")
    if kind == "card":
        return rng.choice(" .-").join(re.findall(".{1,4}", _extract_digits(value)))
    if kind == "phone":
        digits = _extract_digits(value)
        return rng.choice(("({}) {}-{}", "{}-{}-{}")).format(
            digits[-10:-7], digits[-7:-4], digits[-4:]
        )
    return value


def generate_non_pii_number(rng: Random) -> str:
    """Generate a date, time, version, amount or checksum as a negative training example for the tagger."""
    template = rng.choice(
        ("20##-0#-1#", "##:##", "#.#", "#.##.#", "#,###.##", "####", "(19##)", "x" * 24)
    )
    alphabets = {"#": "0123456789", "x": "0123456789abcdef"}
    return "".join(rng.choice(alphabets.get(char, char)) for char in template)
