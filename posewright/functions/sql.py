"""SQL quoting helpers and general-purpose expression builders."""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    return ", ".join(map(quote, columns))


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def string_literals(values: Iterable[str]) -> str:
    return ", ".join(map(text, values))


def over(partition_by: Iterable[str], order_by: str = "") -> str:
    """Build the OVER clause for a window function."""
    partition_keys = names(partition_by)
    return f"OVER ({'PARTITION BY ' + partition_keys if partition_keys else ''} {'ORDER BY ' + order_by if order_by else ''})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def uniform(*keys: str) -> str:
    """Hash ``keys`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {2**53}D)"
