"""Helpers for building safely escaped SQL fragments.

Expressions that repeat over dozens of columns are built as SQL strings: Spark parses them in one call, whereas
every ``Column`` operator is a separate round trip to the JVM.
"""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a SQL string literal. Values with special characters are hex-encoded to prevent SQL injection."""
    is_safe = value.isascii() and all(
        character.isalnum() or character in " _-()" for character in value
    )
    return f"'{value}'" if is_safe else f"CAST(X'{value.encode().hex()}' AS STRING)"


def double(value: float) -> str:
    """Return a SQL double literal for a finite value, without loss of precision."""
    if not math.isfinite(value):
        raise ValueError(f"Expected a finite number, not {value}.")
    return f"({float(value)!r}D)"


def all_not_null(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
