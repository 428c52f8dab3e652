"""Parsers for raw billing values. Each maps a column name to SQL. They are case-sensitive and do not trim input."""

from typing import NamedTuple

from staylens.functions.sql import quoted

_INTEGER = r"r'\A-?[0-9]+\z'"
_PLAIN_DECIMAL = r"r'\A-?[0-9]+(\.[0-9]+)?\z'"
_NUMBER = r"r'\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z'"


class ParseResult(NamedTuple):
    """SQL expressions that validate a non-null raw value and parse it if valid. Null input parses to null."""

    is_valid: str
    value: str


def is_placeholder(name: str) -> str:
    """Return a SQL predicate matching placeholders that mean No, such as ``No internet service``."""
    return f"(startswith({quoted(name)}, 'No ') AND {quoted(name)} != 'No ')"


def category(name: str) -> ParseResult:
    return ParseResult("true", f"IF({is_placeholder(name)}, 'No', {quoted(name)})")


def yes_no(name: str) -> ParseResult:
    raw = quoted(name)
    return ParseResult(
        f"({raw} = 'Yes' OR {raw} = 'No' OR {is_placeholder(name)})", f"({raw} = 'Yes')"
    )


def one_zero(name: str) -> ParseResult:
    raw = f"string({quoted(name)})"
    return ParseResult(f"({raw} IN ('1', '0'))", f"({raw} = '1')")


def integer(name: str) -> ParseResult:
    value = f"try_cast({quoted(name)} AS BIGINT)"
    return ParseResult(
        f"({quoted(name)} RLIKE {_INTEGER} AND {value} IS NOT NULL)", value
    )


def decimal(name: str) -> ParseResult:
    return ParseResult(
        f"({quoted(name)} RLIKE {_PLAIN_DECIMAL})",
        f"try_cast({quoted(name)} AS DOUBLE)",
    )


def number(name: str) -> ParseResult:
    """Parse a floating-point number with an optional sign and exponent."""
    return ParseResult(
        f"({quoted(name)} RLIKE {_NUMBER})", f"try_cast({quoted(name)} AS DOUBLE)"
    )


def amount(name: str) -> ParseResult:
    """Parse a decimal amount. A single space, which billing writes before the first invoice, parses to 0."""
    is_blank = f"{quoted(name)} = ' '"
    parsed = decimal(name)
    return ParseResult(
        f"({is_blank} OR {parsed.is_valid})", f"IF({is_blank}, 0D, {parsed.value})"
    )
