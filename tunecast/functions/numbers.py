"""Parsing of numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunecast.functions.sql import quoted, string_literal
from tunecast.functions.text import trim_whitespace_sql

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent. NaN, infinity and words are not numbers.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
_DECIMAL = string_literal(DECIMAL_PATTERN)


def is_decimal_sql(e: str) -> str:
    """True when the trimmed text is a plain decimal number."""
    return f"({trim_whitespace_sql(e)} RLIKE {_DECIMAL})"


def parse_double_sql(e: str) -> str:
    """The nearest double to a plain decimal text, else null."""
    t = trim_whitespace_sql(e)
    return f"CASE WHEN {t} RLIKE {_DECIMAL} THEN try_cast({t} AS DOUBLE) END"


def parse_int_truncated_sql(e: str) -> str:
    """A plain decimal text truncated toward zero to an int, else null.

    Values outside the int range give null. Without an exponent the integer digits
    are cut from the text itself, so no rounding can happen on the way.
    """
    t = trim_whitespace_sql(e)
    whole = f"regexp_replace({t}, {string_literal('[.].*')}, '')"
    return (
        f"CASE WHEN {t} RLIKE {_DECIMAL} THEN "
        f"CASE WHEN {t} RLIKE '[eE]' THEN try_cast(try_cast({t} AS DOUBLE) AS INT) "
        f"WHEN {whole} RLIKE {string_literal('^[+-]?\\z')} THEN 0 "
        f"ELSE try_cast({whole} AS INT) END END"
    )


def is_decimal(name: str) -> Column:
    return F.expr(is_decimal_sql(quoted(name)))


def parse_double(name: str) -> Column:
    return F.expr(parse_double_sql(quoted(name)))


def parse_int_truncated(name: str) -> Column:
    return F.expr(parse_int_truncated_sql(quoted(name)))
