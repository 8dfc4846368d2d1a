"""Text clean-up expressions.

Each ``*_sql`` builder takes a SQL expression (usually a quoted column name) and
returns SQL text; the Column functions wrap that text with ``F.expr``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunecast.functions.sql import quoted, string_literal

# Characters treated as white space when deciding that a text is blank or trimming it.
WHITESPACE = " \t\r\n"
_WS = string_literal(WHITESPACE)
_BLANK = string_literal("^[ \\t\\r\\n]*\\z")
_YEAR_DIGITS = string_literal("^[0-9]{1,9}\\z")
_NON_ASCII = string_literal("[^\\x00-\\x7F]")


def trim_whitespace_sql(e: str) -> str:
    """Strip spaces, tabs, CR and LF from both ends."""
    return f"btrim({e}, {_WS})"


def is_blank_sql(e: str) -> str:
    """True for the empty text and for text made only of white space."""
    return f"({e} RLIKE {_BLANK})"


def blank_to_null_sql(e: str, nan_words: bool = False) -> str:
    """Null for null, empty or white-space-only text; other text kept exactly.

    With ``nan_words`` a text whose trimmed value is ``nan`` in any case is also
    missing, as in number columns that land as text.
    """
    missing = f"{e} IS NULL OR {is_blank_sql(e)}"
    if nan_words:
        missing += f" OR lower({trim_whitespace_sql(e)}) = 'nan'"
    return f"CASE WHEN {missing} THEN NULL ELSE {e} END"


def nan_to_null_sql(e: str) -> str:
    """Null for a NaN double."""
    return f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END"


def replace_delimiter_sql(e: str, delimiter: str = ",", replacement: str = " ") -> str:
    """Each delimiter becomes one replacement character; nothing else changes."""
    return f"translate({e}, {string_literal(delimiter)}, {string_literal(replacement)})"


def strip_non_ascii_sql(e: str) -> str:
    """Remove every character above code point 127, without transliterating."""
    return f"regexp_replace({e}, {_NON_ASCII}, '')"


def release_year_text_sql(e: str) -> str:
    """Text of a partial date before its first '-' (all of it when there is none)."""
    return f"substring_index({e}, '-', 1)"


def release_year_sql(e: str) -> str:
    """Year of a partial date ('2019', '2019-04', '2019-04-05') as an int.

    Null unless the text before the first '-' is one to nine ASCII digits.
    """
    t = release_year_text_sql(e)
    return f"CASE WHEN {t} RLIKE {_YEAR_DIGITS} THEN CAST({t} AS INT) END"


def _col(name: str) -> str:
    return quoted(name)


def trim_whitespace(name: str) -> Column:
    return F.expr(trim_whitespace_sql(_col(name)))


def blank_to_null(name: str, nan_words: bool = False) -> Column:
    return F.expr(blank_to_null_sql(_col(name), nan_words))


def nan_to_null(name: str) -> Column:
    return F.expr(nan_to_null_sql(_col(name)))


def replace_delimiter(name: str, delimiter: str = ",", replacement: str = " ") -> Column:
    return F.expr(replace_delimiter_sql(_col(name), delimiter, replacement))


def strip_non_ascii(name: str) -> Column:
    return F.expr(strip_non_ascii_sql(_col(name)))


def release_year_text(name: str) -> Column:
    return F.expr(release_year_text_sql(_col(name)))


def release_year(name: str) -> Column:
    return F.expr(release_year_sql(_col(name)))


# A name in single or double quotes; a backslash makes the next character literal.
_QUOTED_NAME = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""


def quoted_names(name: str) -> Column:
    """Distinct names of a list written as text, such as ``['A', "B's"]``; empty for any other text."""
    whole = rf"(?s)^\[ *+(?:(?:{_QUOTED_NAME}) *+(?:, *+(?:{_QUOTED_NAME}) *+)*+)?+\]\z"
    found = F.regexp_extract_all(F.col(name), F.lit(f"(?s)({_QUOTED_NAME})"), 1)
    names = F.transform(found, lambda q: F.regexp_replace(F.substring(q, F.lit(2), F.length(q) - 2), r"(?s)\\(.)", "$1"))
    return F.when(F.col(name).rlike(whole), F.array_distinct(names)).otherwise(F.array().cast("array<string>"))
