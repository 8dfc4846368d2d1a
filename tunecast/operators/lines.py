"""Track lines: the headerless five-field CSV lines the scorer receives.

Encoding follows the sender: commas in names were already replaced by spaces,
non-ASCII characters are dropped, a name holding a double quote, CR or LF is
quoted with inner quotes doubled, and numbers are written as text that parses
back to exactly the same double. Parsing follows the scorer: split at every comma
with quotes not special, demand five fields and four plain decimal numbers, and
flag anything else instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.functions.numbers import is_decimal_sql, parse_double_sql
from tunecast.functions.sql import quoted, string_literal
from tunecast.functions.text import strip_non_ascii_sql

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
LINE_NUMBERS = ("year", "acousticness", "energy", "loudness")
_NEEDS_QUOTES = string_literal('["\\r\\n]')


def encode_name_sql(e: str) -> str:
    """ASCII-only name, quoted with doubled inner quotes when it holds '\"', CR or LF."""
    a = strip_non_ascii_sql(e)
    return (f"CASE WHEN {a} RLIKE {_NEEDS_QUOTES} THEN concat('\"', replace({a}, '\"', '\"\"'), '\"') "
            f"ELSE {a} END")


def encode_track_line(name: str, year: str, features: Sequence[str]) -> Column:
    """name,year,acousticness,energy,loudness as one ASCII line.

    Doubles are written with Java's shortest round-trip decimal form (exponent
    allowed), so the scorer reads back exactly the values that were sent.
    """
    fields = [f"coalesce({encode_name_sql(quoted(name))}, '')", f"coalesce(CAST(CAST({quoted(year)} AS BIGINT) AS STRING), '')"]
    fields += [f"coalesce(CAST(CAST({quoted(f)} AS DOUBLE) AS STRING), '')" for f in features]
    return F.expr(f"concat_ws(',', {', '.join(fields)})")


def parse_track_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds name, year, acousticness, energy, loudness (doubles) and error.

    error is 'field_count' unless the line has exactly five comma-separated fields
    (an empty line has one), else 'bad_number' unless fields two to five, trimmed,
    are plain decimal numbers. Error rows carry null numbers, and a null name too
    for 'field_count'.
    """
    with_parts = lines.withColumn("_parts", F.expr(f"split({quoted(value)}, ',', -1)"))
    fields = [f"get(_parts, {i + 1})" for i in range(4)]
    all_numbers = " AND ".join(f"coalesce({is_decimal_sql(f)}, false)" for f in fields)
    error = (f"CASE WHEN size(_parts) <> 5 THEN '{FIELD_COUNT}' "
             f"WHEN NOT ({all_numbers}) THEN '{BAD_NUMBER}' END")
    parsed = with_parts.withColumn("error", F.expr(error))
    return parsed.withColumns({
        "name": F.expr("CASE WHEN size(_parts) = 5 THEN get(_parts, 0) END"),
        **{c: F.expr(f"CASE WHEN error IS NULL THEN {parse_double_sql(f)} END") for c, f in zip(LINE_NUMBERS, fields)},
    }).drop("_parts")
