"""Catalogue cleaning: missing values, casts, incomplete and duplicate rows, projections.

The order is fixed: blanks and NaN become null, text numbers are cast (a failed
cast is a null too), and only then are incomplete rows dropped, so a value that
cannot be parsed can never slip through as a complete row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunecast.functions import numbers, text
from tunecast.functions.sql import quoted, string_literal

# Catalogue columns that land as text but hold numbers, with their target type.
TEXT_NUMBER_COLUMNS: Mapping[str, str] = {
    "explicit": "int",
    "duration_ms": "int",
    "danceability": "double",
    "energy": "double",
}

# The fourteen numeric study columns, in the order the correlation study uses.
STUDY_COLUMNS: Sequence[str] = (
    "year", "popularity", "explicit", "danceability", "energy", "acousticness",
    "loudness", "valence", "instrumentalness", "liveness", "speechiness", "tempo",
    "key", "mode",
)

TARGET = "popularity"
# The four model features the application trains on, in file order.
MODEL_FEATURES: Sequence[str] = ("year", "acousticness", "energy", "loudness")


def _normalized_sql(field: T.StructField, text_numbers: Mapping[str, str]) -> str:
    c = quoted(field.name)
    if isinstance(field.dataType, T.StringType):
        return text.blank_to_null_sql(c, nan_words=field.name in text_numbers)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return text.nan_to_null_sql(c)
    return c


def _parsed_sql(name: str, kind: str) -> str:
    parse = {"int": numbers.parse_int_truncated_sql, "double": numbers.parse_double_sql}
    return parse[kind](quoted(name))


def blank_to_null(df: DataFrame, text_numbers: Mapping[str, str] = TEXT_NUMBER_COLUMNS) -> DataFrame:
    """Null for every kind of missing value; all other values kept exactly.

    Text that is empty or white space only, and NaN doubles, become null; in the
    text-number columns a trimmed ``nan`` in any case does too. Idempotent.
    """
    return df.selectExpr(*[f"{_normalized_sql(f, text_numbers)} AS {quoted(f.name)}" for f in df.schema.fields])


def cast_text_numbers(df: DataFrame, text_numbers: Mapping[str, str] = TEXT_NUMBER_COLUMNS) -> DataFrame:
    """Give text-number columns their numeric type; unparsable values become null."""
    return df.selectExpr(*[
        f"{_parsed_sql(c, text_numbers[c])} AS {quoted(c)}" if c in text_numbers else quoted(c) for c in df.columns
    ])


def normalize_and_cast(df: DataFrame, text_numbers: Mapping[str, str] = TEXT_NUMBER_COLUMNS) -> DataFrame:
    """blank_to_null followed by cast_text_numbers, as one projection.

    A text-number value that blank_to_null would null (blank or ``nan``) is not a
    plain decimal either, so parsing the raw text gives the same result with one
    expression per column instead of two nested ones.
    """
    exprs = []
    for f in df.schema.fields:
        if f.name in text_numbers:
            exprs.append(f"{_parsed_sql(f.name, text_numbers[f.name])} AS {quoted(f.name)}")
        else:
            exprs.append(f"{_normalized_sql(f, text_numbers)} AS {quoted(f.name)}")
    return df.selectExpr(*exprs)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep the rows with no null in any column."""
    return df.na.drop(how="any")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (doubles compare by value)."""
    return df.dropDuplicates()


def clean_catalogue(raw: DataFrame, text_numbers: Mapping[str, str] = TEXT_NUMBER_COLUMNS) -> DataFrame:
    """Raw catalogue to the clean catalogue the models train on; repeated rows stay.

    The cleaned row is produced by a one-element ``inline`` generator and filtered
    after it. A filter over a plain projection would be pushed below it with every
    parse expression copied into the condition, evaluating each regular expression
    and cast twice per row; a generator's output cannot be pushed through.
    """
    fields = []
    for f in raw.schema.fields:
        if f.name in text_numbers:
            fields.append(f"{string_literal(f.name)}, {_parsed_sql(f.name, text_numbers[f.name])}")
        else:
            fields.append(f"{string_literal(f.name)}, {_normalized_sql(f, text_numbers)}")
    cleaned = raw.selectExpr(f"inline(array(named_struct({', '.join(fields)})))")
    return drop_incomplete_rows(cleaned)


def numeric_columns(clean: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """The numeric study columns; text columns and duration are left out."""
    return clean.select(*columns)


def model_table(clean: DataFrame, target: str = TARGET, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Popularity as ``label`` followed by the model features."""
    return clean.select(F.col(target).alias("label"), *features)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type name, and the table's row count."""
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return (
        df.agg(F.count(F.lit(1)).alias("rows"))
        .select(F.inline(entries), "rows")
        .select("position", "column_name", "data_type", "rows")
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows before and after cleaning, counted in one pass over the raw table."""
    cleaned = raw.transform(normalize_and_cast)
    complete = " AND ".join(f"{quoted(c)} IS NOT NULL" for c in cleaned.columns)
    return cleaned.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.expr(f"count_if({complete})").alias("rows_after"),
    ).withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))
