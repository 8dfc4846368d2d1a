"""CSV and line files exchanged between jobs.

The CSV options are chosen so that a round trip loses nothing: double quotes
escape double quotes (a quote followed by a comma cannot shift columns), spaces
at either end are kept, quoted fields may span lines, NaN and infinities are
spelled the way they are written, and an empty text (written as ``""``) stays
distinct from a null (written as an empty field).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunecast.session import run_folder

_COMMON = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}
# On read an unquoted empty field is reported as this marker and so becomes null,
# while a quoted empty field stays the empty text.
_NULL_ON_READ = "\u0000"


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a headered CSV folder (one part file per partition)."""
    df.write.options(**{**_COMMON, "header": header}).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None, header: bool = True,
             check_header: bool = True, missing_tokens: Sequence[str] = (), multi_line: bool = True) -> DataFrame:
    """Read a CSV folder with a declared schema.

    With ``check_header`` the header names must match the schema's names; with it
    off, fields are bound by position and the header line of each file is skipped.
    ``schema=None`` opts in to type inference, which costs an extra pass over the
    files and can guess differently from file to file. Text fields equal to one of
    ``missing_tokens`` (for example ``NA``) are read as null; no token is by default.
    Turn ``multi_line`` off for tables whose texts hold no line breaks: large files
    are then read by several tasks each.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", True)
    df = (
        reader
        .options(**{**_COMMON, "header": header})
        .option("enforceSchema", not check_header)
        .option("multiLine", multi_line)
        .option("nullValue", _NULL_ON_READ)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if not missing_tokens:
        return df
    tokens = [F.lit(t) for t in missing_tokens]
    return df.select(*[
        F.when(~F.col(f.name).isin(*tokens), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as headerless line files.

    They are compressed with gzip, as many polls announce the same tracks; Spark reads them like plain ones.
    """
    df.select(column).write.mode("errorifexists").text(path, compression="gzip")


def written_once(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df``, worked out now and read from a compressed table from then on."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, job) + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
