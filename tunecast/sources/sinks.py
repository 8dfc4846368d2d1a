"""Durable outputs that separate usable rows from rows set aside with their error."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALID = "valid"
QUARANTINE = "quarantine"


def outcome(is_valid: Column) -> Column:
    return F.when(is_valid, F.lit(VALID)).otherwise(F.lit(QUARANTINE))


@contextmanager
def open_together(spark: SparkSession, folders: int = 2) -> Iterator[None]:
    """Within it, a task that writes to so few folders keeps a file open in each of them.

    Otherwise it would first sort all its rows by folder, which takes memory for every row.
    Spark goes back to sorting once the number it is given is reached, hence one more.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), folders + 1))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_with_quarantine(df: DataFrame, path: str, is_valid: Column) -> T.StructType:
    """Returns the schema to read the rows back with. One pass writes usable rows to ``path/outcome=valid`` and the rest to
    ``path/outcome=quarantine``; each folder is a table of its own."""
    marked = df.withColumn("outcome", outcome(is_valid))
    with open_together(df.sparkSession):
        marked.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return marked.schema


def read_outcome(spark: SparkSession, path: str, schema: T.StructType, which: str | None = None) -> DataFrame:
    """Read both outcomes (``which=None``) or one of them, without the outcome column.

    The schema makes a result without rows readable as well.
    """
    df = spark.read.schema(schema).parquet(path)
    if which is not None:
        df = df.where(F.col("outcome") == which)
    return df.drop("outcome")
