"""Readers for the landed tables, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunecast.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of a landed Parquet table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming scan of a landed table: every new Parquet file under it is a new input.

    A table may be a single file or a folder of files; the glob covers both, and new
    files landing beside it are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of text lines landing as files in a folder: one row per line, column ``value``.

    This is how the scorer consumes the line files the producer writes; any other
    streaming source with a ``value`` column (a socket or a message queue) fits the
    same scoring query.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
