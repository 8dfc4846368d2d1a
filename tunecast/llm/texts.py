"""Helpers the text operators share: table access and memory-bounded cutting of long texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tunecast.sources.tables import table_path

SLICE_CHARS = 1 << 20
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPACE = re.compile(r"[ \t-\r]")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan of a corpus table with the schema its files carry."""
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, each query's shuffle files are deleted when the query ends.

    For jobs that write several tables in turn: executors then hold the shuffles of one
    step instead of all. Nothing that runs inside may be reused after it ends.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def slices(text: str | None, size: int = SLICE_CHARS) -> Iterator[str]:
    """The text in order, cut at ASCII white space into parts of about ``size`` characters.

    No word is cut, so counting or encoding words part by part gives the result of
    the whole text while only one part's words are held as Python objects.
    """
    start, end = 0, len(text or "")
    while end - start > size:
        space = _SPACE.search(text, start + size)
        if space is None:
            break
        yield text[start:space.start()]
        start = space.start()
    if end > start:
        yield text[start:]
