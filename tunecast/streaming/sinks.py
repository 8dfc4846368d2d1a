"""Idempotent micro-batch sinks.

``foreachBatch`` may replay the last batch after a failure; writing each batch
into its own ``batch_id=N`` folder with overwrite makes a replay replace, never
duplicate, what the failed attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunecast.sources.sinks import open_together


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """``partition_by`` names a column of two values at most, such as the outcome."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with open_together(df.sparkSession):
        writer.parquet(batch_folder(table, batch_id))


def start(stream: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str = "append",
          table: str | None = None, for_each_batch: Callable[[DataFrame, int], None] | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a checkpointed query: to a Parquet file sink (``table``) or ``for_each_batch``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if for_each_batch is not None:
        return writer.foreachBatch(for_each_batch).start()
    return writer.format("parquet").start(table)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def publish_updates(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending update-mode rows as one changelog folder per batch."""
    def _write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)
    return _write


def latest_values(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of each key in a changelog: the row of its highest batch."""
    log = spark.read.parquet(table)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def preview_to_console(stream: DataFrame, checkpoint: str, rows: int = 100,
                       trigger: dict | None = None) -> StreamingQuery:
    """Print up to ``rows`` rows of every micro-batch, untruncated, for watching a stream.

    A preview only: durable sinks (Parquet tables) keep every row.
    """
    return (stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start())
