"""Release detection over a stream whose polls may land in any order.

Every micro-batch adds its polls to a log with a folder per quarter day of landing, and judges anew
only the hours it touched. It opens no other folders than these and their neighbours. A verdict depends on the two polls before it, so the
next two hours with polls are judged again as well, and the two before are read as context.
Each judged hour names the batch that judged it last; readers take the rows of that batch
alone. Verdicts therefore do not depend on how the polls were split into batches, a replayed
batch replaces its own rows, and no task ever holds a whole market.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunecast.operators.feed import detect_new_releases, poll_albums
from tunecast.session import folder_names
from tunecast.streaming import sinks

_POLLS = ("poll_id long, feed string, polled_at timestamp, landed_at timestamp, album_id string, album_uri string, "
          "album_name string, album_type string, release_date string, hour long, quarter long, batch_id long")
HOURS_TOGETHER = 6
_HOURS = "feed string, hour long, batch_id long"


def _hours(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return spark.read.schema(_HOURS).parquet(f"{folder}/{kind}")


def _with_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hour", F.expr(f"unix_micros(landed_at) DIV {3_600_000_000}"))


def _context(spark: SparkSession, folder: str, batch_id: int, first: int, last: int) -> tuple[DataFrame, DataFrame]:
    """The part of the log that a batch with polls from quarter day ``first`` to ``last`` bears on.

    Returns its polls, and its markets and hours with the flags ``judged`` (this batch can change
    the verdicts) and ``needed`` (judged, or read for them). Only the nearest folders are opened,
    more of them while a market has too few polls there, so a batch costs the same however long
    the log has grown.
    """
    names = folder_names(spark, f"{folder}/polls")
    kept = sorted(int(name.removeprefix("quarter=")) for name in names if name.startswith("quarter="))
    reach = 1
    while True:
        start_at, end_at = max(0, bisect_left(kept, first) - reach), bisect_right(kept, last) + reach
        paths = [f"{folder}/polls/quarter={quarter}" for quarter in kept[start_at:end_at]]
        log = spark.read.schema(_POLLS).option("basePath", f"{folder}/polls").parquet(*paths).where(F.col("batch_id") <= batch_id)
        known = log.groupBy("feed", "hour").agg(F.max(F.col("batch_id") == batch_id).alias("touched"))
        in_order = Window.partitionBy("feed").orderBy("hour")
        any_of = lambda flag, move: flag | move(flag, 1, False).over(in_order) | move(flag, 2, False).over(in_order)
        span = known.select("feed", "hour", "touched", any_of(F.col("touched"), F.lag).alias("judged"),
                            F.row_number().over(in_order).alias("before"),
                            F.row_number().over(Window.partitionBy("feed").orderBy(F.desc("hour"))).alias("after"))
        span = span.withColumn("needed", any_of(F.col("judged"), F.lead)).persist()
        room = span.where("touched").agg(F.min("before"), F.min("after")).first()
        if (start_at == 0 or room[0] > 2) and (end_at >= len(kept) or room[1] > 2):
            return log, span
        span.unpersist()
        reach *= 8


def _judge(batch: DataFrame, batch_id: int, folder: str, rows_of: Callable[[DataFrame], DataFrame],
           partition_by: str | None) -> None:
    spark = batch.sparkSession
    landed = _with_hour(poll_albums(batch)).withColumns(
        {"quarter": F.expr(f"hour DIV {HOURS_TOGETHER}"), "batch_id": F.lit(batch_id)}).persist()
    # A replayed batch replaces its own folders and no others.
    (landed.hint("rebalance", "quarter").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("quarter", "batch_id").parquet(f"{folder}/polls"))
    first, last = landed.agg(F.min("quarter"), F.max("quarter")).first()
    if first is None:
        log, span = landed, landed.select("feed", "hour", F.lit(False).alias("judged"), F.lit(False).alias("needed"))
    else:
        log, span = _context(spark, folder, batch_id, first, last)
    polls = log.join(span.where("needed"), ["feed", "hour"], "left_semi").drop("hour", "quarter", "batch_id")
    judged = span.where("judged").select("feed", "hour")
    events = _with_hour(detect_new_releases(polls, order_time="landed_at")).join(judged, ["feed", "hour"], "left_semi")
    sinks.write_batch(rows_of(events), f"{folder}/rows", batch_id, partition_by)
    # Written last: until then readers keep to the earlier verdicts.
    sinks.write_batch(judged, f"{folder}/judged", batch_id)
    span.unpersist()
    landed.unpersist()


def start(polls_stream: DataFrame, folder: str, checkpoint: str, rows_of: Callable[[DataFrame], DataFrame],
          trigger: dict | None = None, partition_by: str | None = None) -> StreamingQuery:
    """Keep ``rows_of(events)`` up to date in ``folder``; its rows must carry ``feed`` and ``hour``."""
    return sinks.start(polls_stream, checkpoint, trigger,
                       for_each_batch=lambda batch, batch_id: _judge(batch, batch_id, folder, rows_of, partition_by))


def current_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that hold now, with the columns of ``schema``."""
    latest = _hours(spark, folder, "judged").groupBy("feed", "hour").agg(F.max("batch_id").alias("batch_id"))
    columns = [c for c in ("feed string", "hour long", "batch_id long") if c.split()[0] not in {f.split()[0] for f in schema.split(", ")}]
    rows = spark.read.schema(", ".join([schema, *columns])).parquet(f"{folder}/rows")
    return rows.join(latest, ["feed", "hour", "batch_id"], "left_semi").select(*(f.split()[0] for f in schema.split(", ")))
