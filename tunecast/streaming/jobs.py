"""Streaming jobs over the landed feed: release detection, the scorer, running counts.

Each ``start_*`` function declares one checkpointed query over a streaming input
and explicit output and checkpoint folders; stopping it and starting it again with
the same folders resumes where it stopped, without losing or repeating output.
The ``(spark, data_dir)`` jobs run a query over everything landed so far
(``availableNow``) into a fresh run folder and return what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunecast.models.regression import LinearFit
from tunecast.operators import lines, tracks
from tunecast.plans.feed import (
    EVENT_COLUMNS, LINE_PREDICTION_COLUMNS, PREDICTION_COLUMNS, expand_album_tracks, score_feed_tracks,
    score_lines,
)
from tunecast.plans.popularity import fit_popularity_model
from tunecast.session import run_folder
from tunecast.sources import sinks as outcome_sinks
from tunecast.sources.tables import read_table, read_table_stream
from tunecast.streaming import release_log, sinks

# Micro-batch interval of the long-running scorer.
SCORING_INTERVAL = {"processingTime": "2 seconds"}

EVENTS = ("poll_id long, feed string, polled_at timestamp, album_id string, album_uri string, album_name string, "
          "event string")
COUNTS = "feed string, album_id string, new_events long, waiting_events long"
TRACKS = ("poll_id long, feed string, album_id string, track_pos int, track_uri string, name string, year int, "
          "acousticness double, energy double, loudness double, error string, prediction double, lower double, "
          "upper double, message string, outcome string")


# --- release detection -------------------------------------------------------------

def start_release_events(polls_stream: DataFrame, events_table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of release events, judged per market in arrival order."""
    return release_log.start(polls_stream, events_table, checkpoint, lambda events: events, trigger)


def release_events(spark: SparkSession, events_table: str) -> DataFrame:
    """The release events that hold after the last finished micro-batch."""
    return release_log.current_rows(spark, events_table, EVENTS)


def detect_new_releases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming release detection over all landed polls; returns the event table."""
    folder = run_folder(spark, "release_events_stream")
    sinks.run_to_end(start_release_events(read_table_stream(spark, data_dir, "release_polls"),
                                          f"{folder}/events", f"{folder}/checkpoint"))
    return release_events(spark, f"{folder}/events").select(*EVENT_COLUMNS)


# --- running per-market counts -------------------------------------------------------

def start_feed_counts(polls_stream: DataFrame, counts_table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep event counts per market, hour and album.

    The number of distinct new albums of a market is the number of its albums with a new
    event; no per-market set is ever held in one place.
    """
    def count(events: DataFrame) -> DataFrame:
        return events.groupBy("feed", "hour", "album_id").agg(
            F.count_if(F.col("event") == "new").alias("new_events"),
            F.count_if(F.col("event") == "waiting").alias("waiting_events"))

    return release_log.start(polls_stream, counts_table, checkpoint, count, trigger)


def feed_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """Per-market totals of the counts that hold now."""
    pairs = release_log.current_rows(spark, counts_table, COUNTS).groupBy("feed", "album_id").agg(
        F.sum("new_events").alias("new_events"), F.sum("waiting_events").alias("waiting_events"))
    return pairs.groupBy("feed").agg(
        F.sum("new_events").cast("bigint").alias("new_events"),
        F.sum("waiting_events").cast("bigint").alias("waiting_events"),
        F.count_if((F.col("new_events") > 0) & F.col("album_id").isNotNull()).alias("distinct_albums"),
    )


def feed_change_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-market new, waiting and distinct-album counts over all landed polls."""
    folder = run_folder(spark, "feed_counts_stream")
    sinks.run_to_end(start_feed_counts(read_table_stream(spark, data_dir, "release_polls"),
                                       f"{folder}/counts", f"{folder}/checkpoint"))
    return feed_counts(spark, f"{folder}/counts")


# --- line scorer -----------------------------------------------------------------------

def start_line_scoring(lines_stream: DataFrame, fit: LinearFit, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Parse and score every line with a fixed model; malformed lines go to quarantine.

    Each micro-batch writes ``table/batch_id=N/outcome=valid`` (predictions) and
    ``.../outcome=quarantine`` (line_offset, value and error) in one pass.
    """
    scored = score_lines(lines.parse_track_lines(lines_stream), fit)

    def _write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.withColumn("outcome", outcome_sinks.outcome(F.col("error").isNull())),
                          table, batch_id, partition_by="outcome")

    return sinks.start(scored, checkpoint, trigger, for_each_batch=_write)


def track_line_predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring consumer over all received lines; returns the prediction table."""
    folder = run_folder(spark, "track_line_scoring")
    fit = fit_popularity_model(spark, data_dir)
    sinks.run_to_end(start_line_scoring(read_table_stream(spark, data_dir, "track_lines"), fit,
                                        f"{folder}/lines", f"{folder}/checkpoint"))
    scored = score_lines(lines.parse_track_lines(read_table(spark, data_dir, "track_lines")), fit)
    schema = scored.withColumn("outcome", F.lit("")).schema
    return outcome_sinks.read_outcome(spark, f"{folder}/lines", schema, outcome_sinks.VALID).select(*LINE_PREDICTION_COLUMNS)


def start_line_health(lines_stream: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running count of lines per validation outcome, published on every update."""
    status = lines.parse_track_lines(lines_stream).select(
        F.coalesce(F.col("error"), F.lit("valid")).alias("status"))
    counts = status.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
    return sinks.start(counts, checkpoint, trigger, "update", for_each_batch=sinks.publish_updates(table))


def line_stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per validation outcome over everything received."""
    folder = run_folder(spark, "line_health_stream")
    sinks.run_to_end(start_line_health(read_table_stream(spark, data_dir, "track_lines"),
                                       f"{folder}/counts", f"{folder}/checkpoint"))
    return sinks.latest_values(spark, f"{folder}/counts", ["status"], ["lines"])


# --- the main program ------------------------------------------------------------------

def materialize_track_lookup(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the static lookup (current track lists with audio features) once at start."""
    lookup = tracks.track_features(expand_album_tracks(spark, data_dir), read_table(spark, data_dir, "track_audio"))
    lookup.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def start_release_scoring(polls_stream: DataFrame, lookup: DataFrame, fit: LinearFit, table: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """From landed polls to scored tracks of new releases, with a quarantine of flagged tracks.

    The events of each judged hour are joined with the static track lookup and scored with
    the fixed model; :func:`release_predictions` reads the rows that hold now.
    """
    def score(events: DataFrame) -> DataFrame:
        scored = tracks.feed_tracks_from_lookup(events, lookup, ["hour"], lambda rows: score_feed_tracks(rows, fit))
        return scored.withColumn("outcome", outcome_sinks.outcome(F.col("error").isNull()))

    return release_log.start(polls_stream, table, checkpoint, score, trigger, partition_by="outcome")


def release_predictions(spark: SparkSession, table: str, which: str = outcome_sinks.VALID) -> DataFrame:
    """Scored tracks, or those set aside (``which="quarantine"``), of the events that hold now."""
    return release_log.current_rows(spark, table, TRACKS).where(F.col("outcome") == which).drop("outcome")


def new_release_predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main program as a stream over all landed polls; returns the prediction table."""
    folder = run_folder(spark, "release_scoring_stream")
    fit = fit_popularity_model(spark, data_dir)
    lookup = materialize_track_lookup(spark, data_dir, f"{folder}/lookup")
    sinks.run_to_end(start_release_scoring(read_table_stream(spark, data_dir, "release_polls"), lookup, fit,
                                           f"{folder}/tracks", f"{folder}/checkpoint"))
    return release_predictions(spark, f"{folder}/tracks").select(*PREDICTION_COLUMNS)
