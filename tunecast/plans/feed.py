"""Release-feed jobs: from landed listing polls, track lists and audio analyses to
scored per-track popularity ranges, plus the scorer's line-based intake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.functions import text
from tunecast.models.regression import LinearFit, with_prediction_range
from tunecast.operators import cleaning, feed, lines, stats, tracks
from tunecast.plans.catalogue import drop_duplicate_rows, model_table
from tunecast.plans.popularity import fit_popularity_model
from tunecast.session import run_folder
from tunecast.sources import files, sinks
from tunecast.sources.tables import read_table

EVENT_COLUMNS = ("poll_id", "feed", "polled_at", "album_id", "album_uri", "album_name", "event")
FEED_TRACK_COLUMNS = ("poll_id", "feed", "album_id", "track_pos", "track_uri", "name", "year",
                      "acousticness", "energy", "loudness", "error")
PREDICTION_COLUMNS = ("poll_id", "track_pos", "name", "prediction", "lower", "upper", "message")
LINE_PREDICTION_COLUMNS = ("line_offset", "name", "prediction", "lower", "upper", "message")


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_polls")


def validate_poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: landings, polls, repeated landings, failed, empty and late polls."""
    return feed.validate_poll_log(polls(spark, data_dir))


def unwrap_listing_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per album listed by each poll."""
    return feed.listed_albums(polls(spark, data_dir))


def release_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """'new' and 'waiting' events with the event poll's album element."""
    return feed.detect_new_releases(feed.poll_albums(polls(spark, data_dir)), order_time="polled_at")


def detect_new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, each poll where a new album appears and the first repeat after it."""
    return release_events(spark, data_dir).select(*EVENT_COLUMNS)


def feed_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: polls with an album, new and waiting events, distinct new albums."""
    return feed.feed_change_counts(polls(spark, data_dir), release_events(spark, data_dir))


def album_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums a market announced as new more than once."""
    return feed.album_returns(release_events(spark, data_dir))


def release_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market ES's first hundred listed releases, from position 99 down to 0."""
    return feed.release_backlog(polls(spark, data_dir), market="ES", n=100)


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of each distinct (album, partial release date) pair."""
    listed = polls(spark, data_dir).select(F.explode("albums.items").alias("a")).select(
        F.col("a.id").alias("album_id"), F.col("a.release_date").alias("release_date")).distinct()
    return listed.withColumn("release_year", text.release_year("release_date"))


def current_tracklists(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.current_tracklists(read_table(spark, data_dir, "album_tracklists"))


def expand_album_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track of each album's current (latest) track list."""
    return tracks.expand_tracks(current_tracklists(spark, data_dir))


def attach_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current track with its three audio features and an error flag."""
    attached = tracks.attach_audio_features(expand_album_tracks(spark, data_dir),
                                            read_table(spark, data_dir, "track_audio"))
    return attached.select("album_uri", "track_pos", "track_uri", *tracks.AUDIO_FEATURES, "error")


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (track_uri, name) pairs with commas in the name turned into spaces."""
    names = tracks.listed_track_names(read_table(spark, data_dir, "album_tracklists"))
    return names.where(F.col("name").isNotNull()).distinct().withColumn(
        "clean_name", text.replace_delimiter("name"))


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct track names with every non-ASCII character removed."""
    names = tracks.listed_track_names(read_table(spark, data_dir, "album_tracklists"))
    return names.select("name").where(F.col("name").isNotNull()).distinct().withColumn(
        "ascii_name", text.strip_non_ascii("name"))


def feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks of current lists that cannot be scored, with the reason."""
    return tracks.feature_gaps(attach_audio_features(spark, data_dir))


def feed_track_rows(spark: SparkSession, data_dir: str, each: Callable[[DataFrame], DataFrame] | None = None,
                    events: DataFrame | None = None) -> DataFrame:
    """Feature rows of every track of every newly released album (valid or flagged).

    ``each`` works on the rows before they are handed to the polls that share them.
    """
    return tracks.release_feed_tracks(
        events if events is not None else release_events(spark, data_dir), expand_album_tracks(spark, data_dir),
        read_table(spark, data_dir, "track_audio"), each)


def release_feed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole producer job: writes valid track rows and a quarantine of flagged ones."""
    path = run_folder(spark, "release_feed_tracks") + "/tracks"
    schema = sinks.write_with_quarantine(feed_track_rows(spark, data_dir), path, F.col("error").isNull())
    return sinks.read_outcome(spark, path, schema).select(*FEED_TRACK_COLUMNS)


def release_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new release: type, name, year and the ordered track names."""
    return tracks.release_digest(release_events(spark, data_dir), current_tracklists(spark, data_dir))


def _encoded(rows: DataFrame) -> DataFrame:
    """The valid ones of the track rows, with their encoded line as ``value``."""
    return rows.where("error IS NULL").withColumn("value", lines.encode_track_line("name", "year", tracks.AUDIO_FEATURES))


def encoded_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """poll_id, track_pos and the encoded line of every valid feed track row."""
    return feed_track_rows(spark, data_dir, _encoded).select("poll_id", "track_pos", "value")


def release_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes valid new-release tracks as lines and writes them as text files.

    The encoded rows are written once so the text files and the returned
    table come from the same computation.
    """
    encoded = files.written_once(encoded_track_lines(spark, data_dir), "encoded_track_lines")
    files.write_lines(encoded, "value", run_folder(spark, "release_track_lines") + "/lines")
    return encoded


def line_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded lines parsed back by the scorer's rule."""
    parsed = feed_track_rows(spark, data_dir, lambda rows: lines.parse_track_lines(_encoded(rows)))
    return parsed.select("poll_id", "track_pos", "name", *lines.LINE_NUMBERS, "error")


def score_feed_tracks(rows: DataFrame, fit: LinearFit) -> DataFrame:
    """Adds prediction, range and message to feed track rows (null on flagged rows)."""
    valid = F.col("error").isNull()
    scored = with_prediction_range(rows, fit)
    return scored.withColumns({c: F.when(valid, F.col(c)) for c in ("prediction", "lower", "upper", "message")})


def new_release_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch main program: fit once, score every valid new-release track, quarantine the rest."""
    fit = fit_popularity_model(spark, data_dir)
    scored = feed_track_rows(spark, data_dir, lambda rows: score_feed_tracks(rows, fit))
    path = run_folder(spark, "new_release_predictions") + "/predictions"
    schema = sinks.write_with_quarantine(scored, path, F.col("error").isNull())
    return sinks.read_outcome(spark, path, schema, sinks.VALID).select(*PREDICTION_COLUMNS)


def parse_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received line parsed into a name and four numbers, or flagged."""
    parsed = lines.parse_track_lines(read_table(spark, data_dir, "track_lines"))
    return parsed.select("line_offset", "name", *lines.LINE_NUMBERS, "error")


def score_lines(parsed: DataFrame, fit: LinearFit) -> DataFrame:
    """Adds prediction, range and message to parsed lines (null on error rows)."""
    return score_feed_tracks(parsed, fit)


def track_line_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scorer: one range per valid line; malformed lines quarantined with their error."""
    fit = fit_popularity_model(spark, data_dir)
    parsed = lines.parse_track_lines(read_table(spark, data_dir, "track_lines"))
    path = run_folder(spark, "track_line_predictions") + "/lines"
    schema = sinks.write_with_quarantine(score_lines(parsed, fit), path, F.col("error").isNull())
    return sinks.read_outcome(spark, path, schema, sinks.VALID).select(*LINE_PREDICTION_COLUMNS)


def approx_distinct_tracks_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct new tracks per market from a HyperLogLog++ sketch (1% rsd)."""
    rows = feed_track_rows(spark, data_dir)
    return rows.groupBy("feed").agg(
        F.greatest(F.lit(1), F.approx_count_distinct("track_uri", rsd=0.01)).cast("bigint").alias("distinct_tracks"))


def feed_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: new-release tracks scored, tracks set aside, and the spread of their
    predicted popularity, to compare what each market's new releases are expected to do."""
    fit = fit_popularity_model(spark, data_dir)
    scored = feed_track_rows(spark, data_dir, lambda rows: score_feed_tracks(rows, fit))
    return scored.groupBy("feed").agg(
        F.count_if(F.col("error").isNull()).alias("scored_tracks"),
        F.count_if(F.col("error").isNotNull()).alias("set_aside_tracks"),
        F.avg("prediction").alias("mean_prediction"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
    )


def release_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: delay from an album's first announcement to its first track-list fetch."""
    return feed.release_fetch_latency(release_events(spark, data_dir), read_table(spark, data_dir, "album_tracklists"))


def release_analysis_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: delay from an album's first announcement until every track is analysed."""
    completion = tracks.album_analysis_completion(expand_album_tracks(spark, data_dir),
                                                  read_table(spark, data_dir, "track_audio"))
    return feed.release_analysis_latency(release_events(spark, data_dir), completion)


def scored_feed_tracks(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    """Valid track rows of new releases with their prediction and range; of ``events`` only, if given."""
    fit = fit_popularity_model(spark, data_dir)
    return feed_track_rows(spark, data_dir, lambda rows: score_feed_tracks(rows.where("error IS NULL"), fit), events)


def market_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market the ten newly released tracks with the highest predicted popularity.

    A track counts by its first poll, so later polls with the same album and date are left out before
    they are joined with their tracks.
    """
    first = feed.first_announcements(release_events(spark, data_dir))
    return tracks.top_tracks(scored_feed_tracks(spark, data_dir, first), k=10)


def market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of markets, how many albums both announced as new."""
    return feed.market_overlap(polls(spark, data_dir), release_events(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the tracks being scored still resemble the catalogue the model was trained on?"""
    rows = feed_track_rows(spark, data_dir).where("error IS NULL")
    return stats.distribution_distances(model_table(spark, data_dir), rows, cleaning.MODEL_FEATURES)


def release_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events judged in arrival order, as the live stream does, that poll order shows to be wrong.

    Writes the corrected event log beside returning what was changed.
    """
    albums = feed.poll_albums(polls(spark, data_dir)).drop("album_type", "release_date")
    arrival, correct = (feed.detect_new_releases(albums, order).select(*EVENT_COLUMNS) for order in ("landed_at", "polled_at"))
    changes = files.written_once(feed.event_corrections(arrival, correct), "event_corrections")
    feed.corrected_events(arrival, changes).write.parquet(run_folder(spark, "release_event_corrections") + "/events")
    return changes.select("poll_id", "feed", "polled_at", "album_id", "streamed_event", "correct_event")


def release_artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new album's predicted popularity beside what its artists' catalogue tracks have reached."""
    events = feed.detect_new_releases(feed.poll_albums(polls(spark, data_dir), artists=True))
    return tracks.artist_history(events, scored_feed_tracks(spark, data_dir), drop_duplicate_rows(spark, data_dir))
