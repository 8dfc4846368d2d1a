"""Album track lists and audio features: expand, enrich, flag, summarise.

An album's current track list is its latest fetch. Each track of a newly released
album becomes one feature row (release year and three audio features); tracks
without a usable audio analysis are kept and flagged in ``error`` instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunecast.functions import text

NO_FEATURES = "no_features"
NULL_FEATURE = "null_feature"
AUDIO_FEATURES = ("acousticness", "energy", "loudness")


def current_tracklists(tracklists: DataFrame) -> DataFrame:
    """album_uri, fetched_at and items of each album's latest fetch.

    ``max_by`` keeps one candidate per album in each partition before the shuffle,
    so repeated fetches of a popular album never pile up in one task.
    """
    latest = tracklists.groupBy("album_uri").agg(
        F.max_by(F.struct("fetched_at", "items"), "fetched_at").alias("cur")
    )
    return latest.select("album_uri", F.col("cur.fetched_at").alias("fetched_at"), F.col("cur.items").alias("items"))


def expand_tracks(current: DataFrame) -> DataFrame:
    """One row per track of each current list, in list order (an empty list gives none)."""
    return current.select("album_uri", "fetched_at", F.posexplode("items").alias("track_pos", "t")).select(
        "album_uri", "fetched_at", F.col("track_pos").cast("int").alias("track_pos"),
        F.col("t.uri").alias("track_uri"), F.col("t.name").alias("name"),
        F.col("t.track_number").alias("track_number"),
    )


def audio_by_track(audio: DataFrame) -> DataFrame:
    """One audio row per track_uri (repeated analyses are identical copies)."""
    return audio.select("track_uri", *AUDIO_FEATURES).dropDuplicates(["track_uri"])


def attach_audio_features(tracks: DataFrame, audio: DataFrame) -> DataFrame:
    """Left-joins the three audio features by track_uri and sets ``error``.

    ``error`` is 'no_features' without a matching analysis, 'null_feature' when one
    of the three values is null, else null.
    """
    features = audio_by_track(audio).withColumn("_matched", F.lit(True))
    joined = tracks.join(features, "track_uri", "left")
    any_null = F.lit(False)
    for c in AUDIO_FEATURES:
        any_null = any_null | F.col(c).isNull()
    error = F.when(F.col("_matched").isNull(), F.lit(NO_FEATURES)).when(any_null, F.lit(NULL_FEATURE))
    return joined.withColumn("error", error).drop("_matched")


def feature_gaps(attached: DataFrame) -> DataFrame:
    """Tracks that cannot be scored, with the reason and how many albums list them."""
    return attached.where(F.col("error").isNotNull()).groupBy("track_uri").agg(
        F.min("error").alias("reason"), F.count_distinct("album_uri").alias("albums")
    )


def listed_track_names(tracklists: DataFrame) -> DataFrame:
    """track_uri and name of every element of every fetched list (not deduplicated)."""
    return tracklists.select(F.explode("items").alias("t")).select(
        F.col("t.uri").alias("track_uri"), F.col("t.name").alias("name")
    )


def track_features(current_tracks: DataFrame, audio: DataFrame) -> DataFrame:
    """Lookup of every current track with its audio features and error flag, by album."""
    return attach_audio_features(current_tracks.select("album_uri", "track_pos", "track_uri", "name"), audio)


def feed_tracks_from_lookup(events: DataFrame, features: DataFrame, keep: Sequence[str] = (),
                            each: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One feature row per 'new' event and track of the event album's current list.

    ``events`` carries the event poll's album element (album_uri, release_date);
    ``features`` is :func:`track_features`. An album announced twice yields its
    tracks under each poll. ``keep`` names further columns of the events to carry along.

    Polls that announce an album with the same year share its rows, which are therefore
    made once and then handed to the polls. What depends on nothing but the track and the
    year belongs in ``each``: it gets these rows and may add or replace columns or drop rows.
    """
    new = events.where(F.col("event") == "new").select(
        "poll_id", "feed", "album_id", F.col("album_uri").alias("_album"), text.release_year("release_date").alias("_year"), *keep
    )
    rows = new.select("_album", "_year").distinct().join(features, F.col("_album") == F.col("album_uri")).select(
        "_album", "_year", "track_pos", "track_uri", text.replace_delimiter("name").alias("name"),
        F.col("_year").alias("year"), *AUDIO_FEATURES, "error")
    if each:
        rows = each(rows)
    made = [c for c in rows.columns if c not in ("_album", "_year")]
    # A merge join deals out the polls anew. If they stayed in the few files they are read from, few tasks would write all rows.
    rows = rows.withColumnsRenamed({"_album": "_of_album", "_year": "_of_year"}).hint("merge")
    return new.join(rows, (F.col("_album") == F.col("_of_album")) & F.col("_year").eqNullSafe(F.col("_of_year"))).select(
        "poll_id", "feed", "album_id", *made, *keep)


def release_feed_tracks(events: DataFrame, current_tracks: DataFrame, audio: DataFrame,
                        each: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Feature rows of every track of every newly released album (valid or flagged).

    Audio features are attached to the current track lists first (one row per
    listed track), then fanned out to the events that announce each album. ``each``
    is that of :func:`feed_tracks_from_lookup`.
    """
    return feed_tracks_from_lookup(events, track_features(current_tracks, audio), each=each)


def release_digest(events: DataFrame, current: DataFrame) -> DataFrame:
    """Per 'new' event: upper-cased type, name, year text and the ordered track names."""
    new = events.where(F.col("event") == "new")
    joined = new.join(current.select("album_uri", "items"), "album_uri", "left")
    names = F.coalesce(F.transform("items", lambda t: t["name"]), F.array().cast("array<string>"))
    return joined.select(
        "poll_id", F.upper("album_type").alias("album_type"), "album_name",
        text.release_year_text("release_date").alias("year"), names.alias("track_names"),
    )


def album_analysis_completion(current_tracks: DataFrame, audio: DataFrame) -> DataFrame:
    """Per album of the current lists: tracks, tracks analysed, and when the last one was.

    ``current_tracks`` is :func:`expand_tracks`; analyses of a track are identical
    copies, so one per track is kept. ``complete_at`` is set only when every listed
    track has an analysis.
    """
    analysed = audio.select("track_uri", "analyzed_at").dropDuplicates(["track_uri"])
    per_album = current_tracks.select("album_uri", "track_uri").join(analysed, "track_uri", "left").groupBy(
        "album_uri").agg(F.count(F.lit(1)).alias("tracks"), F.count("analyzed_at").alias("analysed"),
                         F.max("analyzed_at").alias("_last"))
    return per_album.withColumn("complete_at", F.when(F.col("analysed") == F.col("tracks"), F.col("_last"))).drop("_last")


def top_tracks(scored: DataFrame, k: int) -> DataFrame:
    """Per market the ``k`` tracks of highest prediction; rows without a prediction are left out.

    A track that a market announced several times counts once, by its first poll and place.
    Every task keeps its own best ``k`` of a market before anything is sent on.
    """
    shown = ("name", "prediction", "lower", "upper")
    tracks = scored.where("prediction IS NOT NULL AND NOT isnan(prediction)").groupBy("feed", "track_uri").agg(
        F.min_by(F.struct(*shown), F.struct("poll_id", "track_pos")).alias("t")).select("feed", "track_uri", "t.*")
    best = Window.partitionBy("feed").orderBy(F.desc("prediction"), "track_uri")
    return tracks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("feed", "rank", "track_uri", *shown)


def artist_history(events: DataFrame, scored: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per new album and artist: the artist's catalogue tracks, their popularity, and the album's prediction.

    ``events`` carry ``artist_names``, ``catalogue`` its artists as text in ``artists``.
    """
    billed = events.where("event = 'new' AND album_id IS NOT NULL").select(
        "album_id", F.explode("artist_names").alias("artist_name")).where("artist_name IS NOT NULL").distinct()
    known = catalogue.select("popularity", F.explode(text.quoted_names("artists")).alias("artist_name")).groupBy("artist_name").agg(
        F.count("*").alias("catalogue_rows"), F.avg("popularity").alias("mean_popularity"))
    predicted = scored.where("NOT isnan(prediction)").groupBy("album_id").agg(F.avg("prediction").alias("mean_prediction"))
    return billed.join(known, "artist_name", "left").join(predicted, "album_id", "left").select(
        "album_id", "artist_name", F.coalesce("catalogue_rows", F.lit(0)).cast("long").alias("catalogue_rows"),
        "mean_popularity", "mean_prediction")
