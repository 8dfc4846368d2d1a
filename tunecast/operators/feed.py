"""New-release feed: unwrap listing polls, validate the poll log, detect new albums.

A poll lands as a nested listing page; rows sharing a ``poll_id`` are copies of one
poll. Detection follows the producer's polling loop: per market, a poll whose album
differs from the previous poll's is 'new', the first repeat after a 'new' is
'waiting', later repeats emit nothing, and an album coming back after another one
is new again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.sources.files import written_once
from tunecast.sources.schemas import LISTING_PAGE

# Seconds after the poll beyond which a landing counts as late.
LATE_AFTER_SECONDS = 300
# Polls of one market that a task judges at a time, and the most pieces a market is cut into.
# A task holds a whole piece in memory, twice, beside the sorted rows.
PIECE_ROWS = 200_000
MOST_PIECES = 256


def _items() -> Column:
    return F.col("albums.items")


def has_album(polls: DataFrame) -> Column:
    """True for a poll whose listing page holds at least one album."""
    return F.size(_items()) > 0


def parse_listing_json(df: DataFrame, column: str = "json") -> DataFrame:
    """Listing responses landed as JSON text: parse ``column`` into the ``albums`` page.

    Malformed text gives a null page, which later steps treat like a failed poll.
    """
    return df.withColumn("albums", F.from_json(F.col(column), LISTING_PAGE, {"mode": "PERMISSIVE"})).drop(column)


def listed_albums(polls: DataFrame) -> DataFrame:
    """One row per album element of each poll's listing page (copies of a poll once)."""
    exploded = polls.where(has_album(polls)).select(
        "poll_id", "feed", "polled_at", F.posexplode(_items()).alias("item_pos", "a")
    )
    return exploded.dropDuplicates(["poll_id", "item_pos"]).select(
        "poll_id", "feed", "polled_at", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("a.id").alias("album_id"), F.col("a.uri").alias("album_uri"),
        F.col("a.name").alias("album_name"), F.col("a.album_type").alias("album_type"),
        F.col("a.release_date").alias("release_date"),
        F.col("a.release_date_precision").alias("release_date_precision"),
        F.col("a.total_tracks").alias("total_tracks"),
        F.transform("a.artists", lambda x: x["name"]).alias("artist_names"),
    )


def poll_albums(polls: DataFrame, artists: bool = False) -> DataFrame:
    """Each poll with an album, reduced to the first album of its page.

    Columns: poll_id, feed, polled_at, landed_at, album_id, album_uri, album_name,
    album_type, release_date, and artist_names if asked for. Copies of a poll are still present.
    """
    first = F.get(_items(), 0)
    return polls.where(has_album(polls)).select(
        "poll_id", "feed", "polled_at", "landed_at",
        first["id"].alias("album_id"), first["uri"].alias("album_uri"),
        first["name"].alias("album_name"), first["album_type"].alias("album_type"),
        first["release_date"].alias("release_date"),
        *([F.transform(first["artists"], lambda x: x["name"]).alias("artist_names")] if artists else []),
    )


def _piece_edges(albums: DataFrame, order_time: str, piece_rows: int) -> DataFrame:
    """Per market the times at which its polls are cut into pieces of about ``piece_rows`` rows.

    The times are quantiles from a mergeable sketch, so a market is cut evenly however its
    polls are spread over time.
    """
    shares = ", ".join(f"{k / MOST_PIECES}D" for k in range(1, MOST_PIECES))
    counted = albums.groupBy("feed").agg(
        F.expr(f"ceil({piece_rows}D * {MOST_PIECES} / count(*))").alias("every"),
        F.expr(f"percentile_approx({order_time}, array({shares}))").alias("times"))
    return counted.select("feed", F.expr("array_distinct(filter(times, (t, k) -> (k + 1) % every = 0))").alias("_edges"))


def detect_new_releases(albums: DataFrame, order_time: str = "polled_at", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """'new' and 'waiting' events over each market's polls ordered by (order_time, poll_id).

    ``albums`` is the output of :func:`poll_albums`. A verdict needs only the two albums
    before a poll, so instead of one window per market (a hot market would land in one task)
    each market's sequence is cut into pieces of similar size:

    1. one shuffle by piece puts copies of a poll side by side, where they are dropped, and
       gives every poll the two albums before it in its piece;
    2. polls without an event that do not stand at an edge of their piece are done; the few
       others are written to a table under the shared folder;
    3. the last two albums of each piece are handed on to the first two polls of the next.

    Returns the input columns plus ``event``, only for rows that emit one.
    """
    in_piece = Window.partitionBy("feed", "_piece").orderBy(order_time, "poll_id")
    # One row per market.
    edges = F.broadcast(_piece_edges(albums, order_time, piece_rows))
    pieces = albums.join(edges, "feed", "left").withColumn(
        "_piece", F.expr(f"coalesce(size(filter(_edges, t -> t < {order_time})), 0)")).drop("_edges")
    album = F.struct(F.col("album_id").alias("id"))
    unique = pieces.withColumn("_copy_of", F.lag("poll_id").over(in_piece)).where(
        "_copy_of IS NULL OR _copy_of <> poll_id").drop("_copy_of")
    seen = unique.select(
        "*", F.lag(album, 1).over(in_piece).alias("_before1"), F.lag(album, 2).over(in_piece).alias("_before2"),
        F.lead("poll_id", 1).over(in_piece).isNull().alias("_last"), F.lead("poll_id", 2).over(in_piece).isNull().alias("_late"))
    # The poll before was new itself if its album differs from the one before it.
    event = F.expr("""CASE WHEN _before1 IS NULL OR NOT album_id <=> _before1.id THEN 'new'
                           WHEN _before2 IS NULL OR NOT _before1.id <=> _before2.id THEN 'waiting' END""")
    seen = written_once(seen.where(event.isNotNull() | F.col("_late")), "judged_polls")

    ends = seen.where("_late").groupBy("feed", "_piece").agg(
        F.max(F.when(F.col("_last"), album)).alias("_end1"), F.max(F.when(~F.col("_last"), album)).alias("_end2"))
    across = Window.partitionBy("feed").orderBy("_piece")
    handed = ends.select(
        "feed", "_piece", F.lag("_end1", 1).over(across).alias("_handed1"),
        F.coalesce(F.lag("_end2", 1).over(across), F.lag("_end1", 2).over(across)).alias("_handed2"))
    # One row per piece, so the polls stay where they are.
    joined = seen.join(F.broadcast(handed), ["feed", "_piece"], "left").withColumns({
        "_before1": F.coalesce("_before1", "_handed1"),
        "_before2": F.when(F.col("_before1").isNull(), F.col("_handed2")).otherwise(F.coalesce("_before2", "_handed1"))})
    return joined.select(*albums.columns, event.alias("event")).where("event IS NOT NULL")


def first_announcements(events: DataFrame) -> DataFrame:
    """Of the 'new' events of a market that agree in album and release date, the one with the lowest poll_id."""
    return events.where("event = 'new'").groupBy("feed", "album_id", "album_uri", "release_date", "event").agg(
        F.min("poll_id").alias("poll_id"))


def release_fetch_latency(events: DataFrame, tracklists: DataFrame) -> DataFrame:
    """Per market: how long after an album is first announced its track list is fetched.

    One row per feed with a 'new' event: albums (distinct albums announced),
    fetched (those with any track-list fetch), and the mean and largest delay in
    seconds from the first announcement in that market to the album's first fetch
    (negative when the list was fetched before the market announced it).
    """
    announced = events.where(F.col("event") == "new").groupBy("feed", "album_id", "album_uri").agg(
        F.min("polled_at").alias("first_new_at"))
    first_fetch = tracklists.groupBy("album_uri").agg(F.min("fetched_at").alias("first_fetch_at"))
    delay = (F.unix_micros("first_fetch_at") - F.unix_micros("first_new_at")) / F.lit(1e6)
    joined = announced.join(first_fetch, "album_uri", "left").withColumn("_delay", delay)
    return joined.groupBy("feed").agg(
        F.count(F.lit(1)).alias("albums"),
        F.count("first_fetch_at").alias("fetched"),
        F.avg("_delay").alias("avg_fetch_delay_s"),
        F.max("_delay").alias("max_fetch_delay_s"),
    )


def release_analysis_latency(events: DataFrame, completion: DataFrame) -> DataFrame:
    """Per market: how long after an album is first announced all its tracks are scorable.

    ``completion`` has album_uri and complete_at (the analysis time of the last track
    of the album's current list, null while any track lacks one or when there is no
    list). One row per feed with a 'new' event: albums announced, complete ones, and
    the mean and largest delay in seconds from the first announcement to complete_at.
    """
    announced = events.where(F.col("event") == "new").groupBy("feed", "album_id", "album_uri").agg(
        F.min("polled_at").alias("first_new_at"))
    delay = (F.unix_micros("complete_at") - F.unix_micros("first_new_at")) / F.lit(1e6)
    joined = announced.join(completion.select("album_uri", "complete_at"), "album_uri", "left")
    return joined.withColumn("_delay", delay).groupBy("feed").agg(
        F.count(F.lit(1)).alias("albums"),
        F.count("complete_at").alias("complete"),
        F.avg("_delay").alias("avg_analysis_delay_s"),
        F.max("_delay").alias("max_analysis_delay_s"),
    )


def validate_poll_log(polls: DataFrame) -> DataFrame:
    """Per market: landings, distinct polls, repeats, failed, empty and late polls.

    Aggregates first per (feed, poll_id), a high-cardinality key, then per feed, so a
    hot market is reduced by partial aggregation before anything is shuffled by feed.
    """
    failed = (F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("albums").isNull()
    empty = ~failed & F.coalesce(F.size(_items()) <= 0, F.lit(True))
    late = (F.unix_micros("landed_at") - F.unix_micros("polled_at")) > LATE_AFTER_SECONDS * 1_000_000
    per_poll = polls.groupBy("feed", "poll_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max(failed.cast("int")).alias("failed"),
        F.max(empty.cast("int")).alias("empty"),
        F.max(late.cast("int")).alias("late"),
    )
    return per_poll.groupBy("feed").agg(
        F.sum("landings").alias("landings"),
        F.count(F.lit(1)).alias("polls"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("empty").cast("bigint").alias("empty"),
        F.sum("late").cast("bigint").alias("late"),
    ).select("feed", "landings", "polls", (F.col("landings") - F.col("polls")).alias("repeated_landings"),
             "failed", "empty", "late")


def feed_change_counts(polls: DataFrame, events: DataFrame) -> DataFrame:
    """Per market: polls with an album, new and waiting events, distinct new albums."""
    per_feed_polls = (
        polls.select("feed", "poll_id", has_album(polls).alias("_has"))
        .groupBy("feed", "poll_id").agg(F.max(F.coalesce(F.col("_has"), F.lit(False)).cast("int")).alias("_has"))
        .groupBy("feed").agg(F.sum("_has").cast("bigint").alias("polls_with_album"))
    )
    is_new = F.col("event") == "new"
    per_feed_events = events.groupBy("feed").agg(
        F.count_if(is_new).alias("new_events"),
        F.count_if(F.col("event") == "waiting").alias("waiting_events"),
        F.count_distinct(F.when(is_new, F.col("album_id"))).alias("distinct_albums"),
    )
    return per_feed_polls.join(per_feed_events, "feed", "left").select(
        "feed", "polls_with_album",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_events", "waiting_events", "distinct_albums")],
    )


def album_returns(events: DataFrame) -> DataFrame:
    """(feed, album) pairs announced as new two or more times."""
    return (
        events.where(F.col("event") == "new")
        .groupBy("feed", "album_id")
        .agg(F.count(F.lit(1)).alias("new_events"), F.min("polled_at").alias("first_new_at"),
             F.max("polled_at").alias("last_new_at"))
        .where(F.col("new_events") >= 2)
    )


def market_overlap(polls: DataFrame, events: DataFrame) -> DataFrame:
    """Per pair of markets, the number of albums that both announced as new.

    Albums announced by the same set of markets are counted before the set is taken apart, so
    pairs are formed per distinct set and not per album. Albums without an id are not shared.
    """
    announced = events.where("event = 'new' AND album_id IS NOT NULL").select("album_id", "feed").distinct()
    sets = announced.groupBy("album_id").agg(F.array_sort(F.collect_set("feed")).alias("feeds")).groupBy("feeds").agg(
        F.count("*").alias("albums"))

    def pairs(df: DataFrame, *keep: str) -> DataFrame:
        first = df.select("feeds", *keep, F.posexplode("feeds").alias("at", "feed_a"))
        return first.select(*keep, "feed_a", F.explode(F.expr("slice(feeds, at + 2, size(feeds))")).alias("feed_b"))

    shared = pairs(sets, "albums").groupBy("feed_a", "feed_b").agg(F.sum("albums").alias("shared"))
    every = pairs(polls.select("feed").distinct().agg(F.array_sort(F.collect_set("feed")).alias("feeds")))
    return every.join(shared, ["feed_a", "feed_b"], "left").select(
        "feed_a", "feed_b", F.coalesce("shared", F.lit(0)).cast("long").alias("shared_albums"))


def event_corrections(streamed: DataFrame, correct: DataFrame) -> DataFrame:
    """Polls whose event differs between two event logs, one row each.

    Has the columns of the logs with ``streamed_event`` and ``correct_event`` in place of
    ``event``; null where that log has no event.
    """
    details = [c for c in correct.columns if c not in ("poll_id", "event")]
    side = lambda log, name: log.select("poll_id", F.struct(*details).alias(name), F.col("event").alias(f"{name}_event"))
    both = side(streamed, "streamed").join(side(correct, "correct"), "poll_id", "full")
    return both.where("NOT streamed_event <=> correct_event").select(
        "poll_id", F.coalesce("correct", "streamed").alias("_d"), "streamed_event", "correct_event").select(
        "poll_id", *[F.col(f"_d.{c}").alias(c) for c in details], "streamed_event", "correct_event")


def corrected_events(streamed: DataFrame, corrections: DataFrame) -> DataFrame:
    """The event log with the corrections applied: events replaced, removed or added."""
    new = corrections.where("correct_event IS NOT NULL").withColumnRenamed("correct_event", "event")
    return streamed.join(corrections, "poll_id", "left_anti").unionByName(new.select(*streamed.columns))


def release_backlog(polls: DataFrame, market: str = "ES", n: int = 100) -> DataFrame:
    """A market's listing positions n-1 down to 0, each with its earliest polled album."""
    in_range = (F.col("feed") == market) & (F.col("list_offset") >= 0) & (F.col("list_offset") < n)
    first = F.get(_items(), 0)
    candidates = polls.where(in_range & has_album(polls)).select(
        "list_offset", "polled_at", "poll_id", first["id"].alias("album_id"), first["name"].alias("album_name"))
    earliest = candidates.groupBy("list_offset").agg(
        F.min_by(F.struct("poll_id", "album_id", "album_name"), F.struct("polled_at", "poll_id")).alias("e")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("list_offset")))
    return earliest.select(rank.cast("int").alias("backlog_rank"), "list_offset", "e.poll_id", "e.album_id", "e.album_name")
