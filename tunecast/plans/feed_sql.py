"""Reference SQL (DuckDB dialect) stating what the release-feed jobs return.

Detection here is the direct formulation: one window per market over its whole
poll sequence, with lag 1 and lag 2. The jobs compute the same events with
windows over pieces of a market, and streams judge the touched part of a log.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _detect(order_time: str) -> str:
    return (
        "SELECT poll_id, feed, polled_at, album_id, album_uri, album_name, event, album_type, release_date FROM ("
        "SELECT *, CASE WHEN rn = 1 OR album_id IS DISTINCT FROM p1 THEN 'new' "
        "WHEN rn = 2 OR p1 IS DISTINCT FROM p2 THEN 'waiting' END AS event FROM ("
        "SELECT poll_id, feed, polled_at, al.id AS album_id, al.uri AS album_uri, al.name AS album_name, "
        "al.album_type AS album_type, al.release_date AS release_date, "
        f"lag(al.id, 1) OVER w AS p1, lag(al.id, 2) OVER w AS p2, row_number() OVER w AS rn FROM ("
        f"SELECT DISTINCT ON (poll_id) poll_id, feed, polled_at, landed_at, albums.items[1] AS al "
        f"FROM release_polls WHERE len(albums.items) > 0) "
        f"WINDOW w AS (PARTITION BY feed ORDER BY {order_time}, poll_id))) WHERE event IS NOT NULL"
    )


_EVENTS = _detect("polled_at")
_ARRIVAL_EVENTS = _detect("landed_at")
_EVENT_COLUMNS = "poll_id, feed, polled_at, album_id, album_uri, album_name, event"

DETECT_NEW_RELEASES = f"SELECT {_EVENT_COLUMNS} FROM ({_EVENTS})"
DETECT_NEW_RELEASES_STREAM = f"SELECT {_EVENT_COLUMNS} FROM ({_ARRIVAL_EVENTS})"

VALIDATE_POLL_LOG = (
    "SELECT feed, sum(landings) AS landings, count(*) AS polls, sum(landings) - count(*) AS repeated_landings, "
    "count(*) FILTER (WHERE failed) AS failed, count(*) FILTER (WHERE NOT failed AND empty) AS empty, "
    "count(*) FILTER (WHERE late) AS late FROM ("
    "SELECT feed, poll_id, count(*) AS landings, "
    "bool_or(http_status IS DISTINCT FROM 200 OR albums IS NULL) AS failed, "
    "bool_or(coalesce(len(albums.items), 0) = 0) AS empty, "
    "bool_or(epoch_us(landed_at) - epoch_us(polled_at) > 300000000) AS late "
    "FROM release_polls GROUP BY feed, poll_id) GROUP BY feed"
)

UNWRAP_LISTING_ALBUMS = (
    "SELECT poll_id, feed, polled_at, CAST(i - 1 AS INTEGER) AS item_pos, a.id AS album_id, a.uri AS album_uri, "
    "a.name AS album_name, a.album_type, a.release_date, a.release_date_precision, a.total_tracks, "
    "CASE WHEN a.artists IS NULL THEN NULL ELSE [x.name FOR x IN a.artists] END AS artist_names FROM ("
    "SELECT poll_id, feed, polled_at, albums.items[i] AS a, i FROM ("
    "SELECT DISTINCT ON (poll_id) * FROM release_polls WHERE len(albums.items) > 0) p, "
    "range(1, len(p.albums.items) + 1) r(i))"
)

FEED_CHANGE_COUNTS = (
    "SELECT p.feed, p.polls_with_album, coalesce(e.new_events, 0) AS new_events, "
    "coalesce(e.waiting_events, 0) AS waiting_events, coalesce(e.distinct_albums, 0) AS distinct_albums FROM ("
    "SELECT feed, count(DISTINCT poll_id) FILTER (WHERE len(albums.items) > 0) AS polls_with_album "
    "FROM release_polls GROUP BY feed) p LEFT JOIN ("
    "SELECT feed, count(*) FILTER (WHERE event = 'new') AS new_events, "
    "count(*) FILTER (WHERE event = 'waiting') AS waiting_events, "
    f"count(DISTINCT album_id) FILTER (WHERE event = 'new') AS distinct_albums FROM ({_EVENTS}) GROUP BY feed) e "
    "ON p.feed = e.feed"
)

FEED_CHANGE_COUNTS_STREAM = (
    "SELECT feed, count(*) FILTER (WHERE event = 'new') AS new_events, "
    "count(*) FILTER (WHERE event = 'waiting') AS waiting_events, "
    f"count(DISTINCT album_id) FILTER (WHERE event = 'new') AS distinct_albums FROM ({_ARRIVAL_EVENTS}) GROUP BY feed"
)

ALBUM_RETURNS = (
    "SELECT feed, album_id, count(*) AS new_events, min(polled_at) AS first_new_at, max(polled_at) AS last_new_at "
    f"FROM ({_EVENTS}) WHERE event = 'new' GROUP BY feed, album_id HAVING count(*) >= 2"
)

RELEASE_BACKLOG = (
    "SELECT CAST(row_number() OVER (ORDER BY list_offset DESC) AS INTEGER) AS backlog_rank, list_offset, poll_id, "
    "album_id, album_name FROM (SELECT list_offset, arg_min(poll_id, (polled_at, poll_id)) AS poll_id, "
    "arg_min(albums.items[1].id, (polled_at, poll_id)) AS album_id, "
    "arg_min(albums.items[1].name, (polled_at, poll_id)) AS album_name FROM release_polls "
    "WHERE feed = 'ES' AND list_offset >= 0 AND list_offset < 100 AND len(albums.items) > 0 GROUP BY list_offset)"
)

_YEAR_TEXT = "split_part(release_date, '-', 1)"
_YEAR = f"CASE WHEN regexp_full_match({_YEAR_TEXT}, '[0-9]{{1,9}}') THEN CAST({_YEAR_TEXT} AS INTEGER) END"

RELEASE_YEAR = (f"SELECT album_id, release_date, {_YEAR} AS release_year FROM ("
                f"SELECT DISTINCT album_id, release_date FROM ({UNWRAP_LISTING_ALBUMS}))")

_CURRENT = ("SELECT DISTINCT ON (album_uri) album_uri, fetched_at, items FROM album_tracklists "
            "ORDER BY album_uri, fetched_at DESC")

EXPAND_ALBUM_TRACKS = (
    "SELECT album_uri, fetched_at, CAST(i - 1 AS INTEGER) AS track_pos, items[i].uri AS track_uri, "
    f"items[i].name AS name, items[i].track_number AS track_number FROM ({_CURRENT}) c, "
    "range(1, len(c.items) + 1) r(i)"
)

_AUDIO = ("SELECT DISTINCT ON (track_uri) track_uri, acousticness, energy, loudness, true AS matched "
          "FROM track_audio")

_ATTACHED = (
    "SELECT t.album_uri, t.track_pos, t.track_uri, t.name, a.acousticness, a.energy, a.loudness, "
    "CASE WHEN a.matched IS NULL THEN 'no_features' "
    "WHEN a.acousticness IS NULL OR a.energy IS NULL OR a.loudness IS NULL THEN 'null_feature' END AS error "
    f"FROM ({EXPAND_ALBUM_TRACKS}) t LEFT JOIN ({_AUDIO}) a ON t.track_uri = a.track_uri"
)

ATTACH_AUDIO_FEATURES = ("SELECT album_uri, track_pos, track_uri, acousticness, energy, loudness, error "
                         f"FROM ({_ATTACHED})")

_NAMES = "SELECT unnest(items, recursive := true) FROM album_tracklists"

REPLACE_DELIMITER = (f"SELECT DISTINCT uri AS track_uri, name, replace(name, ',', ' ') AS clean_name "
                     f"FROM ({_NAMES}) WHERE name IS NOT NULL")

STRIP_NON_ASCII = (r"SELECT DISTINCT name, regexp_replace(name, '[^\x00-\x7F]', '', 'g') AS ascii_name "
                   f"FROM ({_NAMES}) WHERE name IS NOT NULL")

FEATURE_GAPS = ("SELECT track_uri, min(error) AS reason, count(DISTINCT album_uri) AS albums "
                f"FROM ({_ATTACHED}) WHERE error IS NOT NULL GROUP BY track_uri")

RELEASE_FEED_TRACKS = (
    "SELECT e.poll_id, e.feed, e.album_id, t.track_pos, t.track_uri, replace(t.name, ',', ' ') AS name, "
    f"{_YEAR.replace('release_date', 'e.release_date')} AS year, t.acousticness, t.energy, t.loudness, t.error "
    f"FROM ({_EVENTS}) e JOIN ({_ATTACHED}) t ON e.album_uri = t.album_uri WHERE e.event = 'new'"
)

RELEASE_DIGEST = (
    "SELECT e.poll_id, upper(e.album_type) AS album_type, e.album_name, "
    "split_part(e.release_date, '-', 1) AS year, "
    "coalesce([x.name FOR x IN c.items], CAST([] AS VARCHAR[])) AS track_names "
    f"FROM ({_EVENTS}) e LEFT JOIN ({_CURRENT}) c ON e.album_uri = c.album_uri WHERE e.event = 'new'"
)


def _field(i: int) -> str:
    return f"trim(string_split(value, ',')[{i}], {_WS})"


_PARSED = (
    "SELECT line_offset, value, CASE WHEN len(string_split(value, ',')) <> 5 THEN 'field_count' "
    "WHEN NOT (" + " AND ".join(f"regexp_full_match({_field(i)}, {_DEC})" for i in range(2, 6))
    + ") THEN 'bad_number' END AS error, string_split(value, ',') AS parts FROM track_lines"
)

PARSE_TRACK_LINES = (
    "SELECT line_offset, CASE WHEN error IS DISTINCT FROM 'field_count' THEN parts[1] END AS name, "
    + ", ".join(f"CASE WHEN error IS NULL THEN CAST({_field(i)} AS DOUBLE) END AS {c}"
                for i, c in zip(range(2, 6), ("year", "acousticness", "energy", "loudness")))
    + f", error FROM ({_PARSED})"
)

LINE_STREAM_ERROR_COUNTS = (f"SELECT coalesce(error, 'valid') AS status, count(*) AS lines FROM ({_PARSED}) "
                            "GROUP BY coalesce(error, 'valid')")

RELEASE_FETCH_LATENCY = (
    "SELECT feed, count(*) AS albums, count(first_fetch_at) AS fetched, "
    "avg((epoch_us(first_fetch_at) - epoch_us(first_new_at)) / 1e6) AS avg_fetch_delay_s, "
    "max((epoch_us(first_fetch_at) - epoch_us(first_new_at)) / 1e6) AS max_fetch_delay_s FROM ("
    f"SELECT a.feed, a.first_new_at, f.first_fetch_at FROM (SELECT feed, album_id, album_uri, "
    f"min(polled_at) AS first_new_at FROM ({_EVENTS}) WHERE event = 'new' GROUP BY feed, album_id, album_uri) a "
    "LEFT JOIN (SELECT album_uri, min(fetched_at) AS first_fetch_at FROM album_tracklists GROUP BY album_uri) f "
    "ON a.album_uri = f.album_uri) GROUP BY feed"
)

RELEASE_ANALYSIS_LATENCY = (
    "SELECT feed, count(*) AS albums, count(complete_at) AS complete, "
    "avg((epoch_us(complete_at) - epoch_us(first_new_at)) / 1e6) AS avg_analysis_delay_s, "
    "max((epoch_us(complete_at) - epoch_us(first_new_at)) / 1e6) AS max_analysis_delay_s FROM ("
    "SELECT a.feed, a.first_new_at, c.complete_at FROM (SELECT feed, album_id, album_uri, "
    f"min(polled_at) AS first_new_at FROM ({_EVENTS}) WHERE event = 'new' GROUP BY feed, album_id, album_uri) a "
    "LEFT JOIN (SELECT t.album_uri, CASE WHEN count(x.analyzed_at) = count(*) THEN max(x.analyzed_at) END "
    f"AS complete_at FROM ({EXPAND_ALBUM_TRACKS}) t LEFT JOIN (SELECT DISTINCT ON (track_uri) track_uri, analyzed_at "
    "FROM track_audio) x ON t.track_uri = x.track_uri GROUP BY t.album_uri) c ON a.album_uri = c.album_uri) "
    "GROUP BY feed"
)

MARKET_OVERLAP = (
    f"WITH n AS (SELECT DISTINCT feed, album_id FROM ({_EVENTS}) WHERE event = 'new' AND album_id IS NOT NULL), "
    "f AS (SELECT DISTINCT feed FROM release_polls) "
    "SELECT a.feed AS feed_a, b.feed AS feed_b, coalesce(s.albums, 0) AS shared_albums FROM f a JOIN f b ON a.feed < b.feed "
    "LEFT JOIN (SELECT x.feed AS fa, y.feed AS fb, count(*) AS albums FROM n x JOIN n y ON x.album_id = y.album_id "
    "AND x.feed < y.feed GROUP BY x.feed, y.feed) s ON s.fa = a.feed AND s.fb = b.feed"
)

RELEASE_EVENT_CORRECTIONS = (
    "SELECT poll_id, coalesce(c.feed, s.feed) AS feed, coalesce(c.polled_at, s.polled_at) AS polled_at, "
    "coalesce(c.album_id, s.album_id) AS album_id, s.event AS streamed_event, c.event AS correct_event "
    f"FROM ({_ARRIVAL_EVENTS}) s FULL JOIN ({_EVENTS}) c USING (poll_id) WHERE s.event IS DISTINCT FROM c.event"
)
