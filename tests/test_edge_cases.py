"""Edge cases on small hand-built rows, including odd ones."""

import pathlib
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunecast.functions import numbers, text
from tunecast.operators import cleaning, feed, lines, ordering, stats, tracks
from tunecast.sources import files, schemas
from tunecast.sources import sinks as outcome_sinks


def test_blank_to_null_keeps_other_text(spark):
    df = spark.createDataFrame(
        [(None,), ("",), ("  ",), ("\t",), ("\r\n",), (" a ",), ("NaN",)], "s string")
    got = [r[0] for r in df.select(text.blank_to_null("s")).collect()]
    assert got == [None, None, None, None, None, " a ", "NaN"]
    nan_words = [r[0] for r in df.select(text.blank_to_null("s", nan_words=True)).collect()]
    assert nan_words[-1] is None


def test_number_parsing(spark):
    values = ["1", "1.0", "x", " 215000.0 ", "-0.5", ".5", "1e3", "1.5E-2", "NaN", "inf", "", "+7",
              "2147483648", "2147483647.9", "1d", "--1"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(numbers.parse_int_truncated("s").alias("i"), numbers.parse_double("s").alias("d")).collect()
    ints = [r["i"] for r in got]
    doubles = [r["d"] for r in got]
    assert ints == [1, 1, None, 215000, 0, 0, 1000, 0, None, None, None, 7, None, 2147483647, None, None]
    assert doubles[:8] == [1.0, 1.0, None, 215000.0, -0.5, 0.5, 1000.0, 0.015]
    assert doubles[8:] == [None, None, None, 7.0, 2147483648.0, 2147483647.9, None, None]


def test_cast_then_drop_removes_rows_with_missing_name(spark):
    raw = spark.createDataFrame([
        ("a", None, "['x']", "2001", 2001, 50, "0", "1000", "0.5", "0.5", 0.1, -5.0, 0.2, 0.0, 0.1, 0.1, 120.0, 1, 1),
        ("b", "B", "['x']", "2001", 2001, 50, "1.0", "1000", "0.5", " 0.5 ", 0.1, -5.0, 0.2, 0.0, 0.1, 0.1, 120.0, 1, 1),
        ("c", "C", "['x']", "2001", 2001, 50, "n/a", "1000", "0.5", "0.5", 0.1, -5.0, 0.2, 0.0, 0.1, 0.1, 120.0, 1, 1),
        ("d", "D", "['x']", "2001", 2001, 50, "0", "1000", "0.5", "0.5", float("nan"), -5.0, 0.2, 0.0, 0.1, 0.1, 120.0, 1, 1),
    ], schemas.TRACK_CATALOGUE)
    clean = cleaning.clean_catalogue(raw)
    assert [r["id"] for r in clean.collect()] == ["b"]
    assert clean.schema == schemas.CLEAN_CATALOGUE
    audit = cleaning.cleaning_audit(raw).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_dropped) == (4, 1, 3)


def test_text_helpers(spark):
    df = spark.createDataFrame([("Los Últimos",), ("Años Luz",), ("One, Two",), ("x😀y",)], "s string")
    got = df.select(text.strip_non_ascii("s"), text.replace_delimiter("s")).collect()
    assert [r[0] for r in got] == ["Los ltimos", "Aos Luz", "One, Two", "xy"]
    assert got[2][1] == "One  Two"
    years = spark.createDataFrame([("2019",), ("2019-04",), ("2019-04-05",), ("x-1",), (None,), ("2019\n",)], "d string")
    assert [r[0] for r in years.select(text.release_year("d")).collect()] == [2019, 2019, 2019, None, None, None]


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows with quotes, commas, line breaks, padding and empty text.
    rows = [("a", 'x "q", y', 1.5), ("b", "", float("nan")), ("c", None, None), ("d", "  ", float("inf")),
            ("e", "line\nbreak", 5.8e-05), ("f", '"', -0.0)]
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.StringType()),
                           T.StructField("d", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    files.write_csv(df, f"{scratch}/csv")
    back = sorted(files.read_csv(spark, f"{scratch}/csv", schema).collect())
    assert [tuple(r)[:2] for r in back] == [tuple(r)[:2] for r in sorted(rows, key=lambda r: r[0])]
    assert str(back[1]["d"]) == "nan" and back[2]["d"] is None and back[3]["d"] == float("inf")


def _polls(spark, albums, start=datetime(2026, 3, 2), step=timedelta(minutes=20)):
    rows = []
    for i, a in enumerate(albums):
        at = start + i * step
        items = [] if a == "" else [(a, f"album:{a}", f"name {a}", "album", "2026-02-27", "day", 3, [])]
        page = None if a is None else (1, 0, 1, items)
        rows.append((i, "ES", 0, at, at, 200 if a is not None else 503, page))
    return spark.createDataFrame(rows, schemas.RELEASE_POLLS)


@pytest.mark.parametrize("piece_rows", [1, 2, 3, 5, 10 ** 9])
def test_detection_sequence_across_pieces(spark, piece_rows):
    polls = _polls(spark, ["A", "A", "A", "B", "B", "A", None, "", "A", "A", "C"])
    events = feed.detect_new_releases(feed.poll_albums(polls), piece_rows=piece_rows)
    got = [(r.poll_id, r.event) for r in events.orderBy("poll_id").collect()]
    assert got == [(0, "new"), (1, "waiting"), (3, "new"), (4, "waiting"), (5, "new"), (8, "waiting"), (10, "new")]


def test_detection_ignores_copies_of_a_poll(spark):
    polls = _polls(spark, ["A", "A", "B"])
    copies = polls.unionByName(polls.where("poll_id = 0"))
    events = feed.detect_new_releases(feed.poll_albums(copies), piece_rows=1)
    assert [(r.poll_id, r.event) for r in events.orderBy("poll_id").collect()] == [
        (0, "new"), (1, "waiting"), (2, "new")]


def test_judged_polls_are_not_shuffled_again(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = feed.detect_new_releases(feed.poll_albums(_polls(spark, ["A", "A", "B"])), piece_rows=1)
        plan = events._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert [r.event for r in events.orderBy("poll_id").collect()] == ["new", "waiting", "new"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_busy_market_is_cut_evenly_however_its_polls_are_spread(spark):
    polls = spark.range(20_000).selectExpr(
        "IF(id % 10 = 0, concat('M', id % 7), 'ES') AS feed", "id AS poll_id",
        "timestamp_micros(1772409600000000 + cast(pow(id / 20000D, 8) * 1e12 AS bigint)) AS polled_at")
    edges = {r.feed: r[1] for r in feed._piece_edges(polls, "polled_at", 1000).collect()}
    assert all(edges[f] == [] for f in edges if f != "ES")
    times = [r.polled_at for r in polls.where("feed = 'ES'").collect()]
    sizes = [sum(a < t <= b for t in times) for a, b in zip([datetime.min, *edges["ES"]], [*edges["ES"], datetime.max])]
    assert len(sizes) >= 15 and max(sizes) < 1500


def test_current_list_and_features(spark):
    t0 = datetime(2026, 3, 3)

    def item(uri, name):
        return (uri, name, 1, 1, 1000, False)

    lists = spark.createDataFrame([
        ("album:A", t0, [item("track:1", "one")]),
        ("album:A", t0 + timedelta(days=2), [item("track:1", "one"), item("track:2", "two, too")]),
        ("album:B", t0, []),
    ], schemas.ALBUM_TRACKLISTS)
    audio = spark.createDataFrame([
        ("track:1", 0.1, 0.2, -5.0, 0.5, 0.5, 120.0, t0),
        ("track:1", 0.1, 0.2, -5.0, 0.5, 0.5, 120.0, t0),
    ], schemas.TRACK_AUDIO)
    expanded = tracks.expand_tracks(tracks.current_tracklists(lists))
    assert [(r.album_uri, r.track_pos, r.track_uri) for r in expanded.orderBy("track_pos").collect()] == [
        ("album:A", 0, "track:1"), ("album:A", 1, "track:2")]
    attached = tracks.attach_audio_features(expanded, audio).orderBy("track_pos").collect()
    assert [r.error for r in attached] == [None, "no_features"]


def test_parse_track_lines(spark):
    values = ["a,2019,0.1,0.5,-5.0", "a, 2019 ,1e-05,0.5,-5", ",2019,0.1,0.5,-5.0", "a,b,2019,0.1,0.5,-5.0",
              "a,2019", "", "a,2019,,0.5,-5.0", "a,2019,x,0.5,-5.0", "a,2019,NaN,0.5,-5.0", "a,2019,0.1,0.5,-5.0\r",
              '"q ""x""",2019,0.1,0.5,-5']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_offset long, value string")
    got = {r.line_offset: r for r in lines.parse_track_lines(df).collect()}
    assert [got[i].error for i in range(len(values))] == [
        None, None, None, "field_count", "field_count", "field_count", "bad_number", "bad_number", "bad_number",
        None, None]
    assert got[1].acousticness == 1e-05 and got[1].year == 2019.0
    assert got[2].name == "" and got[3].name is None and got[6].name == "a" and got[6].year is None
    assert got[10].name == '"q ""x"""'


def test_encode_name_quotes_only_when_needed(spark):
    df = spark.createDataFrame([("Años, Luz",), ('say "hi"',), ("plain",)], "name string").withColumns(
        {"year": F.lit(2019), "a": F.lit(1e-05), "e": F.lit(0.5), "l": F.lit(-5.0)})
    got = [r[0] for r in df.select(lines.encode_track_line("name", "year", ["a", "e", "l"])).collect()]
    assert got == ["Aos, Luz,2019,1.0E-5,0.5,-5.0", '"say ""hi""",2019,1.0E-5,0.5,-5.0', "plain,2019,1.0E-5,0.5,-5.0"]


def test_constant_column_has_null_correlation_and_ranks_last(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "popularity double, a double, c double")
    corr = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["popularity", "a", "c"]).collect()}
    assert corr[("c", "c")] is None and corr[("a", "c")] is None and corr[("a", "a")] == 1.0
    assert corr[("a", "popularity")] == corr[("popularity", "a")]
    ranked = [(r.column_name, r.rank) for r in stats.rank_features(df, "popularity", ["popularity", "a", "c"]).collect()]
    assert ranked == [("popularity", 1), ("a", 2), ("c", 3)]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_are_dense_and_ordered(spark, partitions):
    # Many repeated keys, one of them holding a third of the rows.
    data = [(k % 7 if k % 3 else 0, k) for k in range(300)]
    df = spark.createDataFrame(data, "key int, v int").repartition(partitions)
    numbered = ordering.with_positions(df, ["key", "v"]).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(300))
    assert [(r.key, r.v) for r in numbered] == sorted(data)


def test_position_split_runs_past_the_end(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k int")
    split = ordering.position_split(df, ["k"]).orderBy("position").collect()
    assert [r.split for r in split] == ["train"] * 6 + ["test"] * 4


def test_hash_split_is_reproducible_and_keyed(spark):
    df = spark.createDataFrame([(f"id{i % 50}",) for i in range(200)], "id string")
    a = {(r.id, r.split) for r in ordering.hash_split(df.repartition(7)).collect()}
    b = {(r.id, r.split) for r in ordering.hash_split(df.coalesce(1)).collect()}
    assert a == b and len({i for i, _ in a}) == len(a)


def test_listing_json_parses_into_pages(spark):
    # Made-up listing responses: one album, an empty page and malformed text.
    docs = [
        (1, '{"limit": 1, "offset": 0, "total": 9, "items": [{"id": "A", "uri": "album:A", "name": "x", '
            '"album_type": "single", "release_date": "2026-02", "release_date_precision": "month", '
            '"total_tracks": 2, "artists": [{"id": "r", "name": "R"}]}]}'),
        (2, '{"limit": 1, "offset": 0, "total": 9, "items": []}'),
        (3, "{not json"),
    ]
    pages = feed.parse_listing_json(spark.createDataFrame(docs, "poll_id long, json string"))
    got = {r.poll_id: r.albums for r in pages.collect()}
    assert got[1]["items"][0]["artists"][0]["name"] == "R" and got[2]["items"] == []
    assert got[3] is None or got[3]["items"] is None


def test_csv_missing_tokens_are_opt_in(spark, scratch):
    df = spark.createDataFrame([("a", "NA"), ("b", "null"), ("c", "x")], "k string, t string")
    files.write_csv(df, f"{scratch}/csv")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.StringType())])
    plain = sorted(tuple(r) for r in files.read_csv(spark, f"{scratch}/csv", schema).collect())
    assert plain == [("a", "NA"), ("b", "null"), ("c", "x")]
    listed = files.read_csv(spark, f"{scratch}/csv", schema, missing_tokens=["NA", "null"])
    assert sorted(tuple(r) for r in listed.collect()) == [("a", None), ("b", None), ("c", "x")]


def test_release_backlog_takes_the_earliest_poll_per_offset(spark):
    t0 = datetime(2026, 3, 2)

    def poll(pid, market, offset, minutes, album):
        items = [] if album is None else [(album, f"album:{album}", f"name {album}", "album", "2026", "year", 1, [])]
        return (pid, market, offset, t0 + timedelta(minutes=minutes), t0 + timedelta(minutes=minutes), 200,
                (1, offset, 100, items))

    rows = [poll(1, "ES", 99, 5, "late"), poll(2, "ES", 99, 1, "early"), poll(3, "ES", 0, 3, "zero"),
            poll(4, "ES", 100, 0, "outside"), poll(5, "FR", 50, 0, "other"), poll(6, "ES", 50, 0, None),
            poll(7, "ES", 50, 9, "fifty")]
    got = [tuple(r) for r in feed.release_backlog(spark.createDataFrame(rows, schemas.RELEASE_POLLS)).orderBy(
        "backlog_rank").collect()]
    assert got == [(1, 99, 2, "early", "name early"), (2, 50, 7, "fifty", "name fifty"), (3, 0, 3, "zero", "name zero")]


def test_poll_log_validation_counts(spark):
    t0 = datetime(2026, 3, 2)
    page = (1, 0, 1, [("A", "album:A", "a", "album", "2026", "year", 1, [])])
    empty = (1, 0, 0, [])
    rows = [
        (1, "ES", 0, t0, t0 + timedelta(seconds=10), 200, page),
        (1, "ES", 0, t0, t0 + timedelta(seconds=10), 200, page),      # a copy of poll 1
        (2, "ES", 0, t0, t0 + timedelta(seconds=301), 200, page),     # late
        (3, "ES", 0, t0, t0, 503, None),                              # failed
        (4, "ES", 0, t0, t0, 200, None),                              # failed: no page
        (5, "ES", 0, t0, t0 + timedelta(seconds=300), 200, empty),    # empty, not late
        (6, "FR", 0, t0, t0, 429, page),                              # failed although a page came back
    ]
    got = {r.feed: tuple(r)[1:] for r in feed.validate_poll_log(spark.createDataFrame(rows, schemas.RELEASE_POLLS)).collect()}
    assert got == {"ES": (6, 5, 1, 2, 1, 1), "FR": (1, 1, 0, 1, 0, 0)}


def test_usable_and_flagged_rows_are_written_without_sorting_them(spark, scratch):
    spark.sql(f"CREATE TABLE outcomes (id LONG, outcome STRING) USING parquet PARTITIONED BY (outcome) LOCATION '{scratch}/outcomes'")
    insert = "EXPLAIN INSERT INTO outcomes SELECT id, IF(id % 2 = 0, 'valid', 'quarantine') FROM range(10)"
    try:
        with outcome_sinks.open_together(spark):
            plan = spark.sql(insert).first()[0]
        assert "WriteFiles" in plan and "Sort" not in plan
        assert "Sort" in spark.sql(insert).first()[0]  # the session is as before
    finally:
        spark.sql("DROP TABLE outcomes")
    rows = spark.range(10).withColumn("even", F.expr("id % 2 = 0"))
    schema = outcome_sinks.write_with_quarantine(rows, f"{scratch}/rows", F.col("even"))
    for which, first in ((outcome_sinks.VALID, 0), (outcome_sinks.QUARANTINE, 1)):
        assert sorted(r.id for r in outcome_sinks.read_outcome(spark, f"{scratch}/rows", schema, which).collect()) == list(range(first, 10, 2))


def test_polls_with_the_same_album_share_its_rows(spark):
    events = spark.createDataFrame(
        [(1, "ES", "a", "album:a", "2020", "new"), (2, "ES", "a", "album:a", "2020-05", "new"), (3, "GB", "a", "album:a", None, "new"), (4, "GB", "a", "album:a", "2020", "waiting")],
        "poll_id long, feed string, album_id string, album_uri string, release_date string, event string")
    lookup = spark.createDataFrame([("album:a", 0, "t0", "x, y", 0.1, 0.2, 0.3, None), ("album:a", 1, "t1", "z", None, None, None, "no_features")],
                                   "album_uri string, track_pos int, track_uri string, name string, acousticness double, energy double, loudness double, error string")
    made = spark.sparkContext.accumulator(0)

    def count(name):
        made.add(1)
        return name

    counted = F.udf(count).asNondeterministic()
    found = tracks.feed_tracks_from_lookup(events, lookup, each=lambda rows: rows.withColumn("name", counted("name"))).collect()
    assert sorted((r.poll_id, r.track_pos, r.name, r.year) for r in found) == [
        (1, 0, "x  y", 2020), (1, 1, "z", 2020), (2, 0, "x  y", 2020), (2, 1, "z", 2020), (3, 0, "x  y", None), (3, 1, "z", None)]
    assert made.value == 4


def test_line_files_are_compressed_and_read_like_plain_ones(spark, scratch):
    rows = spark.range(20000).selectExpr("concat('A song,2020,0.5,0.5,-', id % 11) AS value").coalesce(1)
    files.write_lines(rows, "value", f"{scratch}/lines")
    assert sum(f.stat().st_size for f in pathlib.Path(scratch, "lines").iterdir()) < 20000
    assert sorted(spark.read.text(f"{scratch}/lines").collect()) == sorted(rows.collect())


def test_first_announcements_keep_one_poll_of_an_album_and_date(spark):
    events = spark.createDataFrame(
        [(3, "ES", "a", "album:a", "2020", "new"), (2, "ES", "a", "album:a", "2020", "new"), (4, "ES", "a", "album:a", None, "new"),
         (5, "GB", "a", "album:a", "2020", "new"), (1, "ES", "a", "album:a", "2020", "waiting")],
        "poll_id long, feed string, album_id string, album_uri string, release_date string, event string")
    assert sorted(r.poll_id for r in feed.first_announcements(events).collect()) == [2, 4, 5]
