"""Streams equal their batch form across several micro-batches and a restart."""

import os

import pyarrow.parquet as pq
from tests.util import duck, rows
from tunecast.operators import feed as feed_ops
from tunecast.operators import tracks
from tunecast.plans import feed, feed_sql
from tunecast.plans.popularity import fit_popularity_model
from tunecast.streaming import jobs, release_log, sinks
from tunecast.sources.tables import read_line_stream, read_table, read_table_stream


def _land_in_parts(src, dst_dir, name, parts):
    """Copy a table as several files in its own row order, as if landed over time."""
    table = pq.read_table(src)
    os.makedirs(dst_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def _run_in_two_sessions(spark, scratch, sf_dir, name, start_query):
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(landing, f"{name}.parquet")
    parts = _land_in_parts(f"{sf_dir}/{name}.parquet", staged, name, 4)
    for path, part in parts[:2]:
        pq.write_table(part, path)
    stream = read_table_stream(spark, landing, name, max_files_per_trigger=1)
    sinks.run_to_end(start_query(stream))
    for path, part in parts[2:]:
        pq.write_table(part, path)
    stream = read_table_stream(spark, landing, name, max_files_per_trigger=1)
    sinks.run_to_end(start_query(stream))


def test_release_events_stream_resumes_without_loss_or_repeats(spark, sf_dir, scratch):
    out, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    _run_in_two_sessions(spark, scratch, sf_dir, "release_polls",
                         lambda s: jobs.start_release_events(s, out, ckpt))
    got = jobs.release_events(spark, out).select(*feed.EVENT_COLUMNS)
    expected = duck(sf_dir).execute(feed_sql.DETECT_NEW_RELEASES_STREAM).fetchall()
    assert rows(got.collect()) == rows(expected)


def test_line_scoring_stream_equals_batch(spark, sf_dir, scratch):
    fit = fit_popularity_model(spark, sf_dir, store=False)
    out, ckpt = os.path.join(scratch, "scored"), os.path.join(scratch, "ckpt")
    _run_in_two_sessions(spark, scratch, sf_dir, "track_lines",
                         lambda s: jobs.start_line_scoring(s, fit, out, ckpt))
    got = spark.read.parquet(out)
    valid = got.where("outcome = 'valid'").select(*feed.LINE_PREDICTION_COLUMNS)
    batch = feed.track_line_predictions(spark, sf_dir)
    assert rows(valid.collect(), 9) == rows(batch.collect(), 9)
    quarantined = got.where("outcome = 'quarantine'").select("line_offset", "value", "error").collect()
    assert quarantined and all(r.error in ("field_count", "bad_number") for r in quarantined)


def test_line_health_counts_survive_restart(spark, sf_dir, scratch):
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    _run_in_two_sessions(spark, scratch, sf_dir, "track_lines", lambda s: jobs.start_line_health(s, out, ckpt))
    got = sinks.latest_values(spark, out, ["status"], ["lines"])
    assert rows(got.collect()) == rows(duck(sf_dir).execute(feed_sql.LINE_STREAM_ERROR_COUNTS).fetchall())


def test_release_scoring_stream_equals_batch_over_arrival_order(spark, sf_dir, scratch):
    fit = fit_popularity_model(spark, sf_dir, store=False)
    lookup = jobs.materialize_track_lookup(spark, sf_dir, os.path.join(scratch, "lookup"))
    out, ckpt = os.path.join(scratch, "tracks"), os.path.join(scratch, "ckpt")
    _run_in_two_sessions(spark, scratch, sf_dir, "release_polls",
                         lambda s: jobs.start_release_scoring(s, lookup, fit, out, ckpt))
    valid = jobs.release_predictions(spark, out).select(*feed.PREDICTION_COLUMNS)
    keys = [(r.poll_id, r.track_pos) for r in valid.collect()]
    assert len(keys) == len(set(keys)) > 0
    events = feed_ops.detect_new_releases(feed_ops.poll_albums(read_table(spark, sf_dir, "release_polls")),
                                          order_time="landed_at")
    batch = feed.score_feed_tracks(tracks.feed_tracks_from_lookup(events, lookup), fit)
    assert rows(valid.collect(), 9) == rows(batch.where("error IS NULL").select(*feed.PREDICTION_COLUMNS).collect(), 9)
    quarantined = jobs.release_predictions(spark, out, "quarantine").select("poll_id", "track_pos", "error")
    assert rows(quarantined.collect()) == rows(batch.where("error IS NOT NULL").select(
        "poll_id", "track_pos", "error").collect())


def test_scorer_consumes_the_producer_line_files(spark, sf_dir, scratch):
    produced = feed.release_track_lines(spark, sf_dir)
    lines_folder = os.path.join(scratch, "lines")
    produced.select("value").write.text(lines_folder)
    fit = fit_popularity_model(spark, sf_dir, store=False)
    out, ckpt = os.path.join(scratch, "scored"), os.path.join(scratch, "ckpt")
    sinks.run_to_end(jobs.start_line_scoring(read_line_stream(spark, lines_folder), fit, out, ckpt))
    scored = spark.read.parquet(out)
    assert scored.where("outcome = 'quarantine'").count() == 0
    assert scored.count() == produced.count()


def test_feed_counts_stream_updates_across_restarts(spark, sf_dir, scratch):
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    _run_in_two_sessions(spark, scratch, sf_dir, "release_polls", lambda s: jobs.start_feed_counts(s, out, ckpt))
    got = jobs.feed_counts(spark, out)
    assert rows(got.collect()) == rows(duck(sf_dir).execute(feed_sql.FEED_CHANGE_COUNTS_STREAM).fetchall())


def test_events_do_not_depend_on_the_order_of_files(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    polls = pq.read_table(f"{odd}/release_polls.parquet")
    expected = rows(feed_ops.detect_new_releases(feed_ops.poll_albums(read_table(spark, odd, "release_polls")),
                                                 order_time="landed_at").select(*feed.EVENT_COLUMNS).collect())
    for parts in (1, 4):
        landing = os.path.join(scratch, f"landing{parts}")
        os.makedirs(os.path.join(landing, "release_polls.parquet"))
        out, ckpt = os.path.join(scratch, f"events{parts}"), os.path.join(scratch, f"ckpt{parts}")
        # Every part holds polls of the whole period, so later files bring earlier polls.
        for part in range(parts):
            mine = polls.take(list(range(part, polls.num_rows, parts)))
            pq.write_table(mine, os.path.join(landing, "release_polls.parquet", f"part-{part}.parquet"))
            stream = read_table_stream(spark, landing, "release_polls", max_files_per_trigger=1)
            sinks.run_to_end(jobs.start_release_events(stream, out, ckpt))
        assert rows(jobs.release_events(spark, out).select(*feed.EVENT_COLUMNS).collect()) == expected


def test_a_batch_opens_only_the_hours_near_its_polls(spark, scratch, monkeypatch):
    """Twenty small batches, the last of them late: each finds the right events from a few folders."""
    rows_ = [(i, "FR" if i % 3 else "ES", 0, f"2026-03-{2 + i // 24:02d} {i % 24:02d}:10:00", "ABBBCC"[i * 7 % 6]) for i in range(60)]
    polls = spark.createDataFrame(rows_, "poll_id long, feed string, list_offset int, at string, album string").selectExpr(
        "poll_id", "feed", "list_offset", "CAST(at AS timestamp) AS polled_at", "CAST(at AS timestamp) AS landed_at", "200 AS http_status",
        "from_json(concat('{\"items\":[{\"id\":\"', album, '\"}]}'), 'items array<struct<id string, uri string, name string, "
        "album_type string, release_date string, artists array<struct<name string>>>>') AS albums").cache()
    opened, context = [], release_log._context

    def spy(*args):
        log, span = context(*args)
        opened.append(len(log.inputFiles()))
        return log, span

    monkeypatch.setattr(release_log, "_context", spy)
    late = {18, 19, 20}
    batches = [{k, k + 1, k + 2} for k in range(0, 60, 3) if k != 18] + [late]
    for batch_id, ids in enumerate(batches):
        release_log._judge(polls.where(polls.poll_id.isin(*ids)), batch_id, scratch, lambda events: events, None)
    got = jobs.release_events(spark, scratch).select("poll_id", "event").collect()
    expected = feed_ops.detect_new_releases(feed_ops.poll_albums(polls), order_time="landed_at").select("poll_id", "event").collect()
    assert rows(got) == rows(expected)
    assert max(opened[-6:-1]) <= max(opened[6:11]) < 30
