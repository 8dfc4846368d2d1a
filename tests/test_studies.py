"""Studies of the popularity model and of the release feed, against direct computations."""

import os

import numpy as np
import pytest

from tunecast.functions import text
from tunecast.models import studies
from tunecast.operators import stats, tracks
from tunecast.plans import catalogue, feed, popularity


def fit(x, y):
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def test_backtest_equals_separate_fits(spark, sf_dir):
    table = catalogue.model_table(spark, sf_dir).toPandas().astype(float)
    x, y, year = table[["year", "acousticness", "energy", "loudness"]].to_numpy(), table["label"].to_numpy(), table["year"]
    got = {r.year: r for r in popularity.popularity_backtest(spark, sf_dir).collect()}
    assert sorted(got) == sorted(set(year.astype(int)))[10:]
    for k, r in got.items():
        before, own = (year < k).to_numpy(), (year == k).to_numpy()
        w = fit(x[before] - [2000, 0, 0, 0], y[before])
        off = w[0] + (x - [2000, 0, 0, 0]) @ w[1:] - y
        mae = np.abs(off[before]).mean()
        assert (r.n_train, r.n_test) == (before.sum(), own.sum())
        assert [r.train_mae, r.test_mae, r.bias, r.coverage] == pytest.approx(
            [mae, np.abs(off[own]).mean(), off[own].mean(), (np.abs(off[own]) <= mae).mean()], abs=1e-6)


def test_backtest_needs_enough_earlier_years(spark):
    rows = [(float(y % 7), y, 0.5) for y in range(2000, 2010)]
    frame = spark.createDataFrame(rows, "label double, year int, energy double")
    assert studies.popularity_backtest(frame, "label", ["year", "energy"]).count() == 0
    [r] = studies.popularity_backtest(frame.union(frame.limit(1).selectExpr("3D", "2015", "0.5D")), "label", ["year", "energy"]).collect()
    assert (r.year, r.n_train, r.n_test) == (2015, 10, 1)


def test_feature_counts_equal_separate_fits(spark, sf_dir):
    split = catalogue.hash_split_table(catalogue.clean_catalogue(spark, sf_dir)).toPandas()
    train = (split["split"] == "train").to_numpy()
    ranked = [r.column_name for r in catalogue.rank_features(spark, sf_dir).orderBy("rank").collect()][1:]
    got = sorted(popularity.feature_count_study(spark, sf_dir).collect())
    assert [(r.k, r.added_column) for r in got] == list(enumerate(ranked, 1))
    y = split["popularity"].to_numpy(float)
    for r in got:
        x = split[ranked[:r.k]].to_numpy(float)
        x = x - x.mean(axis=0)
        w = fit(x[train], y[train])
        off = np.abs(w[0] + x @ w[1:] - y)
        assert [r.train_mae, r.test_mae] == pytest.approx([off[train].mean(), off[~train].mean()], abs=1e-6)


def test_constant_and_repeated_columns_take_no_weight_away(spark):
    rows = [(float(3 * i + 1), float(i), 5.0, float(2 * i), "train" if i % 3 else "test") for i in range(30)]
    frame = spark.createDataFrame(rows, "y double, a double, b double, c double, split string")
    for r in studies.feature_count_errors(frame, "y", ["b", "a", "c"]).collect():
        assert (r.train_mae < 1e-9) == (r.k > 1) and (r.test_mae < 1e-9) == (r.k > 1)


def exact_distance(a, b):
    values = np.concatenate([a, b])
    return np.abs(np.searchsorted(np.sort(a), values, "right") / len(a) - np.searchsorted(np.sort(b), values, "right") / len(b)).max()


def test_drift_is_close_to_the_exact_distance(spark, sf_dir):
    got = {r.feature: r for r in feed.feature_drift(spark, sf_dir).collect()}
    train = catalogue.model_table(spark, sf_dir).toPandas().astype(float)
    rows = feed.feed_track_rows(spark, sf_dir).where("error IS NULL").select(*got).toPandas().astype(float)
    assert set(got) == {"year", "acousticness", "energy", "loudness"}
    for c, r in got.items():
        values = rows[c].dropna().to_numpy()
        assert r.distance == pytest.approx(exact_distance(train[c].to_numpy(), values), abs=0.003)
        assert [r.train_mean, r.feed_mean] == pytest.approx([train[c].mean(), values.mean()])


def test_drift_of_few_or_no_values(spark):
    frame = lambda rows: spark.createDataFrame([(v,) for v in rows], "x double")
    left = frame([1.0, 2.0, 2.0, 3.0])
    [r] = stats.distribution_distances(left, frame([None, float("nan")]), ["x"]).collect()
    assert (r.train_mean, r.feed_mean, r.distance) == (2.0, None, None)
    [r] = stats.distribution_distances(left, frame([2.0, float("nan")]), ["x"]).collect()
    assert r.distance == pytest.approx(0.25, abs=0.003)
    [r] = stats.distribution_distances(left, frame([9.0]), ["x"]).collect()
    assert r.distance == 1.0


def test_top_tracks_count_each_track_once(spark):
    rows = [("ES", 2, 0, "t1", "late", 90.0), ("ES", 1, 5, "t1", "second", 80.0), ("ES", 1, 4, "t1", "first", 10.0),
            ("ES", 3, 0, "t2", "b", 50.0), ("ES", 3, 1, "t3", "c", 50.0), ("ES", 3, 2, "t4", "d", float("nan")),
            ("ES", 3, 3, "t5", None, 60.0), ("FR", 4, 0, "t1", "x", None), ("IT", 5, 0, "t1", "y", 1.0)]
    frame = spark.createDataFrame(rows, "feed string, poll_id long, track_pos int, track_uri string, name string, prediction double")
    frame = frame.selectExpr("*", "prediction - 1 AS lower", "prediction + 1 AS upper")
    got = [tuple(r)[:4] for r in sorted(tracks.top_tracks(frame, 3).collect())]
    assert got == [("ES", 1, "t5", None), ("ES", 2, "t2", "b"), ("ES", 3, "t3", "c"), ("IT", 1, "t1", "y")]


def test_top_tracks_are_limited_before_the_shuffle(spark, data_root):
    plan = feed.market_top_tracks(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 10, Partial" in plan


def test_quoted_names(spark):
    cases = {
        "['A', \"B's\"]": ["A", "B's"], "['A']": ["A"], "[]": [], "['']": [""], "['A', 'A']": ["A"], r"['it\'s', 'a\\b']": ["it's", "a\\b"],
        "['x, y', \"'q'\"]": ["x, y", "'q'"], "['É\n']": ["É\n"], "A": [], "['A'": [], "['A',]": [], "['A' 'B']": [], "[A]": [],
        "['A']\n": [], "['A'] x": [], "": [], None: [], "['" + "long " * 20_000 + "']": ["long " * 20_000], r"['" + r"\'" * 3000 + "']": ["'" * 3000]}
    frame = spark.createDataFrame([(t,) for t in cases], "artists string").select("artists", text.quoted_names("artists").alias("names"))
    assert {r.artists: r.names for r in frame.collect()} == cases


def test_artist_history_by_hand(spark):
    events = spark.createDataFrame(
        [(1, "a1", "new", ["X", "Y", None]), (2, "a1", "waiting", ["Z"]), (3, "a1", "new", ["X"]), (4, "a2", "new", None), (5, None, "new", ["X"])],
        "poll_id long, album_id string, event string, artist_names array<string>")
    scored = spark.createDataFrame([("a1", 10.0), ("a1", 20.0), ("a1", float("nan")), ("a1", None)], "album_id string, prediction double")
    songs = spark.createDataFrame([(30, "['X', 'X']"), (50, "['W', 'X']"), (9, "['XY']"), (7, "X")], "popularity int, artists string")
    got = sorted(tuple(r) for r in tracks.artist_history(events, scored, songs).collect())
    assert got == [("a1", "X", 2, 40.0, 15.0), ("a1", "Y", 0, None, 15.0)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_studies_run_on_small_and_odd_tables(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    for job in (popularity.popularity_backtest, popularity.feature_count_study, feed.feature_drift, feed.release_artist_history):
        assert job(spark, folder).collect() is not None
    ranks = [(r.feed, r.rank) for r in feed.market_top_tracks(spark, folder).collect()]
    assert len(ranks) == len(set(ranks)) and max(r for _, r in ranks) <= 10
