"""Model fits against NumPy, kernel approximation against the exact kernel, and the
hold-out laws every classifier must meet."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunecast.models import classification
from tunecast.models.regression import fit_least_squares
from tunecast.operators import cleaning
from tunecast.plans import catalogue, feed, popularity


@pytest.fixture(scope="module")
def model_rows(spark, sf_dir):
    return np.array([[float(v) for v in r] for r in catalogue.model_table(spark, sf_dir).collect()])


def test_least_squares_matches_numpy(spark, sf_dir, model_rows):
    fit = fit_least_squares(catalogue.model_table(spark, sf_dir))
    y, x = model_rows[:, 0], model_rows[:, 1:]
    design = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.intercept == pytest.approx(coef[0], rel=1e-7)
    assert list(fit.weights.values()) == pytest.approx(list(coef[1:]), rel=1e-7)
    assert fit.mae == pytest.approx(np.mean(np.abs(y - design @ coef)), rel=1e-9)


def test_prediction_ranges_are_two_mae_wide(spark, sf_dir):
    terms = {r.term: r.value for r in popularity.fit_popularity_regression(spark, sf_dir).collect()}
    ranges = popularity.catalogue_prediction_ranges(spark, sf_dir).limit(500).collect()
    for r in ranges:
        assert r.upper - r.lower == pytest.approx(2 * terms["mae"], abs=1e-9)
        assert r.message == f"{r.name}\t > Predicted popularity: [{r.lower:.6f} - {r.upper:.6f}]"
    cover = popularity.prediction_range_coverage(spark, sf_dir).first()
    assert 0 < cover.covered <= cover.rows and cover.mae == pytest.approx(terms["mae"])


def test_threshold_metrics_match_numpy(spark, sf_dir, model_rows):
    fit = fit_least_squares(catalogue.model_table(spark, sf_dir))
    y, x = model_rows[:, 0], model_rows[:, 1:]
    pred = fit.intercept + x @ np.array(list(fit.weights.values()))
    actual, predicted = y > 30, pred > 30
    m = popularity.threshold_classifier_metrics(spark, sf_dir).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (int((actual & predicted).sum()), int((~actual & predicted).sum()),
                                        int((~actual & ~predicted).sum()), int((actual & ~predicted).sum()))


def _newton_logistic(x, y, iterations=50):
    design = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(design.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-design @ w))
        grad = design.T @ (y - p)
        hess = design.T @ (design * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(hess, grad)
    return w


def test_logistic_weights_match_newton(spark, sf_dir):
    split = catalogue.hash_split_table(catalogue.clean_catalogue(spark, sf_dir))
    train = split.where(F.col("split") == "train")
    model = classification.fit_logistic(train, "explicit")
    got = [v for _, v in classification.logistic_terms(model)]
    data = np.array([[float(r[c]) for c in ("explicit", *classification.LOGISTIC_FEATURES)] for r in train.collect()])
    expected = _newton_logistic(data[:, 1:], data[:, 0])
    assert got == pytest.approx(list(expected), rel=1e-4, abs=1e-6)


def test_network_trains_on_all_cores_though_its_rows_stand_together(spark, monkeypatch):
    table = spark.range(0, 120_000, 1, 4).selectExpr("id % 2 AS y", "id / 7 AS a", "sin(id) AS b", "id")
    seen, fit = [], classification.MultilayerPerceptronClassifier.fit
    monkeypatch.setattr(classification.MultilayerPerceptronClassifier, "fit", lambda self, rows: (
        seen.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()), fit(self, rows))[1])
    classification.fit_mlp(table.where("id < 60000"), "y", ["a", "b"], hidden=2, max_iter=1)
    assert sum(seen) == 60_000 and len(seen) >= 3 and max(seen) < 1.1 * min(seen)


def test_line_round_trip_is_exact(spark, sf_dir):
    parsed = {(r.poll_id, r.track_pos): r for r in feed.line_roundtrip(spark, sf_dir).collect()}
    rows = feed.feed_track_rows(spark, sf_dir).where("error IS NULL").collect()
    assert len(parsed) == len(rows) > 0
    for r in rows:
        p = parsed[(r.poll_id, r.track_pos)]
        assert p.error is None
        assert (p.year, p.acousticness, p.energy, p.loudness) == (float(r.year), r.acousticness, r.energy, r.loudness)


def test_approx_distinct_within_five_percent(spark, sf_dir):
    approx = {r.feed: r.distinct_tracks for r in feed.approx_distinct_tracks_per_feed(spark, sf_dir).collect()}
    exact = {r.feed: r.n for r in feed.feed_track_rows(spark, sf_dir).groupBy("feed").agg(
        F.count_distinct("track_uri").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_model_table_matches_fixed_features(spark, sf_dir):
    assert catalogue.model_table(spark, sf_dir).columns == ["label", *cleaning.MODEL_FEATURES]


def test_approx_quantiles_meet_rank_error(spark, sf_dir, model_rows):
    got = catalogue.approx_feature_quantiles(spark, sf_dir).collect()
    assert len(got) == 45
    names = ["label", *cleaning.MODEL_FEATURES]
    n = len(model_rows)
    for r in got:
        col = model_rows[:, names.index(r.column_name)]
        assert r.value in set(col)
        lo, hi = (col < r.value).sum(), (col <= r.value).sum()
        assert lo <= (r.q + 0.01) * n and hi >= (r.q - 0.01) * n
    for name in names:
        values = [r.value for r in sorted((r for r in got if r.column_name == name), key=lambda r: r.q)]
        assert values == sorted(values)


def test_feed_prediction_summary_counts_every_track(spark, sf_dir):
    summary = feed.feed_prediction_summary(spark, sf_dir).collect()
    rows = feed.feed_track_rows(spark, sf_dir)
    assert sum(r.scored_tracks for r in summary) == rows.where("error IS NULL").count()
    assert sum(r.set_aside_tracks for r in summary) == rows.where("error IS NOT NULL").count()
    assert all(r.min_prediction <= r.mean_prediction <= r.max_prediction for r in summary if r.scored_tracks)
    assert summary


def test_coefficient_tests_match_classical_ols(spark, sf_dir, model_rows):
    got = {r.term: r for r in popularity.popularity_coefficient_tests(spark, sf_dir).collect()}
    y, x = model_rows[:, 0], model_rows[:, 1:]
    design = np.column_stack([x, np.ones(len(x))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    sigma2 = resid @ resid / (len(y) - design.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    for i, term in enumerate([*cleaning.MODEL_FEATURES, "intercept"]):
        assert got[term].value == pytest.approx(coef[i], rel=1e-7)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-6)
        assert got[term].t_value == pytest.approx(coef[i] / se[i], rel=1e-6)
        assert 0.0 <= got[term].p_value <= 1.0


def test_residuals_by_decade_match_numpy(spark, sf_dir, model_rows):
    fit = fit_least_squares(catalogue.model_table(spark, sf_dir))
    y, x = model_rows[:, 0], model_rows[:, 1:]
    resid = y - (fit.intercept + x @ np.array(list(fit.weights.values())))
    decades = (x[:, 0] // 10 * 10).astype(int)
    got = {r.decade: r for r in popularity.popularity_residuals_by_decade(spark, sf_dir).collect()}
    assert set(got) == set(decades.tolist())
    for d, r in got.items():
        part = resid[decades == d]
        assert r.rows == len(part)
        assert r.mean_residual == pytest.approx(part.mean(), abs=1e-9)
        assert r.mean_abs_residual == pytest.approx(np.abs(part).mean(), abs=1e-9)
        if len(part) > 1:
            assert r.stddev_residual == pytest.approx(part.std(ddof=1), rel=1e-9)
    assert sum(r.rows for r in got.values()) == len(y)
