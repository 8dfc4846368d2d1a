"""The model store fits once per input version and parameters, then loads."""

import json
import os
import uuid

import pytest

from tunecast.models import store


@pytest.fixture(autouse=True)
def own_scope(spark):
    spark.conf.set(store.SCOPE_CONF, uuid.uuid4().hex)
    yield
    spark.conf.unset(store.SCOPE_CONF)


def _save(model, path):
    os.makedirs(path)
    with open(os.path.join(path, "model.json"), "w") as f:
        json.dump(model, f)


def _load(path):
    with open(os.path.join(path, "model.json")) as f:
        return json.load(f)


def test_fit_once_then_load_and_refit_on_new_data(spark, scratch):
    table = os.path.join(scratch, "t.parquet")
    spark.range(10).write.parquet(table)
    calls = []

    def fit():
        calls.append(1)
        return {"fit": len(calls)}

    first = store.load_or_fit(spark, "demo", {"a": 1}, [table], fit, _save, _load)
    again = store.load_or_fit(spark, "demo", {"a": 1}, [table], fit, _save, _load)
    assert first == again == {"fit": 1} and len(calls) == 1
    other = store.load_or_fit(spark, "demo", {"a": 2}, [table], fit, _save, _load)
    assert other == {"fit": 2}
    spark.range(5).write.mode("append").parquet(table)
    refit = store.load_or_fit(spark, "demo", {"a": 1}, [table], fit, _save, _load)
    assert refit == {"fit": 3}


def test_many_fits_only_the_missing(spark, scratch):
    table = os.path.join(scratch, "t.parquet")
    spark.range(3).write.parquet(table)
    asked = []

    def fit_many(missing):
        asked.append(list(missing))
        return [{"i": i} for i in missing]

    params = [{"s": s} for s in (1, 2, 3)]
    store.load_or_fit_many(spark, "demo_many", params[:2], [table], fit_many, _save, _load)
    got = store.load_or_fit_many(spark, "demo_many", params, [table], fit_many, _save, _load)
    assert asked == [[0, 1], [2]] and got == [{"i": 0}, {"i": 1}, {"i": 2}]
