"""Studies of the popularity regression on tracks it has not seen: by year, and by number of features.

Least-squares fits on nested sets of rows or columns share their sums of products. These are
gathered once, every model is solved from them on the driver (a few numbers each), and the
errors of all models come from one more pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.functions.sql import double_literal, quoted, string_literal
from tunecast.models.regression import LinearFit
from tunecast.operators.stats import correlation_values


def _solve(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Least-squares weights from sums of products; columns that tell nothing new share one weight."""
    scale = np.sqrt(np.diag(products))
    scale[scale == 0.0] = 1.0
    return np.linalg.lstsq(products / np.outer(scale, scale), targets / scale, rcond=1e-12)[0] / scale


def yearly_fits(table: DataFrame, label: str, features: Sequence[str], earlier_years: int) -> list[tuple[int, int, LinearFit]]:
    """Year, number of training rows and model of each year with at least ``earlier_years`` before it.

    A year's model is fitted on all rows of earlier years: the sums of products of each year are
    added up in order.
    """
    centre = table.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in features]).first()
    terms = ["1D", *[f"({quoted(c)} - {double_literal(centre[c])})" for c in features], f"CAST({quoted(label)} AS DOUBLE)"]
    size = len(terms)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = table.groupBy("year").agg(*[F.expr(f"sum({terms[i]} * {terms[j]})").alias(f"p{i}_{j}") for i, j in upper])
    total, fits = np.zeros((size, size)), []
    for seen, row in enumerate(sorted(sums.collect(), key=lambda r: r["year"])):
        if seen >= earlier_years:
            weights = _solve(total[:-1, :-1], total[:-1, -1])
            intercept = weights[0] - sum(w * centre[c] for w, c in zip(weights[1:], features))
            fits.append((int(row["year"]), round(total[0, 0]), LinearFit(float(intercept), dict(zip(features, weights[1:].tolist())))))
        for i, j in upper:
            total[i, j] += row[f"p{i}_{j}"]
            total[j, i] = total[i, j]
    return fits


def popularity_backtest(table: DataFrame, label: str, features: Sequence[str], earlier_years: int = 10) -> DataFrame:
    """Per year: the model of all earlier years, its error on them and on the year's own rows.

    ``table`` has a column ``year``, which may be a feature too, and no nulls. ``coverage`` is
    the share of the year's rows whose label lies within the training error of the prediction.
    """
    spark = table.sparkSession
    fits = yearly_fits(table, label, features, earlier_years)
    years = np.array([year for year, _, _ in fits])
    weights = np.array([[fit.intercept, *fit.weights.values()] for _, _, fit in fits]).reshape(len(fits), len(features) + 1)
    columns = list(dict.fromkeys([*features, label, "year"]))

    def training_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[list(features)].to_numpy(float)])
            missed = np.abs(x @ weights.T - batch[label].to_numpy(float)[:, None])
            missed[batch["year"].to_numpy()[:, None] >= years] = 0.0
            yield pd.DataFrame({"year": years, "missed": missed.sum(axis=0)})

    missed = {}
    if fits:
        sums = table.select(*columns).mapInPandas(training_errors, "year int, missed double").groupBy("year").agg(F.sum("missed"))
        missed = dict(tuple(r) for r in sums.collect())
    models = spark.createDataFrame(
        [(year, n, missed[year] / n, w.tolist()) for (year, n, _), w in zip(fits, weights)],
        "year int, n_train long, train_mae double, w array<double>")
    prediction = " + ".join(["w[0]", *[f"w[{k}] * {quoted(c)}" for k, c in enumerate(features, 1)]])
    tested = table.select(*columns).join(F.broadcast(models), "year").withColumn("off", F.expr(f"{prediction} - {quoted(label)}"))
    return tested.groupBy("year", "n_train", "train_mae").agg(
        F.count("*").alias("n_test"), F.avg(F.abs("off")).alias("test_mae"), F.avg("off").alias("bias"),
        F.avg((F.abs("off") <= F.col("train_mae")).cast("double")).alias("coverage")).select(
        F.col("year").cast("int").alias("year"), "n_train", "n_test", "train_mae", "test_mae", "bias", "coverage")


def nested_fits(train: DataFrame, label: str, features: Sequence[str]) -> list[LinearFit]:
    """Models on the first feature, the first two, and so on, from one correlation matrix."""
    columns = [label, *features]
    matrix = np.array([[v or 0.0 for v in row] for row in correlation_values(train, columns)])
    moments = train.agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    mean = np.array([moments[f"m_{c}"] or 0.0 for c in columns])
    spread = np.array([moments[f"s_{c}"] or 0.0 for c in columns])
    fits = []
    for k in range(1, len(columns)):
        weights = _solve(matrix[1:k + 1, 1:k + 1], matrix[1:k + 1, 0]) * spread[0]
        weights = np.divide(weights, spread[1:k + 1], out=np.zeros(k), where=spread[1:k + 1] > 0)
        fits.append(LinearFit(float(mean[0] - weights @ mean[1:k + 1]), dict(zip(features, weights.tolist()))))
    return fits


def feature_count_errors(split: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Mean absolute error on train and test rows as ``features`` are added one after another."""
    rows = split.select("split", label, *features)
    fits = nested_fits(rows.where("split = 'train'"), label, features)
    missed = rows.select("split", *[F.abs(F.col(label) - fit.score()).alias(f"e{k}") for k, fit in enumerate(fits, 1)])
    means = missed.agg(*[F.expr(f"avg(e{k}) FILTER (WHERE split = '{side}')").alias(f"{side}{k}")
                         for k in range(1, len(fits) + 1) for side in ("train", "test")])
    entries = [f"named_struct('k', {k}, 'added_column', {string_literal(c)}, 'train_mae', train{k}, 'test_mae', test{k})"
               for k, c in enumerate(features, 1)]
    return means.selectExpr(f"inline(array({', '.join(entries)}))")
