"""Spark ML classifiers: logistic regression on ``explicit`` and a neural network on
``popular``. Fitted pipelines are saved so later jobs can score with them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOGISTIC_FEATURES: Sequence[str] = ("valence", "year", "acousticness", "danceability")
# Rows from which another training task pays off, and the most that one task should hold.
TASK_ROWS = (20_000, 250_000)


def fit_logistic(train: DataFrame, label: str, features: Sequence[str] = LOGISTIC_FEATURES,
                 max_iter: int = 200, tol: float = 1e-10) -> PipelineModel:
    """Unregularized binary logistic regression with intercept (maximum likelihood).

    Spark standardizes internally only to condition L-BFGS; with no penalty the
    weights it returns are the maximum-likelihood weights in original units.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, standardization=True, maxIter=max_iter, tol=tol, threshold=0.5)
    data = train.select(F.col(label).cast("double").alias(label), *[F.col(c).cast("double") for c in features])
    return Pipeline(stages=[assembler, lr]).fit(data)


def logistic_terms(model: PipelineModel, features: Sequence[str] = LOGISTIC_FEATURES) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept)),
            *[(c, float(w)) for c, w in zip(features, lr.coefficients.toArray())]]


def logistic_probability(terms: Sequence[tuple[str, float]]) -> Column:
    """1 / (1 + exp(-(intercept + weights . features))) with the weights as literals."""
    values = dict(terms)
    margin = F.lit(values["intercept"])
    for name, w in terms:
        if name != "intercept":
            margin = margin + F.lit(w) * F.col(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def evenly_spread(rows: DataFrame) -> DataFrame:
    """The rows in equal partitions for all cores, for fits that read them once per iteration.

    Training rows stand together in their table, so some of its partitions hold none and their
    cores would idle in every iteration. Few rows stay as they are. Sorting gives each run the same order.
    """
    count, (least, most) = rows.count(), TASK_ROWS
    if count <= least:
        return rows
    parts = min(math.ceil(count / least), max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / most)))
    return rows.repartition(parts).sortWithinPartitions(*rows.columns)


def fit_mlp(train: DataFrame, label: str, features: Sequence[str], hidden: int = 100,
            max_iter: int = 100, seed: int = 1) -> PipelineModel:
    """Standardize, then a network with one hidden layer of logistic units and two outputs.

    On catalogue rows the hold-out accuracy no longer rises after 100 iterations.
    L-BFGS reads the training rows once per iteration, so the scaled rows are
    persisted for the fit (and released after it) instead of being recomputed from
    their source on every one of up to ``max_iter`` passes.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw_features")
    rows = train.select(F.col(label).cast("double").alias(label), *[F.col(c).cast("double") for c in features])
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True).fit(
        assembler.transform(rows))
    scaled = scaler.transform(assembler.transform(evenly_spread(rows))).select(label, "features").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol=label,
                                             layers=[len(features), hidden, 2], maxIter=max_iter, seed=seed,
                                             solver="l-bfgs").fit(scaled)
    finally:
        scaled.unpersist()
    return PipelineModel(stages=[assembler, scaler, mlp])
