"""Least-squares popularity model: fit, in-sample MAE, storage and scoring columns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunecast.functions.prediction import format_prediction, linear_score, prediction_range
from tunecast.operators.cleaning import MODEL_FEATURES


@dataclass
class LinearFit:
    """Intercept, weights in original feature units, and the in-sample MAE."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)
    mae: float = float("nan")

    def score(self) -> Column:
        return linear_score(self.intercept, self.weights)

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *self.weights.items(), ("mae", self.mae)]

    def terms_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType())])
        return spark.createDataFrame([(t, float(v)) for t, v in self.terms()], schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the six numbers where scoring jobs read them at start."""
        self.terms_frame(spark).coalesce(1).write.mode("errorifexists").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str, features: Sequence[str] = MODEL_FEATURES) -> "LinearFit":
        values = {r["term"]: r["value"] for r in spark.read.schema("term string, value double").json(path).collect()}
        return LinearFit(values["intercept"], {f: values[f] for f in features}, values["mae"])

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "weights": self.weights, "mae": self.mae})


def fit_least_squares(df: DataFrame, label: str = "label",
                      features: Sequence[str] = MODEL_FEATURES) -> LinearFit:
    """Ordinary least squares with intercept over every row, then the in-sample MAE.

    Spark ML's normal-equation solver needs one pass to build the small Gram matrix
    (partial sums per partition), solved on the driver; a second pass measures the
    mean absolute error with the weights as literals. Scaling features does not
    change the fitted predictions, so no scaling stage is used.
    """
    data = df.select(F.col(label).cast("double").alias("_label"), *[F.col(c).cast("double").alias(c) for c in features])
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(data)
    model = LinearRegression(
        featuresCol="_features", labelCol="_label", solver="normal", regParam=0.0,
        elasticNetParam=0.0, fitIntercept=True, standardization=False,
    ).fit(assembled)
    fit = LinearFit(float(model.intercept), {c: float(w) for c, w in zip(features, model.coefficients.toArray())})
    fit.mae = float(data.agg(F.avg(F.abs(F.col("_label") - fit.score()))).first()[0])
    return fit


def with_prediction_range(df: DataFrame, fit: LinearFit, name: str = "name") -> DataFrame:
    """Adds prediction, lower, upper and the printable message."""
    prediction = fit.score()
    lower, upper = prediction_range(F.col("prediction"), fit.mae)
    return (
        df.withColumn("prediction", prediction)
        .withColumns({"lower": lower, "upper": upper})
        .withColumn("message", format_prediction(F.col(name), F.col("lower"), F.col("upper")))
    )


_TESTS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def coefficient_tests(df: DataFrame, label: str = "label", features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Least-squares weights with their standard errors, t statistics and two-sided p-values.

    The normal-equation solver keeps (X^T X)^-1 from its one pass over the rows, so the
    training summary gives the classical errors (residual variance over n - p - 1
    degrees of freedom) without another fit; the residual pass is one aggregation.
    """
    data = df.select(F.col(label).cast("double").alias("_label"), *[F.col(c).cast("double").alias(c) for c in features])
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(data)
    model = LinearRegression(
        featuresCol="_features", labelCol="_label", solver="normal", regParam=0.0,
        elasticNetParam=0.0, fitIntercept=True, standardization=False,
    ).fit(assembled)
    summary = model.summary
    errors, tvals, pvals = summary.coefficientStandardErrors, summary.tValues, summary.pValues
    names = [*features, "intercept"]
    values = [*[float(w) for w in model.coefficients.toArray()], float(model.intercept)]
    rows = [(n, v, float(e), float(t), float(p)) for n, v, e, t, p in zip(names, values, errors, tvals, pvals)]
    return df.sparkSession.createDataFrame(rows, _TESTS_SCHEMA)
