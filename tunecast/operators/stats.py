"""Profiling aggregates: correlations, feature ranking, summaries, quantiles, class balance.

Every statistic is built from global aggregates with partial (map-side)
aggregation, so only a handful of numbers per partition cross the shuffle whatever
the table size: correlations use Spark ML's two-pass centred Gram matrix,
summaries its vector Summarizer, quantiles and class balance SQL aggregates.
Results are model-sized: a d x d matrix at most reaches the driver; single-row
aggregates are unpivoted in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from tunecast.functions.sql import double_literal, quoted, string_literal
from tunecast.operators.cleaning import STUDY_COLUMNS, TARGET


def _d(name: str) -> str:
    return f"CAST({quoted(name)} AS DOUBLE)"


def _vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="_v").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])).select("_v")


def _unpivot(df: DataFrame, entries: list[str]) -> DataFrame:
    """One row per struct of a single-row aggregate, without leaving the JVM."""
    return df.selectExpr(f"inline(array({', '.join(entries)}))")


def correlation_values(df: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> list[list[float | None]]:
    """The Pearson correlation matrix as nested lists (None where a variance is zero).

    Spark ML centres the rows on their mean in a first pass and sums the outer
    products of the centred rows in a second (a tree aggregate of one d x d matrix
    per partition), so the cost per row is d^2 flops and only the matrix reaches the
    driver. The assembled vectors are cached for these passes and for the exact
    variances that decide which correlations are undefined.
    """
    vectors = _vectors(df, columns).persist()
    try:
        matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
        variance = vectors.select(Summarizer.variance(F.col("_v"))).first()[0].toArray()
    finally:
        vectors.unpersist()
    out = []
    for i in range(len(columns)):
        row = []
        for j in range(len(columns)):
            v = float(matrix[i][j])
            defined = variance[i] > 0 and variance[j] > 0 and not math.isnan(v)
            row.append(max(-1.0, min(1.0, v)) if defined else None)
        out.append(row)
    return out


_CORR_SCHEMA = T.StructType([T.StructField("col_a", T.StringType()), T.StructField("col_b", T.StringType()),
                             T.StructField("corr", T.DoubleType())])


def correlation_matrix(df: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included; null
    when either column has zero variance."""
    values = correlation_values(df, columns)
    rows = [(a, b, values[i][j]) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, _CORR_SCHEMA)


def ranked_features(df: DataFrame, target: str = TARGET, columns: Sequence[str] = STUDY_COLUMNS) -> list[tuple[str, float | None]]:
    """(column, |corr with target|) sorted: largest first, undefined last, ties by name."""
    values = correlation_values(df, columns)
    t = list(columns).index(target)
    pairs = [(c, None if values[i][t] is None else abs(values[i][t])) for i, c in enumerate(columns)]
    return sorted(pairs, key=lambda p: (p[1] is None, -(p[1] or 0.0), p[0]))


_RANK_SCHEMA = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("abs_corr", T.DoubleType()),
                             T.StructField("rank", T.IntegerType())])


def rank_features(df: DataFrame, target: str = TARGET, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """Columns ranked by absolute correlation with the target (the target included, at 1)."""
    ranked = ranked_features(df, target, columns)
    return df.sparkSession.createDataFrame([(c, v, i + 1) for i, (c, v) in enumerate(ranked)], _RANK_SCHEMA)


def select_top_features(df: DataFrame, k: int = 4, target: str = TARGET,
                        columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """The k columns other than the target with the highest absolute correlation."""
    top = [p for p in ranked_features(df, target, columns) if p[0] != target][:k]
    schema = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("column_name", T.StringType()),
                           T.StructField("abs_corr", T.DoubleType())])
    return df.sparkSession.createDataFrame([(i + 1, c, v) for i, (c, v) in enumerate(top)], schema)


def describe_columns(df: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """count, mean, sample standard deviation, min and max of each column, as doubles.

    One Summarizer pass keeps per-partition vector moments (merged with the stable
    parallel update); the result vectors are unpivoted in the JVM.
    """
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("_v"))
    s = _vectors(df, columns).select(summary.alias("s")).select(
        F.col("s.count").alias("n"), vector_to_array("s.mean").alias("m"), vector_to_array("s.variance").alias("v"),
        vector_to_array("s.min").alias("lo"), vector_to_array("s.max").alias("hi"))
    names = "array(" + ", ".join(string_literal(c) for c in columns) + ")"
    return s.selectExpr(f"posexplode({names}) AS (i, column_name)", "n", "m", "v", "lo", "hi").selectExpr(
        "column_name", "n AS count", "CASE WHEN n > 0 THEN m[i] END AS mean",
        "CASE WHEN n > 1 THEN sqrt(v[i]) END AS stddev", "CASE WHEN n > 0 THEN lo[i] END AS min",
        "CASE WHEN n > 0 THEN hi[i] END AS max")


DECILES: Sequence[float] = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = DECILES,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column from mergeable sketches; rank error about 1/accuracy."""
    probs_sql = "array(" + ", ".join(double_literal(p) for p in probs) + ")"
    sketches = df.agg(*[F.expr(f"percentile_approx({_d(c)}, {probs_sql}, {int(accuracy)}) AS q{i}")
                        for i, c in enumerate(columns)])
    entries = [f"named_struct('column_name', {string_literal(c)}, 'q', {double_literal(p)}, 'value', q{i}[{j}])"
               for i, c in enumerate(columns) for j, p in enumerate(probs)]
    return _unpivot(sketches, entries)


_DRIFT_STEPS = 1000
_DRIFT_SCHEMA = "feature string, train_mean double, feed_mean double, distance double"


def distribution_distances(train: DataFrame, feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: its mean on both sides, and the largest difference of their cumulative shares.

    Nulls and NaN are left out. The shares are read from a thousand quantiles of mergeable
    sketches, so the distance is within 0.003 of the exact one; it is null without values.
    """
    steps = ", ".join(f"{k / _DRIFT_STEPS}D" for k in range(1, _DRIFT_STEPS + 1))

    def summary(df: DataFrame):
        values = df.select(*[F.expr(f"nanvl({_d(c)}, NULL)").alias(c) for c in columns])
        return values.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                          *[F.expr(f"percentile_approx({quoted(c)}, array({steps}), 20000)").alias(f"q_{c}") for c in columns]).first()

    left, right, rows = summary(train), summary(feed), []
    for c in columns:
        sides = [r[f"q_{c}"] for r in (left, right)]
        distance = None
        if all(sides):
            values = sides[0] + sides[1]
            below = [np.searchsorted(side, values, side="right") for side in sides]
            distance = float(np.abs(below[0] - below[1]).max()) / _DRIFT_STEPS
        rows.append((c, left[f"m_{c}"], right[f"m_{c}"], distance))
    return train.sparkSession.createDataFrame(rows, _DRIFT_SCHEMA)


def label_balance(clean: DataFrame, threshold: int = 30) -> DataFrame:
    """Class balance of popular (popularity above threshold) and explicit, in one pass."""
    counts = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("popularity") > threshold).alias("popular"),
        F.count_if(F.col("explicit") == 1).alias("explicit"),
    )
    entries = [F.struct(F.lit(t).alias("target"), F.col("rows").alias("rows"), F.col(t).alias("positives"))
               for t in ("popular", "explicit")]
    rate = F.col("positives") / F.col("rows")
    return (counts.select(F.inline(F.array(*entries)))
            .withColumn("positive_rate", rate)
            .withColumn("majority_rate", F.greatest(rate, 1 - rate)))
