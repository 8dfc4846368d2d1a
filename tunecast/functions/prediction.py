"""Scoring expressions for a linear model and the printable popularity range."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Template of the scorer's output line: name, a tab, then the range to six decimals.
MESSAGE_TEMPLATE = "%s\t > Predicted popularity: [%.6f - %.6f]"


def linear_score(intercept: float, weights: Mapping[str, float]) -> Column:
    """intercept + sum of weight * feature, with the fitted values as literals.

    Literals keep the expression inside whole-stage code generation; no model
    object or UDF is shipped to the executors.
    """
    expr = F.lit(float(intercept))
    for name, w in weights.items():
        expr = expr + F.lit(float(w)) * F.col(name).cast("double")
    return expr


def prediction_range(prediction: Column, mae: float) -> tuple[Column, Column]:
    """prediction - mae and prediction + mae, with no clamp to the 0..100 scale."""
    return prediction - F.lit(float(mae)), prediction + F.lit(float(mae))


def format_prediction(name: Column, lower: Column, upper: Column) -> Column:
    """``name<TAB> > Predicted popularity: [lower - upper]`` with six decimals; a missing name is left empty."""
    return F.format_string(MESSAGE_TEMPLATE, F.coalesce(name, F.lit("")), lower, upper)
