"""The main model: least squares of popularity on four features, and its ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.models.regression import LinearFit, coefficient_tests, fit_least_squares, with_prediction_range
from tunecast.models import studies
from tunecast.operators import cleaning, stats
from tunecast.plans.catalogue import POPULAR_THRESHOLD, clean_catalogue, hash_split_table, model_table
from tunecast.models.store import load_or_fit
from tunecast.sources.tables import table_path


def fit_popularity_model(spark: SparkSession, data_dir: str, store: bool = True) -> LinearFit:
    """The popularity model of the current catalogue: loaded from the model store, or
    fitted on the model table and stored there for the scoring jobs."""
    def fit() -> LinearFit:
        return fit_least_squares(model_table(spark, data_dir), "label", cleaning.MODEL_FEATURES)

    if not store:
        return fit()
    return load_or_fit(
        spark, "popularity_ols", {"features": list(cleaning.MODEL_FEATURES)},
        [table_path(data_dir, "track_catalogue")], fit,
        save=lambda m, path: m.save(spark, path), load=lambda path: LinearFit.load(spark, path))


def fit_popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows: intercept, the four weights, and the in-sample MAE."""
    return fit_popularity_model(spark, data_dir).terms_frame(spark)


def catalogue_prediction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean catalogue track with its prediction, range and message."""
    fit = fit_popularity_model(spark, data_dir)
    clean = clean_catalogue(spark, data_dir)
    return with_prediction_range(clean, fit).select(
        "id", "name", F.col("popularity").alias("label"), "prediction", "lower", "upper", "message"
    )


def prediction_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many model-table rows fall inside their own prediction range."""
    fit = fit_popularity_model(spark, data_dir)
    scored = model_table(spark, data_dir).withColumn("prediction", fit.score())
    inside = (F.col("label") >= F.col("prediction") - F.lit(fit.mae)) & (
        F.col("label") <= F.col("prediction") + F.lit(fit.mae))
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(inside).alias("covered")).select(
        "rows", "covered", (F.col("covered") / F.col("rows")).alias("coverage"), F.lit(fit.mae).alias("mae")
    )


def confusion_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """tp, fp, tn, fn, accuracy and the ROC AUC of hard 0/1 predictions, in one pass."""
    a, p = F.col(actual) == 1, F.col(predicted) == 1
    counts = df.agg(
        F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
        F.count_if(~a & ~p).alias("tn"), F.count_if(a & ~p).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    rows = tp + fp + tn + fn
    auc = (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2
    return counts.select("tp", "fp", "tn", "fn", F.try_divide(tp + tn, rows).alias("accuracy"),
                         auc.cast("double").alias("auc"))


def threshold_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression used as a popular / not-popular classifier, scored on all rows."""
    fit = fit_popularity_model(spark, data_dir)
    scored = model_table(spark, data_dir).select(
        (F.col("label") > POPULAR_THRESHOLD).cast("int").alias("actual"),
        (fit.score() > POPULAR_THRESHOLD).cast("int").alias("predicted"),
    )
    return confusion_metrics(scored)


def popularity_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the popularity model with standard errors, t statistics and p-values,
    to show which of the four features carry the prediction."""
    return coefficient_tests(model_table(spark, data_dir), "label", cleaning.MODEL_FEATURES)


def popularity_residuals_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the linear model over- or under-predicts: per release decade of the model
    table, rows, mean residual (label - prediction), its sample standard deviation and
    the mean absolute residual."""
    fit = fit_popularity_model(spark, data_dir)
    scored = model_table(spark, data_dir).select(
        ((F.col("year") / 10).cast("int") * 10).alias("decade"), (F.col("label") - fit.score()).alias("residual"))
    return scored.groupBy("decade").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("stddev_residual"), F.avg(F.abs("residual")).alias("mean_abs_residual"))


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the promised range hold a year ahead? Each year's tracks predicted by the model of all earlier years."""
    return studies.popularity_backtest(model_table(spark, data_dir), "label", cleaning.MODEL_FEATURES)


def feature_count_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on unseen tracks as features are added in order of their correlation with popularity."""
    clean = clean_catalogue(spark, data_dir)
    ranked = [c for c, corr in stats.ranked_features(clean) if c != cleaning.TARGET and corr is not None]
    return studies.feature_count_errors(hash_split_table(clean), cleaning.TARGET, ranked)
