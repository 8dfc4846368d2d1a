"""Catalogue jobs: inspect, clean, export and profile the training catalogue."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.operators import cleaning, ordering, stats
from tunecast.session import run_folder
from tunecast.sources import files, schemas
from tunecast.sources.tables import read_table

# Order that numbers clean rows for the position split: id, then the model columns.
POSITION_ORDER = ("id", "popularity", "year", "acousticness", "energy", "loudness")
# Order of the preview: every catalogue column in table order.
PREVIEW_ORDER = tuple(f.name for f in schemas.CLEAN_CATALOGUE.fields)
PREVIEW_COLUMNS = ("id", "name", "year", "popularity", "explicit", "valence", "acousticness", "danceability")
POPULAR_THRESHOLD = 30


def raw_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_catalogue")


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue: normalized, cast, and complete in every column."""
    return cleaning.clean_catalogue(raw_catalogue(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """label (popularity) and the four model features of every clean row."""
    return cleaning.model_table(clean_catalogue(spark, data_dir))


def catalogue_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and each column's position, name and type, of the raw catalogue."""
    return cleaning.table_shape(raw_catalogue(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue with every kind of missing value turned into null."""
    return cleaning.blank_to_null(raw_catalogue(spark, data_dir))


def cast_catalogue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized catalogue with the text-number columns cast to int or double."""
    return cleaning.cast_text_numbers(blank_to_null(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue: rows complete in every column after casting."""
    return clean_catalogue(spark, data_dir)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue with exact repeats removed."""
    return cleaning.drop_duplicate_rows(clean_catalogue(spark, data_dir))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen numeric study columns of the clean catalogue."""
    return cleaning.numeric_columns(clean_catalogue(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning, in one pass."""
    return cleaning.cleaning_audit(raw_catalogue(spark, data_dir))


def catalogue_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalogue as headered CSV, then read it back with its own schema."""
    path = run_folder(spark, "catalogue_csv") + "/catalogue"
    files.write_csv(raw_catalogue(spark, data_dir), path)
    return files.read_csv(spark, path, schemas.TRACK_CATALOGUE)


def write_model_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Whole cleaning job: write the model table as headered CSV and the cleaning audit.

    Returns the run folder, holding ``model_table/`` (CSV) and ``audit/`` (JSON).
    """
    folder = folder or run_folder(spark, "model_table")
    raw = raw_catalogue(spark, data_dir)
    cleaning.cleaning_audit(raw).coalesce(1).write.mode("errorifexists").json(f"{folder}/audit")
    files.write_csv(cleaning.model_table(cleaning.clean_catalogue(raw)), f"{folder}/model_table")
    return folder


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table as written to CSV, read back by header names."""
    folder = write_model_table(spark, data_dir)
    return files.read_csv(spark, f"{folder}/model_table", schemas.MODEL_TABLE, multi_line=False)


def model_table_positional_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written model table read by field position, every field as a double."""
    folder = write_model_table(spark, data_dir)
    return files.read_csv(spark, f"{folder}/model_table", schemas.MODEL_TABLE_POSITIONAL,
                          check_header=False, multi_line=False)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the numeric study columns."""
    return stats.correlation_matrix(numeric_columns(spark, data_dir))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns ranked by absolute correlation with popularity."""
    return stats.rank_features(numeric_columns(spark, data_dir))


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four columns most correlated with popularity."""
    return stats.select_top_features(numeric_columns(spark, data_dir), k=4)


def catalogue_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of each numeric study column."""
    return stats.describe_columns(numeric_columns(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the label and each model feature."""
    return stats.approx_quantiles(model_table(spark, data_dir), ["label", *cleaning.MODEL_FEATURES])


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the popular and explicit targets."""
    return stats.label_balance(clean_catalogue(spark, data_dir), POPULAR_THRESHOLD)


def first_rows(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The first n clean rows ordered by every column in table order."""
    return ordering.first_rows(clean_catalogue(spark, data_dir), PREVIEW_ORDER, n, PREVIEW_COLUMNS)


def position_split_table(clean: DataFrame) -> DataFrame:
    """Model-table rows with their position and 'train' / 'test' split (two thirds train)."""
    numbered = ordering.position_split(clean.select(*POSITION_ORDER), POSITION_ORDER)
    return numbered.select("position", "split", F.col("popularity").alias("label"), *cleaning.MODEL_FEATURES)


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position split of the model table."""
    return position_split_table(clean_catalogue(spark, data_dir))


def hash_split_table(clean: DataFrame) -> DataFrame:
    """Clean rows with the reproducible 70/30 hash split of their id."""
    return ordering.hash_split(clean, key="id", seed="42", train_percent=70)


def split_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, popularity and split of every clean row."""
    return hash_split_table(clean_catalogue(spark, data_dir)).select("id", "popularity", "split")


def popular_label(label: str = "label", threshold: int = POPULAR_THRESHOLD):
    """1.0 when the label is strictly above the threshold, else 0.0."""
    return F.when(F.col(label) > threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def binarize_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """label and the binary popular label of every model-table row."""
    return model_table(spark, data_dir).select("label", popular_label().alias("popular"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """label and the ordered feature vector of every model-table row, as an array."""
    table = model_table(spark, data_dir)
    assembled = VectorAssembler(inputCols=list(cleaning.MODEL_FEATURES), outputCol="vec").transform(table)
    return assembled.select("label", vector_to_array("vec").alias("features"))


def conflicting_catalogue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids of the clean catalogue that carry more than one popularity value.

    Such ids were scraped at different times; every row still trains the models,
    so this report shows how much of the label noise comes from re-scraped tracks.
    One row per id: rows, distinct popularity values, lowest and highest popularity.
    """
    return (clean_catalogue(spark, data_dir).groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("popularity").alias("popularities"),
                 F.min("popularity").alias("min_popularity"), F.max("popularity").alias("max_popularity"))
            .where(F.col("popularities") > 1))
