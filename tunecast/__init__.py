"""tunecast: music-popularity analytics on Apache Spark.

The package cleans and profiles a track catalogue, ranks features by correlation,
trains regression and classification models with Spark ML, turns landed feeds of
new album releases into per-track feature rows, and scores them in batch or with
Structured Streaming as a popularity range of prediction plus or minus the mean
absolute error.

Layout:
    sources     declared schemas, table readers, CSV and line-file writers
    functions   column expressions (text clean-up, number parsing, formatting)
    operators   DataFrame -> DataFrame building blocks
    models      model fitting and evaluation on Spark ML or Spark aggregates
    plans       whole jobs taking (spark, data_dir) and returning a DataFrame
    streaming   Structured Streaming jobs with checkpointed, restartable sinks
"""

__version__ = "0.1.0"
