"""Whole jobs. Each takes ``(spark, data_dir)``, reads the landed tables under
``data_dir`` with declared schemas, and returns its result as a DataFrame.
Jobs that must produce files write them under the session's shared work folder
(``spark.checkpoint.dir``) in a fresh run folder and return what they wrote.
"""
