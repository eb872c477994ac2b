"""Predefined jobs on the standard feature store tables, each a function of (spark, data_dir).

``data_dir`` contains one ``<table>.parquet`` per table. Job output is written to a new directory
under ``spark.checkpoint.dir``. Constants named ``..._SQL`` define the equivalent DuckDB query over
views of the tables; the tests compare the two results.
"""
