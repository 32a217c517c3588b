"""Predefined jobs that run on a directory of Parquet tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write files also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference
queries for the corresponding job module, which the tests use to verify the jobs' results.
"""
