"""Predefined queries.

Each takes a SparkSession and ``sf_dir``, a directory of ``<name>.parquet`` tables, and returns a DataFrame.
Queries that run a job give it a new output directory under ``spark.checkpoint.dir``. Those expressible in SQL
have a DuckDB reference implementation in an adjacent ``<query>.sql``, and the tests compare the two results.
"""
