"""Entry points that run each job and report against a directory of Parquet tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans never modify
``data_dir``: those that write use a new store in the shared scratch directory and
read their result back from it. The ``*_sql`` modules provide equivalent DuckDB queries
as an independent reference for the tests.
"""
