"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the read-only Parquet inputs (see :mod:`stopclock.sources.dataset`). Each job
writes to a new scratch directory, and its result is read back from there. Each module has a
companion ``_sql`` module with independent DuckDB reference queries for the tests.
"""
