"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that run a job write their
output under ``spark.checkpoint.dir`` and read it back. Queries expressible in plain SQL have a
matching ``*_SQL`` constant with the DuckDB equivalent, and the tests compare the two results.
"""
