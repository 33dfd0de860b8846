"""Entry points for all reports and jobs, each taking a Spark session and an input directory.

The directory contains ``<table>.parquet`` for the tables in :mod:`basketindex.sources.inputs`.
Jobs that persist output write to a new directory under ``spark.checkpoint.dir``. To set the output
path, call :mod:`basketindex.plans` or :mod:`basketindex.streaming` directly.

A ``.sql`` file next to a query is an independent reference implementation in DuckDB SQL. The tests
compare their results.
"""
