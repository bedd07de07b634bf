"""Entry points for every job and analysis, called as `query(spark, data_dir)` on the bank's four input tables.

`data_dir` is read-only. Jobs write their output to a new location under `spark.checkpoint.dir`. Where a query
can be expressed in plain SQL, a matching `*_SQL` constant provides a DuckDB version for independent validation.
"""
