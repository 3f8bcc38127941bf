"""Expose every job and report as a function that takes `(spark, data_dir)` and returns its result.

`data_dir` is a read-only dataset folder with one `<name>.parquet` per table (see the README). Jobs
that write use a new folder under `spark.checkpoint.dir`, work on a copy of any table they modify,
and return what they wrote.
"""
