"""Batch jobs, grouped by domain.

Every job is a function that takes a Spark session and a data folder and returns a DataFrame. Jobs that write files
also take ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. A ``.sql``
file next to a job contains an equivalent DuckDB query, which the tests use to validate the job's output.
"""
