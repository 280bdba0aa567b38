"""Built-in jobs that run on a directory of input tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write
output accept an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains equivalent DuckDB queries for many of the jobs.
"""
