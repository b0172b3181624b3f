"""Batch jobs. Each reads a data directory, writes any output datasets and returns its main result.

A job is called as ``job(spark, data_dir, ...)``. Jobs that write output also take ``output_dir``
and write to their own subdirectories of it; it defaults to a new directory under
``spark.checkpoint.dir``. Each package's ``sql`` module provides DuckDB reference queries for the
exact results, which the tests compare against the Spark output.
"""
