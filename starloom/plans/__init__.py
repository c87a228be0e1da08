"""Jobs for the two warehouses, composed from the generic operators.

A job is a function ``(spark, data_dir)`` that reads raw tables from ``data_dir`` and returns a
DataFrame. Jobs that write tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directories hold DuckDB reference queries for many of the jobs,
which the tests use to verify their results.
"""
