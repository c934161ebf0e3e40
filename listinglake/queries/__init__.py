"""Predefined queries that run each job or report on the stored tables with default settings.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
work folder under ``spark.checkpoint.dir`` and read their result back from that output.
``sql/`` contains independent DuckDB reference implementations for the tests.
"""
