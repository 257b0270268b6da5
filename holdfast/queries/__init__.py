"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame as of ``REPORTING_TIME``. Queries
that run a job use a fresh warehouse in the shared scratch directory and return the job's output,
so they are isolated from published data and from each other.

The ``sql`` directory contains plain SQL equivalents wherever a query can be expressed in SQL.
"""
