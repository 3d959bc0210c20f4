"""Structured Streaming jobs for the employee and salary feeds.

Each job takes a streaming DataFrame and a ``Warehouse`` and returns a ``Flow``, which can run on a
schedule or continuously. The ``(spark, data_dir)`` functions replay a recorded feed through a job.
The ``*_sql`` modules hold the equivalent DuckDB reference queries used by the tests.
"""
