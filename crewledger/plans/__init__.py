"""Batch jobs and reports for the warehouse.

Each module defines functions on DataFrames or on a ``Warehouse``, followed by job entry points that
take ``(spark, data_dir)`` and run them on a folder of raw tables. A matching ``*_sql`` module
provides the DuckDB reference queries that the tests compare against.
"""
