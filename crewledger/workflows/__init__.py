"""Warehouse-wide workflows: the full pipeline run, table maintenance and recovery drills."""
