"""A bronze, silver and gold warehouse for staff and pay data, on plain PySpark and Parquet."""

__version__ = "0.1.0"
