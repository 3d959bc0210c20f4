"""Readers for the raw input tables, stored as Parquet in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from crewledger.schemas import RAW_TABLE_SCHEMAS


def get_raw_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table's file or folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[table_name]).parquet(
        get_raw_path(data_dir, table_name)
    )


def read_raw_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several raw tables and return them in the order given."""
    return [read_raw_table(spark, data_dir, table_name) for table_name in table_names]
