"""Test helpers for building small DataFrames and comparing results."""

import os
from collections import Counter
from datetime import datetime
from math import isclose

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.schemas import RAW_TABLE_SCHEMAS


def get_sample_dir(scale: str = "sf0.01") -> str:
    """Return the directory of the sample tables for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(schema: StructType | str, rows) -> DataFrame:
    """Build a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(_to_tuples(df.select(*columns or "*").toArrow()))


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    found = collect_multiset(df)
    expected = Counter(expected)
    assert (
        found == expected
    ), f"unexpected {found - expected}, missing {expected - found}"


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted plan. ``explain`` output can't be captured reliably while other threads run."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same rows, ignoring order and floating-point error."""
    assert found.column_names == expected.column_names
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows for {expected.num_rows}"
    found_rows, expected_rows = (
        sorted(_to_tuples(table), key=_sort_key) for table in (found, expected)
    )
    for row, expected_row in zip(found_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} in place of {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    """Convert rows to tuples, normalising timezone-aware timestamps to naive UTC."""

    def to_naive_utc(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.replace(tzinfo=None) - value.utcoffset()
        return value

    return list(
        zip(*(map(to_naive_utc, column.to_pylist()) for column in table.columns))
    )


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 4) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
