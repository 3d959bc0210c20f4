"""Schema inference, drift detection, ingestion and duplicate detection for office CSV uploads."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructField, StructType

from crewledger.functions.text import (
    read_bare_date,
    read_date,
    read_integer,
    read_number,
    read_time,
)
from crewledger.functions.times import seconds_between
from crewledger.operators.joins import lookup_join
from crewledger.schemas import EMPLOYEE_COLUMNS, SALARY_COLUMNS
from crewledger.sources.raw import read_raw_table
from crewledger.sources.routing import Route, get_quarantine_name, write_split
from crewledger.sources.scratch import materialize
from crewledger.sources.uploads import data_lines, get_field, parse_lines, parse_headers
from crewledger.sources.warehouse import Warehouse

EXPECTED_COLUMNS = {"employees": EMPLOYEE_COLUMNS, "salaries": SALARY_COLUMNS}
FEED_SCHEMAS_TABLE = "bronze.feed_schemas"
UPLOADED_EMPLOYEES_TABLE = "bronze.uploaded_employees"

ColumnParsers = Mapping[str, Callable[[Column], Column]]

# Candidate types for schema inference, narrowest first, each with the parser that validates it.
PARSERS_BY_TYPE: ColumnParsers = {
    "bigint": read_integer,
    "double": read_number,
    "date": read_bare_date,
    "timestamp": read_time,
}
EMPLOYEE_PARSERS: ColumnParsers = {
    "employee_id": read_integer,
    "department_id": read_integer,
    "hire_date": read_date,
    "manager_id": read_integer,
}


def parse_typed_lines(files: DataFrame, feed: str, parsers: ColumnParsers) -> DataFrame:
    """Parse a feed's data lines into its expected columns.

    Columns without a parser remain strings. The ``text`` struct keeps each column's raw value.
    """
    columns = EXPECTED_COLUMNS[feed]
    raw_struct = struct(*(get_field(name).alias(name) for name in columns))
    raw_values = {name: col("text")[name] for name in columns}
    parsed_values = {name: parse(raw_values[name]) for name, parse in parsers.items()}
    return (
        data_lines(files, feed)
        .withColumn("text", raw_struct)
        .withColumns(raw_values | parsed_values)
    )


def unreadable(name: str) -> Column:
    """Return whether a ``parse_typed_lines`` column has a non-null value that failed to parse."""
    return col("text")[name].isNotNull() & col(name).isNull()


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, per feed and column of the parsed lines."""
    name, value = col("column_name"), col("value")
    exploded = lines.withColumn("column_name", explode(array_distinct("header")))
    cells = exploded.withColumn("value", get_field(name))
    non_null_count = count(value)
    candidate_types = (
        when((non_null_count > 0) & (count(parse(value)) == non_null_count), type_name)
        for type_name, parse in PARSERS_BY_TYPE.items()
    )
    return cells.groupBy("feed", name).agg(
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        count_if("is_header").alias("file_count"),
        non_null_count.alias("value_count"),
        (count("fields") - non_null_count).alias("null_count"),
    )


def load_feed_schema(warehouse: Warehouse, feed: str) -> StructType:
    """Load the most recently inferred schema for a feed, with fields sorted by name."""
    columns = warehouse.table(FEED_SCHEMAS_TABLE).read().filter(col("feed") == feed)
    column_types = sorted(columns.select("column_name", "inferred_type").collect())
    return StructType(
        [
            StructField(name, DataType.fromDDL(type_name))
            for name, type_name in column_types
        ]
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's expected columns, and report the file size."""
    expected_by_feed = (
        when(col("feed") == feed, lit(list(columns)))
        for feed, columns in EXPECTED_COLUMNS.items()
    )
    expected = coalesce(*expected_by_feed, array())
    header = col("header")
    status = (
        when(header.isNull(), "empty")
        .when(header == expected, "same")
        .when(sort_array(header) == sort_array(expected), "reordered")
        .otherwise("changed")
    )

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    data_line_count = greatest(array_size(array_remove("lines", "")) - 1, lit(0))
    return parse_headers(files).select(
        "file_path",
        "feed",
        status.alias("status"),
        format_difference(header, expected).alias("added_columns"),
        format_difference(expected, header).alias("missing_columns"),
        data_line_count.cast("bigint").alias("data_lines"),
        zeroifnull(octet_length("csv_text")).cast("bigint").alias("size_bytes"),
    )


def load_employee_uploads(warehouse: Warehouse, files: DataFrame) -> None:
    """Write valid employee upload lines to bronze and quarantine the rest with their raw text."""
    status = (
        when(col("fields").isNull(), "malformed")
        .when(reduce(or_, map(unreadable, EMPLOYEE_PARSERS)), "bad_value")
        .otherwise("ok")
    )
    columns = ["file_path", "line_no", "status", *EMPLOYEE_COLUMNS]
    lines = parse_typed_lines(files, "employees", EMPLOYEE_PARSERS).withColumn(
        "status", status
    )
    write_split(
        lines.select(*columns, "line"),
        col("status") != "ok",
        Route(warehouse.table(UPLOADED_EMPLOYEES_TABLE), columns),
        Route(
            warehouse.table(get_quarantine_name(UPLOADED_EMPLOYEES_TABLE)),
            [*columns, "line"],
        ),
        overwrite=True,
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return each duplicate file with the original's path and the delay since the original landed.

    File contents are read once, and only their SHA-256 digests are shuffled.
    """
    content_keys = ["feed", "digest"]
    arrival_order = struct("landed_at", "file_path")
    digests = materialize(
        files.filter(col("csv_text") != "").select(
            "file_path",
            "feed",
            "landed_at",
            unhex(sha2("csv_text", 256)).alias("digest"),
        )
    )
    originals = (
        digests.groupBy(*content_keys)
        .agg(F.min(arrival_order).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        lookup_join(digests, originals, content_keys, "inner")
        .filter(arrival_order != col("original"))
        .select(
            "file_path",
            "feed",
            col("original.file_path").alias("original_path"),
            seconds_between(col("original.landed_at"), col("landed_at")).alias(
                "delay_seconds"
            ),
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's column types from all its files and store them for later runs.

    All values are scanned, because sampling could miss a value that breaks a load. Each column gets
    the narrowest of bigint, double, date, timestamp and string that fits all its values.
    """
    table = Warehouse.scratch(spark).table(FEED_SCHEMAS_TABLE)
    table.overwrite(
        infer_column_types(
            parse_lines(read_raw_table(spark, data_dir, "landing_files"))
        )
    )
    return table.read()


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's size and any added, missing or reordered columns.

    Use this to detect an office's format change before the affected columns are loaded as nulls.
    """
    return detect_header_drift(read_raw_table(spark, data_dir, "landing_files"))


def csv_employee_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the employee uploads and return all data lines as typed rows, valid or quarantined.

    Fields are mapped using each file's own header. ``status`` is ``ok``, ``bad_value`` (an
    unparseable ID or date) or ``malformed``. ``line_no`` lets the sender locate the source line.
    """
    warehouse = Warehouse.scratch(spark)
    load_employee_uploads(warehouse, read_raw_table(spark, data_dir, "landing_files"))
    quarantined = warehouse.table(get_quarantine_name(UPLOADED_EMPLOYEES_TABLE)).read()
    return (
        warehouse.table(UPLOADED_EMPLOYEES_TABLE)
        .read()
        .unionByName(quarantined.drop("line"))
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files re-uploaded under a new path, which path-based tracking would ingest twice.

    Duplicates have the same feed and identical content. The earliest to land is the original.
    """
    return find_duplicate_files(read_raw_table(spark, data_dir, "landing_files"))
