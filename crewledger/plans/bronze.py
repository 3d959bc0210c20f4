"""Bronze layer: raw export ingestion with lineage columns and employment type validation."""

from functools import partial
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
    zeroifnull,
)

from crewledger.operators.joins import lookup_join, union_with_label
from crewledger.operators.rules import Rules, broken_rules
from crewledger.parallel import run_concurrently
from crewledger.schemas import RAW_TABLE_SCHEMAS
from crewledger.sources.csv_files import read_csv, write_csv
from crewledger.sources.raw import read_raw_table
from crewledger.sources.routing import Route, get_quarantine_name, write_split
from crewledger.sources.scratch import create_scratch_folder
from crewledger.sources.warehouse import Warehouse

EXPORTS = ("employees", "salaries", "departments")
# The only employment types that the warehouse accepts.
EMPLOYMENT_TYPES = ("full_time", "part_time", "contract")

DELIVERIES_TABLE = "bronze.employee_deliveries"


def employee_rules() -> Rules:
    """Return the validation rules an employee row must satisfy to be stored."""
    return {"valid_employment_type": col("employment_type").isin(*EMPLOYMENT_TYPES)}


def with_lineage(df: DataFrame, source_file: Column) -> DataFrame:
    """Add the ingestion timestamp, which is the same for all rows, and the source file."""
    return df.withColumns(
        {"_ingested_at": current_timestamp(), "_source_file": source_file}
    )


def load_export(
    warehouse: Warehouse, export: str, path: str, *, multi_line: bool = True
) -> None:
    """Overwrite ``bronze.<export>`` from a file or folder, read as CSV unless named ``*.parquet``.

    Employee rows that fail validation overwrite the quarantine table instead, in the same pass.
    """
    table_name = f"bronze.{export}"
    source_file = basename(path.rstrip("/"))
    if source_file.endswith(".parquet"):
        df = warehouse.spark.read.schema(RAW_TABLE_SCHEMAS[export]).parquet(path)
    else:
        df = read_csv(
            warehouse.spark, path, RAW_TABLE_SCHEMAS[export], multi_line=multi_line
        )
    df = with_lineage(df, lit(source_file))
    if export == "employees":
        checked_df = df.withColumn("broken_rules", broken_rules(employee_rules()))
        write_split(
            checked_df,
            col("broken_rules").isNotNull(),
            Route(warehouse.table(table_name), df.columns),
            Route(warehouse.table(get_quarantine_name(table_name)), checked_df.columns),
            overwrite=True,
        )
    else:
        warehouse.table(table_name).overwrite(df)
    warehouse.register(table_name)


def compare_inferred_types(spark: SparkSession, export: str, path: str) -> DataFrame:
    """Return the inferred type, declared type and completeness of each column in a CSV export.

    One malformed value makes Spark infer a whole column as string, so loads use explicit schemas.
    """
    df = read_csv(spark, path)
    declared_types = {
        field.name: field.dataType.simpleString() for field in RAW_TABLE_SCHEMAS[export]
    }
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(inferred_type).alias("inferred_type"),
            lit(declared_types.get(name)).cast("string").alias("declared_type"),
            count("*").alias("row_count"),
            count(f"`{name}`").alias("value_count"),
        )
        for name, inferred_type in df.dtypes
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def validate_deliveries(updates_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the row count, violation count and ``accepted`` flag for each ``source_file``."""
    return (
        updates_df.groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            count(broken_rules(rules)).alias("violations"),
        )
        .withColumn("accepted", col("violations") == 0)
    )


def append_deliveries(
    warehouse: Warehouse, updates_df: DataFrame, rules: Rules
) -> None:
    """Append each delivery in full, or quarantine it in full if any row fails validation.

    Idempotent: reprocessing a delivery is a no-op, unless it was rejected and has been corrected.
    """
    table = warehouse.table(DELIVERIES_TABLE)
    quarantine_table = warehouse.table(get_quarantine_name(DELIVERIES_TABLE))
    validation_df = validate_deliveries(updates_df, rules).select(
        "source_file", "accepted"
    )
    if table.latest():
        loaded_files_df = table.read().select("source_file").distinct()
        validation_df = validation_df.join(loaded_files_df, "source_file", "anti")
    if quarantine_table.latest():
        rejected_files_df = quarantine_table.read().select(
            "source_file", lit(False).alias("accepted")
        )
        validation_df = validation_df.join(
            rejected_files_df.distinct(), ["source_file", "accepted"], "anti"
        )
    write_split(
        lookup_join(updates_df, validation_df, ["source_file"], "inner"),
        ~col("accepted"),
        Route(table, updates_df.columns),
        Route(quarantine_table, updates_df.columns),
    )


def _export_to_csv(spark: SparkSession, data_dir: str, export: str) -> str:
    path = f"{create_scratch_folder(spark)}/{export}.csv"
    write_csv(read_raw_table(spark, data_dir, export), path)
    return path


def _load_from_raw(spark: SparkSession, data_dir: str, export: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_export(warehouse, export, _export_to_csv(spark, data_dir, export))
    return warehouse.table(f"bronze.{export}").read()


def export_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inferred and declared column types of the three CSV exports.

    Returns one row per export and column. Use it to detect schema drift in a source system.
    """

    def compare_types(export: str) -> DataFrame:
        return compare_inferred_types(
            spark, export, _export_to_csv(spark, data_dir, export)
        )

    comparison_dfs = run_concurrently(
        spark, *(partial(compare_types, export) for export in EXPORTS)
    )
    return union_with_label(dict(zip(EXPORTS, comparison_dfs)), "export")


def bronze_employees_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bronze.employees`` loaded from a CSV export, less the rows with a bad employment type.

    Bronze is the record of what was delivered, so copies, null ids and odd text stay. The rejected
    rows go to ``bronze.employees_quarantine``, where they can be looked into.
    """
    return _load_from_raw(spark, data_dir, "employees")


def bronze_salaries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bronze.salaries`` loaded from a CSV export, with exact amounts and nothing left out.

    Dates and currencies stay as text, so that later layers can judge them without a reload.
    """
    return _load_from_raw(spark, data_dir, "salaries")


def bronze_departments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bronze.departments`` loaded from a CSV export.

    The list is replaced whole. A missing budget stays null, since zero would mean no posts.
    """
    return _load_from_raw(spark, data_dir, "departments")


def constrained_file_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the employee feed and return each delivery's validation result and stored row count.

    One invalid employment type makes the whole file suspect, so each delivery is all-or-nothing.
    The sender can then correct and resend it without creating duplicates.
    """
    warehouse = Warehouse.scratch(spark)
    updates_df = read_raw_table(spark, data_dir, "employee_updates")
    append_deliveries(warehouse, updates_df, employee_rules())
    stored_counts_df = (
        warehouse.table(DELIVERIES_TABLE).read().groupBy("source_file").count()
    )
    return (
        validate_deliveries(updates_df, employee_rules())
        .join(stored_counts_df, "source_file", "left")
        .withColumn("stored_rows", zeroifnull("count"))
        .drop("count")
    )
