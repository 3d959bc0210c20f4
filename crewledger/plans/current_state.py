"""Current employee state (SCD Type 1): the full export with the update feed upserted into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from crewledger.operators.changes import align_by_key, upsert
from crewledger.operators.joins import union_with_label
from crewledger.operators.key_ranges import KeyRanges
from crewledger.operators.keys import latest_per_key, consistent_rows, rejected_rows
from crewledger.parallel import run_concurrently
from crewledger.schemas import ARRIVAL_ORDER, EMPLOYEE_COLUMNS
from crewledger.sources.raw import read_raw_tables
from crewledger.sources.routing import get_quarantine_name
from crewledger.sources.warehouse import Warehouse

CURRENT_EMPLOYEES_TABLE = "silver.employees_current"


def deduplicate_employees(export_df: DataFrame) -> DataFrame:
    """Return one row per employee, excluding null ids and employees with conflicting rows."""
    return consistent_rows(export_df.select(*EMPLOYEE_COLUMNS), ["employee_id"])


def latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest record for each employee, by arrival order."""
    keyed_df = updates_df.filter(col("employee_id").isNotNull())
    records_df = keyed_df.select(*ARRIVAL_ORDER, *EMPLOYEE_COLUMNS)
    return latest_per_key(records_df, ["employee_id"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )


def quarantine_invalid_rows(
    warehouse: Warehouse, table_name: str, export_df: DataFrame, updates_df: DataFrame
) -> None:
    """Overwrite the table's quarantine with rows that have a null id and conflicting export rows."""
    null_key_df = updates_df.filter(col("employee_id").isNull())
    invalid_dfs = {
        "export": rejected_rows(export_df.select(*EMPLOYEE_COLUMNS), ["employee_id"]),
        "update": null_key_df.select(
            *EMPLOYEE_COLUMNS, lit("null_key").alias("reason")
        ),
    }
    warehouse.table(get_quarantine_name(table_name)).overwrite(
        union_with_label(invalid_dfs, "origin")
    )


class CurrentEmployees:
    """The current-state table. An upsert reads and rewrites only the affected key ranges."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(CURRENT_EMPLOYEES_TABLE)
        self.ranges = KeyRanges(self.table, "employee_id")

    def start(self, export_df: DataFrame) -> None:
        """Overwrite the table with the deduplicated employees from the export."""
        initial_outcome = {"outcome": lit("unchanged"), "outcome_version": lit(0)}
        employees_df = deduplicate_employees(export_df).withColumns(initial_outcome)
        self.table.publish(
            employees_df.schema, self.ranges.stage(employees_df), overwrite=True
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Update existing employees and insert new ones in a single atomic commit."""
        version = self.table.version()
        affected_folders = self.ranges.holding(updates_df, version.folders)
        existing_df = self.table.read_folders(affected_folders, version.schema).select(
            *EMPLOYEE_COLUMNS
        )
        merged_df = upsert(existing_df, latest_updates(updates_df), ["employee_id"])
        merged_df = merged_df.withColumn("outcome_version", lit(version.number + 1))
        self.table.publish(
            merged_df.schema, self.ranges.stage(merged_df), replacing=affected_folders
        )

    def read(self) -> DataFrame:
        """Return all employees with their ``outcome`` from the most recent upsert."""
        version_number = self.table.version().number
        is_current_version = col("outcome_version") == version_number
        outcome = when(is_current_version, col("outcome")).otherwise("unchanged")
        return self.table.read(version_number).select(
            *EMPLOYEE_COLUMNS, outcome.alias("outcome")
        )


def reconcile(feed_state_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return the employees that differ between the feed state and the export, and in which columns."""
    feed_row = col("before")
    export_row = col("after")
    finding = (
        when(export_row.isNull(), "only_in_feed")
        .when(feed_row.isNull(), "only_in_export")
        .otherwise("different")
    )
    compared_columns = (name for name in EMPLOYEE_COLUMNS if name != "employee_id")
    differing_columns = (
        when(~feed_row[name].eqNullSafe(export_row[name]), name)
        for name in compared_columns
    )
    aligned_df = align_by_key(
        feed_state_df.select(*export_df.columns), export_df, ["employee_id"]
    )
    return aligned_df.filter(~feed_row.eqNullSafe(export_row)).select(
        "employee_id",
        finding.alias("finding"),
        when(finding == "different", concat_ws(",", *differing_columns)).alias(
            "differing_columns"
        ),
    )


def employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into the current-state table and return each row with its outcome.

    Intended for consumers that need no history: an employee's latest update replaces their whole
    record, and the outcome is ``inserted``, ``updated`` or ``unchanged``.
    """
    export_df, updates_df = read_raw_tables(
        spark, data_dir, "employees", "employee_updates"
    )
    warehouse = Warehouse.scratch(spark)
    current_employees = CurrentEmployees(warehouse)
    run_concurrently(
        spark,
        lambda: current_employees.start(export_df),
        lambda: quarantine_invalid_rows(
            warehouse, CURRENT_EMPLOYEES_TABLE, export_df, updates_df
        ),
    )
    current_employees.upsert(updates_df)
    return current_employees.read()


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed state with the latest snapshot to find missed changes and terminations.

    The feed never reports terminations and can drop rows. Each mismatched employee is labelled
    ``only_in_feed``, ``only_in_export`` or ``different``, the last with the differing columns.
    """
    initial_export_df, updates_df, snapshots_df = read_raw_tables(
        spark, data_dir, "employees", "employee_updates", "employee_snapshots"
    )
    latest_snapshot_date = lit(snapshots_df.agg(F.max("snapshot_date")).first()[0])
    landed_updates_df = updates_df.filter(
        col("landed_at").cast("date") <= latest_snapshot_date
    )
    feed_state_df = upsert(
        deduplicate_employees(initial_export_df),
        latest_updates(landed_updates_df),
        ["employee_id"],
    )
    latest_snapshot_df = snapshots_df.filter(
        col("snapshot_date") == latest_snapshot_date
    )
    return reconcile(feed_state_df, deduplicate_employees(latest_snapshot_df))
