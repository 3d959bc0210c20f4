"""Erase former employees' PII (names and email addresses) from all table versions.

Masking is not enough while time travel can still reach the values, so erasure rewrites every
version into a new warehouse. The library only deletes files it has just created, so removing a
production warehouse's old directory is left to its owner.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from crewledger.operators.joins import lookup_join
from crewledger.parallel import run_concurrently
from crewledger.plans.governance import PII_MASK
from crewledger.plans.snapshots import load_snapshots
from crewledger.schemas import EMPLOYEE_COLUMNS
from crewledger.sources import files
from crewledger.sources.raw import read_raw_table
from crewledger.sources.scratch import materialize, get_checkpoint_dir
from crewledger.sources.versioned import VersionedTable
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.ingest import EMPLOYEE_FEED_TABLE

EMPLOYEES_TABLE = "bronze.employees"


def read_all_versions(table: VersionedTable) -> DataFrame:
    """Return the union of all versions of a table, with a ``version`` column."""
    version_dfs = (
        table.read(version.number).withColumn(
            "version", lit(version.number).cast("bigint")
        )
        for version in table.history()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), version_dfs)


def find_leavers(employees_table: VersionedTable, updates: DataFrame) -> DataFrame:
    """Return ids found in an earlier version but not in the latest one or any update after it."""
    all_ids = (
        read_all_versions(employees_table).select("employee_id").dropna().distinct()
    )
    recent_updates = updates.filter(
        col("landed_at").cast("date") > lit(employees_table.version().dated)
    )
    active_ids = (
        employees_table.read()
        .select("employee_id")
        .union(recent_updates.select("employee_id"))
        .distinct()
    )
    return all_ids.join(active_ids, "employee_id", "anti")


def erase(rows: DataFrame, leavers: DataFrame) -> DataFrame:
    """Set the leavers' PII columns to null and flag their rows as ``erased``."""
    flagged_df = lookup_join(
        rows, leavers.withColumn("_left", lit(True)), ["employee_id"]
    )
    is_retained = isnull("_left")
    is_erased = (
        ~is_retained | col("erased") if "erased" in rows.columns else ~is_retained
    )
    redacted_cols = {name: when(is_retained, col(name)) for name in PII_MASK.columns}
    return flagged_df.withColumns(redacted_cols | {"erased": is_erased}).drop("_left")


def copy_without_leavers(source: Warehouse, target: Warehouse) -> None:
    """Copy the employee table and its feed to an empty warehouse, erasing the leavers' PII."""
    leavers = materialize(
        find_leavers(
            source.table(EMPLOYEES_TABLE), source.table(EMPLOYEE_FEED_TABLE).read()
        )
    )
    copy_tasks = (
        partial(
            source.table(name).copy_to,
            target.table(name),
            partial(erase, leavers=leavers),
        )
        for name in (EMPLOYEES_TABLE, EMPLOYEE_FEED_TABLE)
    )
    run_concurrently(source.spark, *copy_tasks)


def leaver_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored employee version and update after erasing the leavers' PII.

    The exports and the feed are first loaded in full into a temporary warehouse, which is deleted
    once the erased copy is complete. Version numbers and row counts are preserved.
    """
    target = Warehouse.scratch(spark)
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as root:
        source = Warehouse(spark, root)
        source.table(EMPLOYEES_TABLE).overwrite(
            read_raw_table(spark, data_dir, "employees")
        )
        load_snapshots(
            source.table(EMPLOYEES_TABLE),
            read_raw_table(spark, data_dir, "employee_snapshots"),
        )
        source.table(EMPLOYEE_FEED_TABLE).append(
            read_raw_table(spark, data_dir, "employee_updates")
        )
        copy_without_leavers(source, target)
    versions = read_all_versions(target.table(EMPLOYEES_TABLE))
    updates = target.table(EMPLOYEE_FEED_TABLE).read()
    combined_df = versions.unionByName(updates, allowMissingColumns=True)
    return combined_df.select("version", "arrival_id", *EMPLOYEE_COLUMNS, "erased")
