"""Change data capture and run history for repeated refreshes, derived from the stored tables."""

from collections.abc import Mapping
from datetime import date
from functools import cache, partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from crewledger.operators.changes import COMMIT_VERSION, diff_row_counts, read_changes
from crewledger.parallel import run_concurrently
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.defaults import MERGE_DATE
from crewledger.plans.enrichment import current_pay
from crewledger.plans.snapshots import ExportDates
from crewledger.sources.csv_files import write_csv
from crewledger.sources.raw import read_raw_table
from crewledger.sources.scratch import materialize, create_scratch_folder
from crewledger.sources.versioned import VersionedTable
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.ingest import EMPLOYEE_FEED_TABLE, LIVE_SALARIES_TABLE
from crewledger.workflows.full_run import (
    ENRICHED_CHANGES_TABLE,
    FEEDS,
    Journal,
    build_batch_stages,
    export_inputs,
    build_load_stage,
    run_stages,
)

# Write mode of each table included in the run history by default.
LOAD_MODES = {
    "bronze.employees": "overwrite",
    EMPLOYEE_FEED_TABLE: "append",
    LIVE_SALARIES_TABLE: "append",
}

_RUN_HISTORY_SCHEMA = """
    table_name string, run_date date, operation string,
    row_count bigint, rows_added bigint, rows_removed bigint
"""


def build_run_history(
    warehouse: Warehouse, load_modes: Mapping[str, str] = LOAD_MODES
) -> DataFrame:
    """Return total, added and removed row counts per table and run date, including duplicates."""
    reports = [warehouse.spark.read.schema(_RUN_HISTORY_SCHEMA).parquet()]
    for name, operation in load_modes.items():
        count_changes = (
            _count_append_changes if operation == "append" else _count_overwrite_changes
        )
        previous_version = -1
        for journal in Journal.all_of(warehouse):
            if (version := journal.version_of(name)) is not None:
                counts_df = count_changes(
                    warehouse.table(name), previous_version, version
                )
                sums = (zeroifnull(F.sum(column)) for column in counts_df.columns)
                reports.append(
                    counts_df.agg(*map(lit, (name, journal.run_date, operation)), *sums)
                )
                previous_version = version
    return reduce(DataFrame.union, reports)


def _count_overwrite_changes(
    table: VersionedTable, before: int, after: int
) -> DataFrame:
    """Count row changes between two versions, ignoring lineage columns, which differ on every load."""
    new_df = table.read(after).drop("_ingested_at", "_source_file")
    old_df = (
        table.read(before).select(*new_df.columns) if before >= 0 else new_df.limit(0)
    )
    added, removed = (greatest(sign * col("_net"), lit(0)) for sign in (1, -1))
    return diff_row_counts(old_df, new_df).select(
        "_copies", added.alias("gained"), removed.alias("lost")
    )


def _count_append_changes(table: VersionedTable, before: int, after: int) -> DataFrame:
    row_counts_df = (
        table.read(after).select(*map(lit, (1, 0, 0))).toDF("held", "gained", "lost")
    )
    return row_counts_df.union(
        table.read_appended(before + 1, after).select(*map(lit, (0, 1, 0)))
    )


def _export_snapshot(snapshots: DataFrame, day: date | None) -> str:
    path = f"{create_scratch_folder(snapshots.sparkSession)}/employees.csv"
    write_csv(
        snapshots.filter(col("snapshot_date") == lit(day)).drop("snapshot_date"), path
    )
    return path


def workflow_change_capture(
    spark: SparkSession, data_dir: str, run_date: date = MERGE_DATE
) -> DataFrame:
    """Return the enriched table's change feed after a refresh from the latest employee snapshot.

    Departed employees appear as deletes and duplicate rows are tracked individually, so applying
    the feed to the old table reproduces the new one exactly.
    """
    warehouse = Warehouse.scratch(spark)
    snapshots = read_raw_table(spark, data_dir, "employee_snapshots")
    initial_paths = export_inputs(spark, data_dir, EXPORTS)
    latest_snapshot_path = _export_snapshot(
        snapshots, max(ExportDates.of(snapshots).days, default=None)
    )

    @cache
    def get_current_pay() -> DataFrame:
        return materialize(current_pay(warehouse.table("bronze.salaries").read()))

    # The second run reloads only employees and reuses the stored salaries and departments.
    for paths in (initial_paths, {"employees": latest_snapshot_path}):
        run_stages(
            build_batch_stages(warehouse, paths, run_date, pay=get_current_pay),
            Journal(warehouse, run_date),
        )
    return read_changes(warehouse.table(ENRICHED_CHANGES_TABLE), 1, 1).drop(
        COMMIT_VERSION
    )


def workflow_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per employee snapshot and report the rows each run added and removed.

    Each run overwrites the employees table and appends the records that landed in both feeds by
    its run date. A truncated export or a stalled feed shows up as an anomalous count.
    """
    warehouse = Warehouse.scratch(spark)
    snapshots = read_raw_table(spark, data_dir, "employee_snapshots")
    landing_dirs = {name: create_scratch_folder(spark) for name in FEEDS}
    landed_date = col("landed_at").cast("date")

    def write_feed_batch(name: str, after: date | None, day: date) -> None:
        is_new = (landed_date <= day) & (landed_date > after if after else lit(True))
        write_csv(
            read_raw_table(spark, data_dir, name).filter(is_new), landing_dirs[name]
        )

    for after, day in pairwise([None, *ExportDates.of(snapshots).days]):
        feed_tasks = (partial(write_feed_batch, name, after, day) for name in FEEDS)
        snapshot_path, *_ = run_concurrently(
            spark, partial(_export_snapshot, snapshots, day), *feed_tasks
        )
        load_stage = build_load_stage(
            warehouse, {"employees": snapshot_path} | landing_dirs
        )
        run_stages([load_stage], Journal(warehouse, day))
    return build_run_history(warehouse)
