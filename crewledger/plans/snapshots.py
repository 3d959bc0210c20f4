"""Periodic full snapshots as versions of one table: time travel, load history and change feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
)

from crewledger.operators.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    apply_changes,
    diff,
    read_changes,
    write_changes,
)
from crewledger.operators.history import END, START_DATE_COLUMN, versions_from_snapshots
from crewledger.operators.joins import union_with_label
from crewledger.operators.key_ranges import KeyRanges
from crewledger.operators.keys import consistent_rows
from crewledger.parallel import run_concurrently
from crewledger.plans.current_state import deduplicate_employees
from crewledger.plans.title_history import write_history
from crewledger.schemas import EMPLOYEE_COLUMNS, EMPLOYEES_SCHEMA
from crewledger.sources.raw import read_raw_table
from crewledger.sources.versioned import Batch, Version, VersionedTable
from crewledger.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("department_id", "job_title", "employment_type", "manager_id")


@dataclass(frozen=True)
class ExportDates:
    """Sorted snapshot dates, where the index of each date is its version number."""

    days: Sequence[date]

    @classmethod
    def of(cls, snapshots: DataFrame) -> "ExportDates":
        """Collect the distinct dates. Only one row per snapshot reaches the driver."""
        return cls(
            sorted(
                row[0] for row in snapshots.select("snapshot_date").distinct().collect()
            )
        )

    def array(self) -> Column:
        """Return the dates as an array literal, in ascending order."""
        return lit(list(self.days)).cast("array<date>")

    def version(self) -> Column:
        """Return the version number for a row's ``snapshot_date``."""
        return array_position(self.array(), col("snapshot_date")) - 1

    def day_of(self, version: Column) -> Column:
        """Return the snapshot date of a version, or null if the version does not exist."""
        return get(self.array(), version.cast("int"))


def load_snapshots(table: VersionedTable, snapshots: DataFrame) -> None:
    """Load each snapshot newer than the table's latest version as a full refresh, oldest first.

    All snapshots are staged in a single pass over the input, then committed sequentially.
    """
    latest_version = table.latest()
    if latest_version and latest_version.dated:
        snapshots = snapshots.filter(col("snapshot_date") > latest_version.dated)
    schema = snapshots.drop("snapshot_date").schema
    for date_str, folder in sorted(
        table.stage_parts(snapshots, col("snapshot_date")).items()
    ):
        table.publish(
            schema, [folder], overwrite=True, dated=date.fromisoformat(date_str)
        )


def diff_snapshot_loads(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's row count and the rows added and removed since the previous one.

    Rows are compared on all columns, and duplicates are counted. Each row adds +1 to its own
    version and -1 to the next, so one aggregation computes the net change for all versions.
    """
    dates = ExportDates.of(snapshots)
    offset_and_sign = posexplode(F.array(lit(1), lit(-1))).alias("later", "sign")
    version = col("version")
    net_change = col("net")
    record_counts = (
        snapshots.select("*", offset_and_sign)
        .withColumn("version", dates.version() + col("later"))
        .filter(version < len(dates.days))
        .groupBy("version", *EMPLOYEE_COLUMNS)
        .agg(count_if(col("sign") > 0).alias("copies"), F.sum("sign").alias("net"))
    )
    return record_counts.groupBy(
        "version", dates.day_of(version).alias("snapshot_date")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum(greatest(net_change, lit(0))).alias("rows_added"),
        F.sum(greatest(-net_change, lit(0))).alias("rows_removed"),
        F.sum(net_change).alias("net_change"),
    )


def build_change_feed(snapshots: DataFrame, dates: ExportDates) -> DataFrame:
    """Build the change feed between all consecutive snapshots in a single join."""
    join_keys = [COMMIT_VERSION, "employee_id"]
    versioned_df = snapshots.select(
        dates.version().alias(COMMIT_VERSION), *EMPLOYEE_COLUMNS
    )
    after = consistent_rows(versioned_df, join_keys)
    before = after.withColumn(COMMIT_VERSION, col(COMMIT_VERSION) + 1)
    changes = diff(before, after, join_keys).filter(
        col(COMMIT_VERSION).between(1, len(dates.days) - 1)
    )
    return changes.select(COMMIT_VERSION, CHANGE_TYPE, *EMPLOYEE_COLUMNS)


@dataclass(frozen=True)
class EmployeeReplica:
    """A downstream replica of the employee table, maintained from its change feed.

    The last applied version is committed atomically with the rows, so a restart resumes
    exactly where the replica left off.
    """

    table: VersionedTable
    feed: VersionedTable

    SOURCE = "change_feed"

    def start(self, df: DataFrame) -> None:
        """Write version 0, unless the replica is already initialised."""
        initial_df = df.withColumn("last_changed_version", lit(0).cast("bigint"))
        if self.applied_version() < 0:
            self._store(initial_df, replacing=[], version=0)

    def applied_version(self) -> int:
        """Return the last change feed version applied to the replica."""
        return self.table.last_batch(self.SOURCE)

    def apply(self, version: int) -> None:
        """Merge one version's changes into the affected key ranges, unless already applied."""
        if version <= self.applied_version():
            return
        if version > self.applied_version() + 1:
            raise ValueError(
                f"version {version} cannot follow version {self.applied_version()}"
            )
        changes = read_changes(self.feed, version, version)
        changes = changes.withColumnRenamed(COMMIT_VERSION, "last_changed_version")
        table_version = self.table.version()
        affected_folders = self._ranges().holding(changes, table_version.folders)
        target_df = self.table.read_folders(affected_folders, table_version.schema)
        self._store(
            apply_changes(target_df, changes, ["employee_id"]),
            affected_folders,
            version,
        )

    def catch_up(self, version: int) -> None:
        """Apply all pending versions in order, up to and including ``version``."""
        for pending_version in range(self.applied_version() + 1, version + 1):
            self.apply(pending_version)

    def _ranges(self) -> KeyRanges:
        return KeyRanges(self.table, "employee_id")

    def _store(self, df: DataFrame, replacing: list[str], version: int) -> None:
        staged_folders = self._ranges().stage(df)
        batch = Batch(self.SOURCE, version)
        self.table.publish(df.schema, staged_folders, replacing=replacing, batch=batch)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 10, 15)
) -> DataFrame:
    """Return the employee table at version 0 and at the version in effect on ``as_of``.

    Every snapshot is loaded as a full refresh, and both versions are read after the last load.
    This kind of time travel lets a report be reproduced from its original data.
    """
    table = Warehouse.scratch(spark).table("bronze.employees")
    load_snapshots(table, read_raw_table(spark, data_dir, "employee_snapshots"))

    def read_version(version: Version | None) -> DataFrame:
        df = table.read_folders(version.folders if version else [], EMPLOYEES_SCHEMA)
        return df.select(
            lit(version and version.number).cast("bigint").alias("version"), "*"
        )

    first_version = table.latest() and table.version(0)
    results = {
        "version_0": read_version(first_version),
        "as_of_date": read_version(table.version_on(as_of)),
    }
    return union_with_label(results, "request")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the rows added and removed for each employee table version.

    An updated row counts as one addition and one removal, so a truncated or duplicated snapshot
    stands out from normal changes.
    """
    return diff_snapshot_loads(read_raw_table(spark, data_dir, "employee_snapshots"))


def employee_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inserts, deletes and updates between consecutive employee snapshots.

    Downstream tables can consume these instead of reloading. An update emits a preimage and a
    postimage. An employee with conflicting rows in a snapshot is treated as absent from it.
    """
    snapshots = read_raw_table(spark, data_dir, "employee_snapshots")
    feed = Warehouse.scratch(spark).table("silver.employee_changes")
    write_changes(feed, build_change_feed(snapshots, ExportDates.of(snapshots)))
    return feed.read()


def change_feed_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a replica from the change feed alone, replaying the last version to show idempotency.

    The result matches the latest snapshot and records the version where each employee last changed.
    """
    snapshots = read_raw_table(spark, data_dir, "employee_snapshots")
    dates = ExportDates.of(snapshots)
    first_snapshot = snapshots.filter(col("snapshot_date") == dates.day_of(lit(0)))
    warehouse = Warehouse.scratch(spark)
    table, feed = map(
        warehouse.table, ("gold.employee_replica", "silver.employee_changes")
    )
    run_concurrently(
        spark,
        lambda: write_changes(feed, build_change_feed(snapshots, dates)),
        lambda: EmployeeReplica(table, feed).start(
            deduplicate_employees(first_snapshot)
        ),
    )
    latest_version = len(dates.days) - 1
    EmployeeReplica(table, feed).catch_up(latest_version)
    restarted_replica = EmployeeReplica(table, feed)
    restarted_replica.catch_up(latest_version)
    restarted_replica.apply(latest_version)
    return table.read()


def history_from_snapshots(
    spark: SparkSession, data_dir: str, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Write and return an SCD Type 2 history from full snapshots, closing versions of leavers.

    Unlike the update feed, snapshots reveal deletes. A version stays open while ``tracked_columns``
    are unchanged (null-safe comparison). An employee who reappears starts a new version.
    """
    snapshots = read_raw_table(spark, data_dir, "employee_snapshots")
    dates = ExportDates.of(snapshots)
    intervals_df = consistent_rows(
        snapshots, ["employee_id", "snapshot_date"]
    ).withColumns(
        {
            START_DATE_COLUMN: col("snapshot_date"),
            END: dates.day_of(dates.version() + 1),
        }
    )
    table = Warehouse.scratch(spark).table("silver.employee_assignments")
    write_history(
        table, versions_from_snapshots(intervals_df, "employee_id", tracked_columns)
    )
    return table.read()
