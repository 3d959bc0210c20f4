"""Live tables built from the employee stream. Updates must arrive in order across batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from crewledger.functions.pay import budget_columns
from crewledger.operators.history import (
    IS_CURRENT_COLUMN,
    END,
    START_DATE_COLUMN,
    open_versions,
    versions_from_events,
)
from crewledger.operators.keyed import KeyedTable
from crewledger.operators.keys import latest_per_key
from crewledger.operators.sequences import Sequences, sum_before
from crewledger.plans.current_state import deduplicate_employees
from crewledger.plans.defaults import EXPORT_DATE
from crewledger.schemas import ARRIVAL_ORDER, EMPLOYEE_COLUMNS
from crewledger.sources.raw import read_raw_tables
from crewledger.sources.versioned import Batch
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.flow import Flow
from crewledger.streaming.replay import replay

LIVE_HISTORY_TABLE = "silver.live_employees"
LIVE_HEADCOUNT_TABLE = "gold.live_headcount_vs_budget"

_VERSION_COLUMNS = (
    *EMPLOYEE_COLUMNS,
    "version_no",
    IS_CURRENT_COLUMN,
    START_DATE_COLUMN,
    END,
)


class LiveHistory:
    """An SCD Type 2 history with a numbered version for every streamed job title change."""

    def __init__(self, warehouse: Warehouse, start_date: date):
        self.warehouse = warehouse
        self.start_date = start_date
        self.versions = KeyedTable(
            warehouse.table(LIVE_HISTORY_TABLE), ["employee_id", "version_no"]
        )

    def start(self, export_df: DataFrame) -> None:
        """Seed the history with version 1 of each exported employee, unless it already exists."""
        initial_df = deduplicate_employees(export_df).withColumn(
            "version_no", lit(1).cast("bigint")
        )
        self.versions.create_if_missing(open_versions(initial_df, self.start_date))

    def follow(self, updates_df: DataFrame) -> Flow:
        """Build a flow that merges updates. Each batch closes and opens versions in one write."""
        events_df = updates_df.select(
            *ARRIVAL_ORDER,
            *EMPLOYEE_COLUMNS,
            col("landed_at").cast("date").alias(START_DATE_COLUMN),
        ).filter(
            col("employee_id").isNotNull() & (col(START_DATE_COLUMN) >= self.start_date)
        )
        flow = Flow(
            events_df, self.warehouse.checkpoint(LIVE_HISTORY_TABLE), self._merge
        )
        return flow.showing(self.warehouse, LIVE_HISTORY_TABLE)

    def _current_versions(self, employee_ids_df: DataFrame) -> DataFrame:
        """Return each employee's current version. Closed rows are filtered out at the scan."""
        candidates_df = self.versions.read_writes(matching=employee_ids_df).filter(
            IS_CURRENT_COLUMN
        )
        latest_df = latest_per_key(candidates_df, ["employee_id"], ["version_no"])
        return latest_df.select(*_VERSION_COLUMNS)

    def _merge(self, events_df: DataFrame, batch: Batch) -> None:
        """Apply a batch of events on top of the current versions and upsert the changes.

        Current versions sort first because their arrival columns are null.
        """
        if self.versions.has_applied(batch):
            return
        sequences = Sequences.sliced(events_df, ["employee_id"], ARRIVAL_ORDER)
        current_df = self._current_versions(events_df.select("employee_id"))
        combined_df = events_df.unionByName(
            current_df.drop(IS_CURRENT_COLUMN, END), allowMissingColumns=True
        )
        version_increment = coalesce("version_no", lit(1))
        versions_df = versions_from_events(combined_df, sequences, "job_title")
        numbered_df = sequences.fold(
            versions_df, preceding=sum_before(version_increment)
        )
        changed_df = numbered_df.filter(
            col("version_no").isNull() | ~col(IS_CURRENT_COLUMN)
        )
        changed_df = changed_df.withColumn(
            "version_no", col("preceding") + version_increment
        )
        self.versions.upsert(changed_df.select(*_VERSION_COLUMNS), batch)


class LiveHeadcount:
    """Headcount against budget per department, updated incrementally from hires and transfers.

    Unknown departments are counted too, so their totals are correct once they are listed.
    """

    def __init__(self, warehouse: Warehouse, departments: DataFrame):
        self.budgets = departments.select("department_id", "head_count_budget")
        self.placements = KeyedTable(
            warehouse.table(f"{LIVE_HEADCOUNT_TABLE}_state"), ["employee_id"]
        )
        self.counts = warehouse.table(LIVE_HEADCOUNT_TABLE)
        self.warehouse = warehouse

    def start(self, export_df: DataFrame) -> None:
        """Seed department assignments and counts from the export, unless they already exist."""
        assignments_df = deduplicate_employees(export_df).select(
            "employee_id", "department_id"
        )
        self.placements.create_if_missing(assignments_df)
        if self.counts.latest() is None:
            self._store_counts(_to_headcount_deltas(self.placements.read(), 1))

    def follow(self, updates_df: DataFrame) -> Flow:
        """Build a flow that applies employee updates to the headcounts."""
        assignments_df = updates_df.select(
            "employee_id", "department_id", *ARRIVAL_ORDER
        )
        assignments_df = assignments_df.filter(col("employee_id").isNotNull())
        flow = Flow(
            assignments_df, self.warehouse.checkpoint(LIVE_HEADCOUNT_TABLE), self._move
        )
        return flow.showing(self.warehouse, LIVE_HEADCOUNT_TABLE)

    def report(self) -> DataFrame:
        """Return headcount against budget for the listed departments only."""
        return self.counts.read().filter("listed").drop("listed")

    def _move(self, assignments_df: DataFrame, batch: Batch) -> None:
        """Apply a batch of department assignments.

        Counts are written before assignments, so a retry in between computes the same deltas.
        """
        if self.placements.has_applied(batch):
            return
        latest_df = latest_per_key(assignments_df, ["employee_id"], ARRIVAL_ORDER).drop(
            *ARRIVAL_ORDER
        )
        previous_df = self.placements.read(
            matching=assignments_df.select("employee_id")
        )
        counts_df = self.counts.read().select("department_id", "actual_headcount")
        self._store_counts(
            counts_df.union(_to_headcount_deltas(latest_df, 1)).union(
                _to_headcount_deltas(previous_df, -1)
            ),
            batch,
        )
        self.placements.upsert(latest_df, batch)

    def _store_counts(
        self, partial_counts_df: DataFrame, batch: Batch | None = None
    ) -> None:
        counts_df = partial_counts_df.groupBy("department_id").agg(
            F.sum("actual_headcount").alias("heads")
        )
        variance_df = (
            self.budgets.withColumn("listed", lit(True))
            .join(counts_df, "department_id", "full")
            .select(
                *self.budgets.columns, *budget_columns(zeroifnull("heads")), "listed"
            )
        )
        self.counts.overwrite(variance_df, batch)


def _to_headcount_deltas(assignments_df: DataFrame, sign: int) -> DataFrame:
    return assignments_df.select("department_id", lit(sign).alias("actual_headcount"))


def stream_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history built by continuously merging the employee stream.

    Unlike a daily merge, this captures every intraday title change, so versions are numbered.
    """
    export_df, updates_df = read_raw_tables(
        spark, data_dir, "employees", "employee_updates"
    )
    history = LiveHistory(Warehouse.scratch(spark), EXPORT_DATE)
    history.start(export_df)
    replay(history.follow, updates_df)
    return history.versions.read()


def stream_headcount_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department headcounts and budget labels after streaming in hires and transfers.

    Each employee is counted in the department from their latest update, falling back to the export.
    """
    export_df, updates_df, departments_df = read_raw_tables(
        spark, data_dir, "employees", "employee_updates", "departments"
    )
    headcount = LiveHeadcount(Warehouse.scratch(spark), departments_df)
    headcount.start(export_df)
    replay(headcount.follow, updates_df)
    return headcount.report()
