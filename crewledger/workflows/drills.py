"""Recovery drills: run real jobs on real data, inject a failure at a critical point and rerun.

A drill verifies, on the warehouse's own cluster and storage, that a failure causes no data loss,
duplicates or visible partial writes. The jobs themselves contain no fault injection hooks.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, lag, lit

from crewledger.functions.times import timestamp_ntz_literal
from crewledger.operators.history import (
    IS_CURRENT_COLUMN,
    END,
    START_DATE_COLUMN,
    validate_history,
)
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.defaults import EXPORT_DATE, MERGE_DATE
from crewledger.plans.enrichment import ENRICHED_TABLE
from crewledger.plans.gold import read_budget_report
from crewledger.plans.title_history import (
    HISTORY_TABLE,
    merge_into_history,
    initialise_history,
)
from crewledger.sources.raw import get_raw_path, read_raw_table, read_raw_tables
from crewledger.sources.versioned import VersionedTable
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.ingest import (
    LIVE_SALARIES_TABLE,
    SALARY_CSV_FEED,
    write_landing_csv,
)
from crewledger.workflows.full_run import Journal, build_batch_stages, run_stages

DRILL_DATE = date(2024, 7, 1)


class PlannedStop(Exception):
    """Raised deliberately by a drill to simulate a failure."""


class StopsBeforePublishing(VersionedTable):
    """A table that fails after writing its data files but before committing them."""

    def publish(self, *args, **kwargs) -> None:
        raise PlannedStop


class StopsAfterClosing(VersionedTable):
    """A history table that fails after staging closed versions but before staging current ones."""

    def stage_parts(self, df: DataFrame, partition_expr: Column) -> dict[str, str]:
        super().stage_parts(df.filter(~col(IS_CURRENT_COLUMN)), partition_expr)
        raise PlannedStop


class StopsAfterPublishing(VersionedTable):
    """A table that fails right after a commit, before a stream can checkpoint its progress."""

    def publish(self, *args, **kwargs) -> None:
        super().publish(*args, **kwargs)
        raise PlannedStop


@dataclass(frozen=True, kw_only=True)
class _FaultyWarehouse(Warehouse):
    faulty_name: str
    fault: type[VersionedTable]

    def table(self, name: str) -> VersionedTable:
        table = super().table(name)
        return (
            self.fault(table.spark, table.path) if name == self.faulty_name else table
        )


@contextmanager
def failing(
    warehouse: Warehouse, name: str, fault: type[VersionedTable]
) -> Iterator[Warehouse]:
    """Yield the warehouse with a fault injected into one table.

    The block must raise the injected failure, which is suppressed. Other errors propagate.
    """
    try:
        yield _FaultyWarehouse(**vars(warehouse), faulty_name=name, fault=fault)
    except PlannedStop:
        return
    except StreamingQueryException as error:
        if PlannedStop.__name__ in str(error):
            return
        raise
    raise RuntimeError(f"the drill never got as far as writing {name}")


def salary_stream_restart(
    spark: SparkSession, data_dir: str, cutoff_date: date = DRILL_DATE
) -> DataFrame:
    """Return the live salary table's row counts after each of four runs sharing one checkpoint.

    Runs 1 and 3 each find new files; runs 2 and 4 find none. Run 3 fails between committing its
    rows and checkpointing its progress, and is then restarted.
    """
    feed = read_raw_table(spark, data_dir, "salary_updates")
    is_before_cutoff = col("landed_at") < timestamp_ntz_literal(cutoff_date)
    warehouse = Warehouse.scratch(spark)
    landing_dir = f"{warehouse.root}/landing/salaries"
    run_counts = []

    def run_and_count() -> None:
        SALARY_CSV_FEED.drain(warehouse, landing_dir)
        stored_df = warehouse.table(LIVE_SALARIES_TABLE).read()
        run_no = lit(len(run_counts) + 1)
        run_counts.append(
            stored_df.agg(run_no, count("*"), count_distinct("arrival_id"))
        )

    write_landing_csv(feed.filter(is_before_cutoff), landing_dir)
    run_and_count()
    run_and_count()
    write_landing_csv(feed.filter(~is_before_cutoff), landing_dir)
    with failing(
        warehouse, LIVE_SALARIES_TABLE, StopsAfterPublishing
    ) as faulty_warehouse:
        SALARY_CSV_FEED.drain(faulty_warehouse, landing_dir)
    run_and_count()
    run_and_count()
    counts_df = reduce(DataFrame.union, run_counts).toDF(
        "run_no", "total_rows", "distinct_arrivals"
    )
    prev_total = lag("total_rows", 1, 0).over(Window.orderBy("run_no"))
    return counts_df.withColumn("rows_added", col("total_rows") - prev_total)


def history_merge_recovery(
    spark: SparkSession, data_dir: str, cutoff_date: date = DRILL_DATE
) -> DataFrame:
    """Return the title history after a failed merge, two reruns of it and the next merge.

    A failure between closing old versions and inserting new ones must not leave any employee
    without a current version. This is validated after the failure and again at the end.
    """
    employees, updates = read_raw_tables(
        spark, data_dir, "employees", "employee_updates"
    )
    is_before_cutoff = col("landed_at") < timestamp_ntz_literal(cutoff_date)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(HISTORY_TABLE)
    initialise_history(table, employees, EXPORT_DATE)
    with failing(warehouse, HISTORY_TABLE, StopsAfterClosing) as faulty_warehouse:
        merge_into_history(
            faulty_warehouse.table(HISTORY_TABLE),
            updates.filter(is_before_cutoff),
            cutoff_date,
        )
    validate_history(table.read(), "employee_id")
    for _ in range(2):
        merge_into_history(
            table, updates.filter(is_before_cutoff), cutoff_date + timedelta(days=1)
        )
    merge_into_history(table, updates.filter(~is_before_cutoff), MERGE_DATE)
    validate_history(table.read(), "employee_id")
    return table.read().select(
        "employee_id", "job_title", IS_CURRENT_COLUMN, START_DATE_COLUMN, END
    )


def workflow_resume(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the published budget report after the batch workflow fails in silver and is resumed.

    The report must match that of an uninterrupted run, with bronze loaded only once.
    """
    paths = {export: get_raw_path(data_dir, export) for export in EXPORTS}
    warehouse = Warehouse.scratch(spark)
    warehouse.create_layers()
    with failing(warehouse, ENRICHED_TABLE, StopsBeforePublishing) as faulty_warehouse:
        run_stages(
            build_batch_stages(faulty_warehouse, paths, run_date),
            Journal(faulty_warehouse, run_date),
        )
    run_stages(
        build_batch_stages(warehouse, paths, run_date), Journal(warehouse, run_date)
    )
    return read_budget_report(warehouse)
