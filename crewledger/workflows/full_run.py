"""End-to-end workflow from CSV files to the gold layer, resumable after a failure.

The input folder holds the full exports as ``raw/employees.csv``, ``raw/salaries.csv`` and
``raw/departments.csv``, each a file or a folder of files, and the feeds' CSV files in
``landing/employees`` and ``landing/salaries``. If ``raw/group_members.csv`` and
``raw/department_access.csv`` are also present, the run publishes the secure views as well.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.changes import diff_copies, record_changes
from crewledger.parallel import run_concurrently
from crewledger.plans.bronze import EXPORTS, load_export
from crewledger.plans.current_state import quarantine_invalid_rows
from crewledger.plans.defaults import EXPORT_DATE, MERGE_DATE
from crewledger.plans.enrichment import ENRICHED_TABLE, enrich
from crewledger.plans.gold import (
    HEADCOUNT_VIEW,
    PAYROLL_VIEW,
    read_payroll_report,
    publish_headcount_view,
    publish_payroll_view,
)
from crewledger.plans.secure_views import (
    ACCESS_LISTS,
    DIRECTORY,
    SECURE_SUFFIX,
    publish_secure_views,
)
from crewledger.plans.title_history import (
    HISTORY_TABLE,
    merge_new_updates,
    initialise_history,
)
from crewledger.sources import files
from crewledger.sources.csv_files import write_csv
from crewledger.sources.raw import read_raw_table
from crewledger.sources.routing import get_quarantine_name
from crewledger.sources.scratch import create_scratch_folder
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.ingest import (
    EMPLOYEE_FEED_TABLE,
    EMPLOYEE_CSV_FEED,
    SALARY_CSV_FEED,
)

ENRICHED_CHANGES_TABLE = f"{ENRICHED_TABLE}_changes"
FEEDS = {"employee_updates": EMPLOYEE_CSV_FEED, "salary_updates": SALARY_CSV_FEED}
INPUT_PATHS = {
    **{export: f"raw/{export}.csv" for export in (*EXPORTS, *ACCESS_LISTS)},
    "employee_updates": "landing/employees",
    "salary_updates": "landing/salaries",
}

# Tasks keyed by the table or view they publish. A stage's tasks depend only on earlier stages.
Stage = Mapping[str, Callable[[], None]]


@dataclass(frozen=True)
class Journal:
    """Log of task outcomes for a run date, stored as one small file per task attempt."""

    warehouse: Warehouse
    run_date: date

    @classmethod
    def all_of(cls, warehouse: Warehouse) -> list["Journal"]:
        """Return the journal for each of the warehouse's run dates, oldest first."""
        run_dates = files.list_names(warehouse.spark, f"{warehouse.root}/runs")
        return [cls(warehouse, date.fromisoformat(run_date)) for run_date in run_dates]

    def attempts(self) -> list[dict[str, str]]:
        """Return each attempt's task outcomes (succeeded, skipped or failed), oldest first."""
        return [
            dict(name.rsplit(".", 1) for name in self._names(attempt))
            for attempt in sorted(self._names(), key=int)
        ]

    def record(
        self, attempt: int, task: str, outcome: str, detail: str | None = None
    ) -> None:
        """Record a task's outcome and the latest version of its table."""
        path = f"{self._folder()}/{attempt}/{task}.{outcome}"
        latest_version = self.warehouse.table(task).latest()
        entry = {"detail": detail, "version": latest_version and latest_version.number}
        files.create_json(self.warehouse.spark, path, entry)

    def version_of(self, task: str) -> int | None:
        """Return the table version from the task's last successful attempt on this date, or None."""
        for attempt, outcomes in reversed(list(enumerate(self.attempts()))):
            if outcomes.get(task) == "succeeded":
                path = f"{self._folder()}/{attempt}/{task}.succeeded"
                return files.read_json(self.warehouse.spark, path)["version"]
        return None

    def _names(self, attempt: str = "") -> list[str]:
        return files.list_names(self.warehouse.spark, f"{self._folder()}/{attempt}")

    def _folder(self) -> str:
        return f"{self.warehouse.root}/runs/{self.run_date}"


def run_stages(stages: Sequence[Stage], journal: Journal) -> None:
    """Run the stages in order and each stage's tasks concurrently, stopping at a failed stage.

    If the last run for this date is incomplete, its completed tasks are skipped. Otherwise all
    tasks rerun. This is safe because each either overwrites its table or adds only new data.
    """
    attempts, completed_tasks = journal.attempts(), set()
    for outcomes in attempts:
        completed_tasks |= {
            task for task, outcome in outcomes.items() if outcome == "succeeded"
        }
        if all(task in completed_tasks for stage in stages for task in stage):
            completed_tasks = set()
    record_outcome = partial(journal.record, len(attempts))

    def run_task(name: str, task: Callable[[], None]) -> None:
        if name in completed_tasks and journal.warehouse.restore(name):
            record_outcome(name, "skipped")
            return
        try:
            task()
        except Exception as error:
            record_outcome(name, "failed", repr(error))
            raise
        record_outcome(name, "succeeded")

    for stage in stages:
        run_concurrently(
            journal.warehouse.spark,
            *(partial(run_task, *task) for task in stage.items()),
        )


def build_load_stage(
    warehouse: Warehouse, paths: Mapping[str, str], multi_line: bool = True
) -> Stage:
    """Build the stage that ingests ``paths``: exports as full loads, feeds incrementally."""
    tasks = {}
    for name, path in paths.items():
        if feed := FEEDS.get(name):
            tasks[feed.name] = partial(feed.drain, warehouse, path)
        else:
            tasks[f"bronze.{name}"] = partial(load_export, warehouse, name, path)
    return {name: partial(task, multi_line=multi_line) for name, task in tasks.items()}


def build_batch_stages(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    run_date: date,
    multi_line: bool = True,
    pay: Callable[[], DataFrame] | None = None,
) -> list[Stage]:
    """Build the stages that load bronze from ``paths`` and derive silver and gold from it.

    An export omitted from ``paths`` keeps its existing bronze table. Runs over the same salaries
    can share their ``current_pay`` result through ``pay``, which is called after bronze is loaded.
    """

    def refresh_enriched() -> None:
        bronze_dfs = (warehouse.table(f"bronze.{export}").read() for export in EXPORTS)
        warehouse.store(
            ENRICHED_TABLE, enrich(*bronze_dfs, run_date, pay() if pay else None)
        )
        enriched_table, changes_table = map(
            warehouse.table, (ENRICHED_TABLE, ENRICHED_CHANGES_TABLE)
        )
        record_changes(enriched_table, changes_table, ["employee_id"], diff_copies)
        warehouse.restore(ENRICHED_CHANGES_TABLE)

    return [
        build_load_stage(warehouse, paths, multi_line),
        {ENRICHED_TABLE: refresh_enriched},
        {
            PAYROLL_VIEW: partial(publish_payroll_view, warehouse),
            HEADCOUNT_VIEW: partial(publish_headcount_view, warehouse),
        },
    ]


def run_on_paths(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    run_date: date,
    export_date: date | None = None,
    multi_line: bool = True,
) -> None:
    """Like ``run_workflow``, but with explicit input paths. Feeds and access lists are optional."""
    export_table, feed_table, history_table = map(
        warehouse.table, ("bronze.employees", EMPLOYEE_FEED_TABLE, HISTORY_TABLE)
    )

    def merge_history() -> None:
        initialise_history(history_table, export_table.read(), export_date or run_date)
        if feed_table.latest():
            merge_new_updates(history_table, feed_table, run_date)
        warehouse.register(HISTORY_TABLE)

    def refresh_quarantine() -> None:
        updates_df = (
            feed_table.read() if feed_table.latest() else export_table.read().limit(0)
        )
        quarantine_invalid_rows(
            warehouse, HISTORY_TABLE, export_table.read(), updates_df
        )

    warehouse.create_layers()
    load_stage, silver_stage, gold_stage = build_batch_stages(
        warehouse, paths, run_date, multi_line
    )
    silver_stage = {
        **silver_stage,
        HISTORY_TABLE: merge_history,
        get_quarantine_name(HISTORY_TABLE): refresh_quarantine,
    }
    if paths.keys() >= set(ACCESS_LISTS):
        gold_stage = {
            **gold_stage,
            ENRICHED_TABLE + SECURE_SUFFIX: partial(publish_secure_views, warehouse),
        }
    run_stages([load_stage, silver_stage, gold_stage], Journal(warehouse, run_date))


def run_workflow(
    warehouse: Warehouse,
    input_dir: str,
    run_date: date,
    export_date: date | None = None,
    multi_line: bool = True,
) -> None:
    """Refresh all layers, the history table and both feeds from an input folder.

    ``export_date`` is the start date of a new history's initial versions (default: the run date).
    Without ``multi_line``, values cannot contain line breaks and large files are split across tasks.
    """
    paths = {
        name: f"{input_dir}/{relative_path}"
        for name, relative_path in INPUT_PATHS.items()
    }
    if not any(files.exists(warehouse.spark, paths[name]) for name in ACCESS_LISTS):
        paths = {name: path for name, path in paths.items() if name not in ACCESS_LISTS}
    run_on_paths(warehouse, paths, run_date, export_date, multi_line)


def restore_catalog(warehouse: Warehouse) -> None:
    """Register an existing warehouse's tables and all its views in the catalog."""
    for name in warehouse.stored_names():
        warehouse.register(name)
    publish_payroll_view(warehouse)
    publish_headcount_view(warehouse)
    if warehouse.table(DIRECTORY).latest():
        publish_secure_views(warehouse)


def export_inputs(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, str]:
    """Export raw Parquet tables as CSV inputs to a new scratch folder and return their paths."""
    input_dir = create_scratch_folder(spark)
    paths = {name: f"{input_dir}/{INPUT_PATHS[name]}" for name in names}

    def export_table(name: str) -> None:
        write_csv(read_raw_table(spark, data_dir, name), paths[name])

    run_concurrently(spark, *(partial(export_table, name) for name in names))
    return paths


def workflow_full_run(
    spark: SparkSession, data_dir: str, run_date: date = MERGE_DATE
) -> DataFrame:
    """Run the full workflow from CSV files and return the published payroll summary.

    The raw tables, including both feeds, are exported as CSV and processed through every layer.
    Employees with an unknown employment type are rejected at bronze and excluded from the totals.
    """
    warehouse = Warehouse.scratch(spark)
    paths = export_inputs(spark, data_dir, [*EXPORTS, *FEEDS])
    run_on_paths(warehouse, paths, run_date, min(EXPORT_DATE, run_date))
    return read_payroll_report(warehouse)
