"""Incremental refresh of stored pay and payroll totals from the salary feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    col,
    explode,
    lag,
    lit,
    row_number,
    trunc,
    zeroifnull,
)

from crewledger.functions.pay import compensation, total
from crewledger.operators.changes import COMMIT_VERSION, record_changes
from crewledger.operators.joins import lookup_join, union_with_label
from crewledger.operators.keys import latest_per_key
from crewledger.parallel import run_concurrently
from crewledger.plans.enrichment import PAY_COLUMN, current_pay
from crewledger.plans.salary_types import (
    PAY_TERMS,
    dated,
    extract_pay_terms,
    filter_parseable_dates,
)
from crewledger.schemas import ARRIVAL_ORDER
from crewledger.sources.raw import read_raw_tables
from crewledger.sources.versioned import VersionedTable
from crewledger.sources.warehouse import Warehouse

ENRICHED_PAY_TABLE = "silver.enriched_pay"
ENRICHED_PAY_CHANGES_TABLE = "silver.enriched_pay_changes"
QUARTER_COLUMN = "quarter_start"


def get_latest_pay_terms(candidates: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each employee's latest pay terms and compensation, breaking ties by latest arrival."""
    keys = ["employee_id", *extra_keys]
    latest = latest_per_key(candidates, keys, ["effective_date", *ARRIVAL_ORDER])
    return latest.select(*keys, *PAY_TERMS, compensation().alias(PAY_COLUMN))


def write_enriched_pay(
    warehouse: Warehouse, employees: DataFrame, pay: DataFrame
) -> None:
    """Overwrite the enriched pay table, keeping only ids present in ``employees``."""
    employee_ids = employees.select("employee_id").distinct()
    warehouse.table(ENRICHED_PAY_TABLE).overwrite(
        pay.join(employee_ids, "employee_id", "semi")
    )


def refresh_enriched_pay(
    warehouse: Warehouse, employees: DataFrame, updates: DataFrame
) -> None:
    """Upsert salary updates into the enriched pay table and append the diff to its change feed."""
    table = warehouse.table(ENRICHED_PAY_TABLE)
    existing = table.read()
    incoming = dated(extract_pay_terms(updates))
    candidates = existing.drop(PAY_COLUMN).unionByName(
        incoming, allowMissingColumns=True
    )
    write_enriched_pay(warehouse, employees, get_latest_pay_terms(candidates))
    record_changes(table, warehouse.table(ENRICHED_PAY_CHANGES_TABLE), ["employee_id"])


class IncrementalPayrollTotals:
    """Department payroll totals, maintained incrementally from each quarter's pay changes.

    ``pay`` stores the initial salaries and each quarter's changes; an employee's latest row is
    their current pay. ``totals`` stores the initial totals and the totals after each quarter.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.posts = warehouse.table("silver.posts")
        self.pay = warehouse.table("silver.current_pay")
        self.totals = warehouse.table("gold.department_payroll")

    def start(self, employees: DataFrame, salaries: DataFrame) -> None:
        """Run the initial load of department assignments, current pay and payroll totals."""
        assignments = employees.groupBy("employee_id", "department_id").count()
        pay = current_pay(salaries).withColumn(QUARTER_COLUMN, lit(None).cast("date"))
        run_concurrently(
            self.spark,
            lambda: self.posts.overwrite(assignments),
            lambda: self.pay.overwrite(pay),
        )
        initial_changes = self.pay.read().withColumns(
            {"newly_paid": lit(1), "gain": zeroifnull(PAY_COLUMN)}
        )
        self.totals.overwrite(self._effects(initial_changes))

    def refresh(self, updates: DataFrame, complete_before: date) -> None:
        """Apply all closed quarters that have not been applied yet.

        ``updates`` must contain every update that arrived in those quarters. The quarter containing
        ``complete_before`` is still open and is deferred to a later refresh.

        Changes for all quarters are computed in one pass, then each table gets one version per
        quarter. Totals are committed before pay so that retries are idempotent: if the pay commit
        fails, a rerun computes the same changes and skips the totals already committed.
        """
        updates = updates.filter(
            _arrival_quarter() < trunc(lit(complete_before), "quarter")
        )
        last_applied = self.pay.version().dated
        if last_applied:
            updates = updates.filter(
                col("landed_at") >= add_months(lit(last_applied), 3)
            )
        # Safe to collect: one row per quarter, regardless of the number of updates.
        arrival_quarters = updates.select(_arrival_quarter()).distinct()
        quarters = sorted(row[0] for row in arrival_quarters.collect())
        changes = self._changes(updates)
        staged_pay = self.pay.stage_parts(changes, col(QUARTER_COLUMN))
        deltas = self._effects(
            self.pay.read_folders(list(staged_pay.values()), changes.schema)
        )
        baseline = self.totals.read().filter(
            col(QUARTER_COLUMN).eqNullSafe(lit(last_applied))
        )
        totals = _compute_running_totals(baseline.unionByName(deltas), quarters)
        staged_totals = self.totals.stage_parts(totals, col(QUARTER_COLUMN))
        for quarter in quarters:
            _publish_quarter(self.totals, staged_totals, quarter)
            _publish_quarter(self.pay, staged_pay, quarter)

    def history(self) -> DataFrame:
        """Return the totals as of the end of each applied quarter."""
        return self.totals.read().filter(col(QUARTER_COLUMN).isNotNull())

    def _changes(self, updates: DataFrame) -> DataFrame:
        """Return updated employees' latest terms per quarter, with the pay delta as ``gain``."""
        effective_date = col("effective_date")
        pay = zeroifnull(PAY_COLUMN)
        valid_updates = filter_parseable_dates(extract_pay_terms(updates)).withColumn(
            QUARTER_COLUMN, _arrival_quarter()
        )
        incoming = get_latest_pay_terms(valid_updates, QUARTER_COLUMN)
        existing = self.pay.read().join(
            updates.select("employee_id").distinct(), "employee_id", "semi"
        )
        employee_window = Window.partitionBy("employee_id").orderBy(
            asc_nulls_first(QUARTER_COLUMN)
        )
        return (
            union_with_label({"offered": incoming, "held": existing}, "origin")
            .withColumn("newest_day", F.max(effective_date).over(employee_window))
            .filter(effective_date.eqNullSafe(col("newest_day")))
            .select(
                "origin",
                *incoming.columns,
                (row_number().over(employee_window) == 1)
                .cast("int")
                .alias("newly_paid"),
                (pay - lag(pay, 1, 0).over(employee_window)).alias("gain"),
            )
            .filter(col("origin") == "offered")
            .drop("origin")
        )

    def _effects(self, changes: DataFrame) -> DataFrame:
        return (
            lookup_join(self.posts.read(), changes, ["employee_id"], "inner")
            .groupBy(QUARTER_COLUMN, "department_id")
            .agg(
                F.sum(col("count") * col("newly_paid")).alias("employee_count"),
                total(col("count") * col("gain")).alias("total_payroll"),
            )
        )


def _arrival_quarter() -> Column:
    return trunc(col("landed_at").cast("date"), "quarter")


def _compute_running_totals(amounts: DataFrame, quarters: list[date]) -> DataFrame:
    """Compute each department's cumulative totals through each of the given quarters."""
    return (
        amounts.withColumnRenamed(QUARTER_COLUMN, "since")
        .withColumn(QUARTER_COLUMN, explode(lit(quarters).cast("array<date>")))
        .filter(col("since").isNull() | (col("since") <= col(QUARTER_COLUMN)))
        .groupBy(QUARTER_COLUMN, "department_id")
        .agg(
            F.sum("employee_count").alias("employee_count"),
            total("total_payroll").alias("total_payroll"),
        )
    )


def _publish_quarter(
    table: VersionedTable, staged_folders: dict[str, str], quarter: date
) -> None:
    current_version = table.version()
    folder = staged_folders.get(str(quarter))
    if current_version.dated is None or current_version.dated < quarter:
        table.publish(current_version.schema, [folder] if folder else [], dated=quarter)


def enriched_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed produced by applying salary updates to the enriched pay table.

    An employee's first salary is an insert, and changed terms emit a preimage and a postimage.
    Backdated and no-op updates emit no rows, so consumers see only actual changes.
    """
    employees, salaries, updates = read_raw_tables(
        spark, data_dir, "employees", "salaries", "salary_updates"
    )
    warehouse = Warehouse.scratch(spark)
    write_enriched_pay(warehouse, employees, current_pay(salaries))
    refresh_enriched_pay(warehouse, employees, updates)
    return warehouse.table(ENRICHED_PAY_CHANGES_TABLE).read().drop(COMMIT_VERSION)


def payroll_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute department payroll after each quarter's salary updates.

    The salary history is read once, during the initial load. Each quarter's deltas are then
    applied, producing the same totals as a full rebuild.
    """
    employees, salaries, updates = read_raw_tables(
        spark, data_dir, "employees", "salaries", "salary_updates"
    )
    payroll = IncrementalPayrollTotals(Warehouse.scratch(spark))
    payroll.start(employees, salaries)
    payroll.refresh(updates, complete_before=date.max)
    return payroll.history()
