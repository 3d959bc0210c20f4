"""Salary feed audits: retroactive corrections to closed months and post-termination pay."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from crewledger.functions.pay import compensation, total
from crewledger.functions.text import read_date
from crewledger.operators.joins import lookup_join
from crewledger.plans.defaults import EXPORT_DATE
from crewledger.plans.enrichment import PAY_COLUMN
from crewledger.plans.pay_history import Months, filter_valid_salaries
from crewledger.plans.salary_types import extract_pay_terms, filter_parseable_dates
from crewledger.plans.snapshots import ExportDates
from crewledger.schemas import ARRIVAL_ORDER
from crewledger.sources.raw import read_raw_tables


def get_restatement_months(updates: DataFrame) -> Months:
    """Return the range of months that late-arriving updates can affect.

    The range runs from the earliest effective month through the last month that closed before the
    latest update arrived. Outside it, the amount paid always equals the amount due.
    """
    start, end = updates.agg(
        F.min(read_date("effective_date")), F.max(col("landed_at").cast("date"))
    ).first()
    if start is None:
        return Months(EXPORT_DATE, 0)
    return Months(start, 12 * (end.year - start.year) + end.month - start.month)


def find_misstated_months(
    salaries: DataFrame, updates: DataFrame, months: Months
) -> DataFrame:
    """Compute the ``shortfall`` (amount due minus amount paid) per employee and ``month``.

    The amount paid uses the latest effective terms that had arrived by month end. The amount due
    uses the latest effective terms regardless of arrival time. Null pay is treated as zero, and
    correctly paid months are omitted. Records are aggregated to one row per employee and month
    before the window is applied.
    """
    valid_updates = filter_parseable_dates(extract_pay_terms(updates))
    records = filter_valid_salaries(salaries).unionByName(
        valid_updates, allowMissingColumns=True
    )
    terms = struct(
        "effective_date", *ARRIVAL_ORDER, "salary_id", compensation().alias("pay")
    )
    due_from = greatest(months.number_of(col("effective_date")), lit(0))
    paid_from = greatest("due_from", months.number_of(col("landed_at")))
    start_months = explode(array_distinct(array("due_from", "paid_from")))
    employee_window = Window.partitionBy("employee_id").orderBy("month")

    def get_effective_pay(terms_column: str) -> Column:
        return zeroifnull(F.max(terms_column).over(employee_window)["pay"])

    return (
        records.withColumns({"terms": terms, "due_from": due_from})
        .withColumn("paid_from", paid_from)
        .withColumn("month", start_months)
        .filter(col("month") < months.count)
        .groupBy("employee_id", "month")
        .agg(
            F.max("terms").alias("due"),
            F.max(when(col("month") == col("paid_from"), col("terms"))).alias("paid"),
        )
        .withColumn("shortfall", get_effective_pay("due") - get_effective_pay("paid"))
        .withColumn("next_change", lead("month", 1, months.count).over(employee_window))
        .filter(col("shortfall") != 0)
        .withColumn("month", explode(sequence("month", col("next_change") - 1)))
        .select("employee_id", "month", "shortfall")
    )


def aggregate_corrections(
    misstated: DataFrame, employees: DataFrame, months: Months
) -> DataFrame:
    """Aggregate affected employee rows, underpayments and overpayments by month end and department.

    Ids missing from the employee export are counted once, under a null department.
    """
    assignments = employees.groupBy("employee_id", "department_id").count()
    row_count = coalesce("count", lit(1))
    shortfall = col("shortfall")
    return (
        lookup_join(misstated, assignments, ["employee_id"])
        .groupBy(months.end_of(col("month")).alias("month_end"), "department_id")
        .agg(
            F.sum(row_count).alias("employee_count"),
            total(row_count * greatest(shortfall, lit(0))).alias("underpaid"),
            total(row_count * greatest(-shortfall, lit(0))).alias("overpaid"),
        )
    )


def find_post_termination_pay(updates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the salary updates that take effect on or after ``gone_since``.

    ``gone_since`` is the date of the first snapshot after the employee's last appearance, so an
    absence is ignored if the employee reappears later.
    """
    export_dates = ExportDates.of(snapshots)
    terminations = (
        snapshots.groupBy("employee_id")
        .agg(F.max("snapshot_date").alias("snapshot_date"))
        .select(
            "employee_id",
            export_dates.day_of(export_dates.version() + 1).alias("gone_since"),
        )
        .filter(col("gone_since").isNotNull())
    )
    return (
        lookup_join(
            filter_parseable_dates(extract_pay_terms(updates)),
            terminations,
            ["employee_id"],
            "inner",
        )
        .filter(col("effective_date") >= col("gone_since"))
        .withColumn(PAY_COLUMN, compensation())
        .select("arrival_id", "employee_id", "gone_since", "effective_date", PAY_COLUMN)
    )


def payroll_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report back pay and overpayments in closed months caused by late-arriving salary updates.

    Returns one row per month end and department that needs a correction, with no limit on how far
    an update can be backdated.
    """
    employees, salaries, updates = read_raw_tables(
        spark, data_dir, "employees", "salaries", "salary_updates"
    )
    months = get_restatement_months(updates)
    return aggregate_corrections(
        find_misstated_months(salaries, updates, months), employees, months
    )


def pay_after_leaving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salary updates that take effect after an employee stops appearing in the snapshots.

    Each row indicates either a payment that should stop or an employee missing from the exports.
    """
    return find_post_termination_pay(
        *read_raw_tables(spark, data_dir, "salary_updates", "employee_snapshots")
    )
