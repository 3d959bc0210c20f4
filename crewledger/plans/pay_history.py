"""Salary history reports: validity periods, raises and cuts, and month-end payroll."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from crewledger.functions.pay import compensation
from crewledger.operators.joins import lookup_join
from crewledger.operators.keys import latest_per_key
from crewledger.operators.ranks import median_of_ranked, rank_values
from crewledger.plans.salary_types import PAY_TERMS, filter_parseable_dates
from crewledger.schemas import TOTAL_TYPE
from crewledger.sources.raw import read_raw_table, read_raw_tables


@dataclass(frozen=True)
class Months:
    """A range of ``count`` consecutive months, indexed from 0 at the month containing ``first``."""

    first: date
    count: int

    def number_of(self, day: Column) -> Column:
        """Return the month index of a date; negative if it falls before the first month."""
        return 12 * (F.year(day) - self.first.year) + F.month(day) - self.first.month

    def end_of(self, month_index: Column) -> Column:
        """Return the last day of the month at the given index."""
        return last_day(add_months(lit(self.first), month_index))

    def extended_back(self, count: int) -> "Months":
        """Return this range extended to start ``count`` months earlier."""
        year, month = divmod(12 * self.first.year + self.first.month - 1 - count, 12)
        return Months(date(year, month + 1, 1), self.count + count)


TREND_MONTHS = Months(date(2021, 1, 1), 36)


def filter_valid_salaries(salaries: DataFrame) -> DataFrame:
    """Keep salary records with a non-null employee id and a parseable effective date."""
    with_id = salaries.filter(col("employee_id").isNotNull())
    return filter_parseable_dates(
        with_id.select("salary_id", "employee_id", *PAY_TERMS)
    )


def build_salary_periods(salaries: DataFrame) -> DataFrame:
    """Build contiguous salary validity periods per employee; ``valid_to`` is exclusive.

    Records are first deduplicated to one per employee and day, which bounds the window partition
    size even for a heavily shared id.
    """
    daily_salaries = latest_per_key(
        filter_valid_salaries(salaries),
        ["employee_id", "effective_date"],
        ["salary_id"],
    )
    employee_window = Window.partitionBy("employee_id").orderBy("effective_date")
    return daily_salaries.select(
        "employee_id",
        col("effective_date").alias("valid_from"),
        lead("effective_date").over(employee_window).alias("valid_to"),
        "salary_id",
        "base_salary",
        "bonus_pct",
        lag("base_salary").over(employee_window).alias("previous_base_salary"),
    )


def summarise_raises(periods: DataFrame) -> DataFrame:
    """Summarise percentage changes between consecutive positive base salaries by year."""
    previous = col("previous_base_salary")
    current = col("base_salary")
    salary_changes = periods.filter((previous > 0) & (current > 0)).select(
        F.year("valid_from").alias("effective_year"),
        ((100 * (current - previous)).cast("double") / previous.cast("double")).alias(
            "change"
        ),
    )
    change_pct = col("change")
    frequency = col("copies")
    return (
        rank_values(salary_changes, ["effective_year"], "change")
        .groupBy("effective_year")
        .agg(
            F.sum(frequency).alias("step_count"),
            F.sum(when(change_pct > 0, frequency).otherwise(0)).alias("raises"),
            F.sum(when(change_pct < 0, frequency).otherwise(0)).alias("cuts"),
            (F.sum(change_pct * frequency) / F.sum(frequency)).alias("avg_change_pct"),
            median_of_ranked("change").alias("median_change_pct"),
        )
    )


def compute_month_end_payroll(
    employees: DataFrame,
    salaries: DataFrame,
    group_column: str,
    amount: Column,
    months: Months,
) -> DataFrame:
    """Count employee rows with a salary in effect and sum ``amount`` per group and ``month``.

    To avoid a cross join of employees and months, each salary change becomes one delta row. Deltas
    are aggregated per group and month, and a running sum produces the totals.
    """
    indexed_salaries = filter_valid_salaries(salaries).select(
        "employee_id",
        greatest(months.number_of(col("effective_date")), lit(0)).alias("month"),
        "effective_date",
        "salary_id",
        "base_salary",
        "bonus_pct",
    )
    monthly_salaries = latest_per_key(
        indexed_salaries.filter(col("month") < months.count),
        ["employee_id", "month"],
        ["effective_date", "salary_id"],
    )
    employee_window = Window.partitionBy("employee_id").orderBy("month")
    measures = {
        "heads": lit(1),
        "priced": amount.isNotNull().cast("int"),
        "payroll": zeroifnull(amount),
    }
    deltas = monthly_salaries.withColumns(measures).select(
        "employee_id",
        "month",
        *(
            (col(name) - lag(name, 1, 0).over(employee_window)).alias(name)
            for name in measures
        ),
    )
    assignments = employees.groupBy("employee_id", group_column).count()
    group_window = Window.partitionBy(group_column).orderBy("month")
    totals = (
        lookup_join(assignments, deltas, ["employee_id"], "inner")
        .groupBy(group_column, "month")
        .agg(*(F.sum(col(name) * col("count")).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(group_window) for name in measures})
        .withColumn("next_change", lead("month", 1, months.count).over(group_window))
    )
    return totals.select(
        group_column,
        explode(sequence("month", col("next_change") - 1)).alias("month"),
        col("heads").alias("employee_count"),
        when(col("priced") > 0, col("payroll")).cast(TOTAL_TYPE).alias("total_payroll"),
    )


def salary_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's contiguous salary validity periods for point-in-time lookups.

    A period runs from its record's effective date until the next record's, and the last period is
    open-ended. If several records share a date, the one with the highest ``salary_id`` is kept.
    """
    return build_salary_periods(read_raw_table(spark, data_dir, "salaries"))


def salary_raise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raises and pay cuts per year, with the mean and exact median percentage change.

    Each base salary is compared with the employee's previous one. The median is included because
    data entry errors distort the mean.
    """
    return summarise_raises(
        build_salary_periods(read_raw_table(spark, data_dir, "salaries"))
    )


def monthly_payroll_trend(
    spark: SparkSession, data_dir: str, months: Months = TREND_MONTHS
) -> DataFrame:
    """Report each department's month-end payroll, using the salaries in effect at the time.

    Employees are counted under their department in the export, from their first dated salary on.
    """
    employees, salaries = read_raw_tables(spark, data_dir, "employees", "salaries")
    trend = compute_month_end_payroll(
        employees, salaries, "department_id", compensation(), months
    )
    return trend.select(months.end_of(col("month")).alias("month_end"), "*").drop(
        "month"
    )
