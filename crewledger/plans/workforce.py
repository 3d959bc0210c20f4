"""Headcount movement, budget trend and cohort retention reports over employee snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    when,
    year,
    zeroifnull,
)

from crewledger.functions.pay import OVER_BUDGET, budget_columns
from crewledger.functions.text import read_date
from crewledger.operators.joins import lookup_join
from crewledger.plans.snapshots import ExportDates
from crewledger.sources.raw import read_raw_table, read_raw_tables


def compute_headcount_movement(snapshots_df: DataFrame) -> DataFrame:
    """Count joiners, leavers and transfers in and out per snapshot and department.

    Each row is used in two comparisons: as the current side for its own snapshot and the previous
    side for the next. An employee who enters or leaves a department counts as a transfer if they
    appear in both snapshots, in any department.
    """
    dates = ExportDates.of(snapshots_df)
    in_previous = col("was")
    in_current = col("now")
    in_both = col("stayed")
    exploded_df = (
        snapshots_df.filter(col("employee_id").isNotNull())
        .withColumn("was", explode(lit([False, True])))
        .withColumn("version", dates.version() + in_previous.cast("int"))
        .filter(col("version").between(1, len(dates.days) - 1))
    )
    presence_aggs = bool_or(in_previous).alias("was"), bool_or(~in_previous).alias(
        "now"
    )
    employee_keys = ["version", "employee_id"]
    department_presence_df = exploded_df.groupBy(*employee_keys, "department_id").agg(
        *presence_aggs
    )
    company_presence_df = department_presence_df.groupBy(*employee_keys).agg(
        (bool_or(in_previous) & bool_or(in_current)).alias("stayed")
    )
    count_conditions = {
        "opening": in_previous,
        "joiners": ~in_previous & ~in_both,
        "transfers_in": ~in_previous & in_both,
        "leavers": ~in_current & ~in_both,
        "transfers_out": ~in_current & in_both,
        "closing": in_current,
    }
    return (
        lookup_join(department_presence_df, company_presence_df, employee_keys)
        .groupBy(dates.day_of(col("version")).alias("snapshot_date"), "department_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def compute_budget_trend(
    snapshots_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Compute headcount versus budget and the over-budget streak per snapshot and department."""
    dates = ExportDates.of(snapshots_df)
    group_keys = ["snapshot_date", "department_id"]
    headcount_df = snapshots_df.groupBy(*group_keys).agg(
        count_distinct("employee_id").alias("staff")
    )
    exploded_dates = posexplode(dates.array()).alias("version", "snapshot_date")
    variance_df = (
        departments_df.select("department_id", "head_count_budget", exploded_dates)
        .join(headcount_df, group_keys, "left")
        .select(*group_keys, "version", *budget_columns(zeroifnull("staff")))
    )
    within_budget_version = when(
        col("budget_status") != OVER_BUDGET, col("version")
    ).otherwise(-1)
    last_within_budget = F.max(within_budget_version).over(
        Window.partitionBy("department_id").orderBy("version")
    )
    streak = (col("version") - last_within_budget).cast("bigint")
    return variance_df.withColumn("over_streak", streak).drop("version")


def compute_cohort_retention(snapshots_df: DataFrame) -> DataFrame:
    """Compute retention per hire year and snapshot for the employees in the first snapshot."""
    dates = ExportDates.of(snapshots_df)
    first_snapshot_date = dates.day_of(lit(0))

    def is_present_on(snapshot_date: Column) -> Column:
        return array_contains("seen", snapshot_date)

    cohort_hire_date = F.min(
        when(col("snapshot_date") == first_snapshot_date, read_date("hire_date"))
    )
    employees_df = (
        snapshots_df.filter(col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            year(cohort_hire_date).alias("hire_year"),
            collect_set("snapshot_date").alias("seen"),
        )
    )
    return (
        employees_df.filter(is_present_on(first_snapshot_date))
        .withColumn("snapshot_date", explode(dates.array()))
        .groupBy("hire_year", "snapshot_date")
        .agg(
            count("*").alias("cohort_size"),
            count_if(is_present_on(col("snapshot_date"))).alias("retained"),
        )
        .withColumn("retention_rate", col("retained") / col("cohort_size"))
    )


def headcount_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's joiners, leavers and transfers between consecutive snapshots.

    The movements reconcile ``opening`` to ``closing`` and separate turnover from reorganisation.
    """
    return compute_headcount_movement(
        read_raw_table(spark, data_dir, "employee_snapshots")
    )


def budget_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's headcount against budget across all snapshots.

    Every employee in a snapshot counts, with or without a salary. ``over_streak`` is the number of
    consecutive snapshots over budget, which distinguishes sustained overruns from temporary ones.
    """
    return compute_budget_trend(
        *read_raw_tables(spark, data_dir, "employee_snapshots", "departments")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many employees in each hire-year cohort remain in later snapshots.

    Cohorts are fixed by the first snapshot. An employee who returns after an absence counts as
    retained again.
    """
    return compute_cohort_retention(
        read_raw_table(spark, data_dir, "employee_snapshots")
    )
