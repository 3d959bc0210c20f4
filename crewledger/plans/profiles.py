"""Approximate statistics for the largest tables: percentiles, distinct counts and hot keys."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
)

from crewledger.operators.joins import union_with_label
from crewledger.operators.sketches import (
    SKETCH_BITS,
    coalesce_for_sketching,
    frequent_values,
    profile_columns,
)
from crewledger.plans.pay_history import filter_valid_salaries
from crewledger.plans.salary_types import dated
from crewledger.schemas import AMOUNT_TYPE, EMPLOYEE_COLUMNS
from crewledger.sources.raw import read_raw_table
from crewledger.sources.warehouse import Warehouse

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# KLL sketch size that keeps the rank error of a percentile below 0.1%.
PERCENTILE_SKETCH_SIZE = 4096

HOT_KEY_COLUMNS = (
    "salaries.employee_id",
    "salary_updates.employee_id",
    "employees.department_id",
    "employees.manager_id",
)


def estimate_yearly_percentiles(salaries: DataFrame) -> DataFrame:
    """Estimate base salary percentiles per year, grouping records with a null date separately.

    The sketch stores integer cents rather than doubles, so each estimate is an actual salary value.
    """
    cents = (col("base_salary") * 100).cast("bigint")
    percentile_cols = (
        (kll_sketch_get_quantile_bigint("sketch", lit(quantile)) * lit(Decimal("0.01")))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, quantile in PERCENTILES.items()
    )
    return (
        coalesce_for_sketching(dated(salaries.filter(col("base_salary").isNotNull())))
        .groupBy(F.year("effective_date").alias("effective_year"))
        .agg(
            count("*").alias("record_count"),
            kll_sketch_agg_bigint(cents, PERCENTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("effective_year", "record_count", *percentile_cols)
    )


def build_monthly_sketches(salaries: DataFrame) -> DataFrame:
    """Return the record count and a mergeable HLL sketch of employee IDs for each month."""
    return (
        coalesce_for_sketching(filter_valid_salaries(salaries))
        .groupBy(trunc("effective_date", "month").alias("month"))
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg("employee_id", SKETCH_BITS).alias("employees"),
        )
    )


def estimate_distinct_employees(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employees per month, per year and overall from the monthly sketches."""
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    return (
        sketches.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("record_count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("employees")).alias("approx_employees"),
        )
    )


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate base salary percentiles per year over the full salary history.

    Computes p25, p50, p90, p99 and the exact record count in a single pass, without sorting.
    """
    return estimate_yearly_percentiles(read_raw_table(spark, data_dir, "salaries"))


def approx_employees_with_pay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct employees with a salary record per month, per year and overall.

    Distinct counts are not additive, but sketches can be merged. One sketch is stored per month
    and rolled up to longer periods without rescanning the salaries.
    """
    table = Warehouse.scratch(spark).table("silver.monthly_pay_sketches")
    table.overwrite(build_monthly_sketches(read_raw_table(spark, data_dir, "salaries")))
    return estimate_distinct_employees(table.read())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count and cardinality of each column per snapshot to detect data drift.

    Row and null counts are exact; distinct counts are approximate.
    """
    snapshots = read_raw_table(spark, data_dir, "employee_snapshots")
    return profile_columns(snapshots, "snapshot_date", EMPLOYEE_COLUMNS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as shared or default IDs, in the salary and employee tables.

    Hot keys skew joins and distort averages. Any key in at least 1% of a column's rows is listed.
    """

    def find_hot_keys(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return frequent_values(read_raw_table(spark, data_dir, table), column)

    return union_with_label(
        {name: find_hot_keys(name) for name in HOT_KEY_COLUMNS}, "source_column"
    )
