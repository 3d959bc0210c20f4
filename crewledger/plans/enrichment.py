"""Silver table of employees enriched with tenure, current pay and department."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crewledger.functions.pay import compensation
from crewledger.functions.text import read_date
from crewledger.functions.times import tenure_years
from crewledger.operators.joins import lookup_join
from crewledger.operators.keys import latest_per_key
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.defaults import EXPORT_DATE
from crewledger.plans.salary_types import PAY_TERMS, dated
from crewledger.schemas import DEPARTMENTS_SCHEMA, EMPLOYEE_COLUMNS
from crewledger.sources.raw import read_raw_table, read_raw_tables
from crewledger.sources.warehouse import Warehouse

ENRICHED_TABLE = "silver.employees_enriched"
PAY_COLUMN = "total_monthly_compensation"


def latest_records(salaries: DataFrame) -> DataFrame:
    """Return the latest salary record for each employee.

    Null effective dates rank last, and ties are broken by the highest ``salary_id``.
    """
    return latest_per_key(
        dated(salaries), ["employee_id"], ["effective_date", "salary_id"]
    )


def current_pay(salaries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest pay terms and total compensation for each non-null ``employee_id``."""
    records = salaries.select("salary_id", "employee_id", *PAY_TERMS, *extra_columns)
    latest = latest_records(records.filter(col("employee_id").isNotNull()))
    return latest.drop("salary_id").withColumn(PAY_COLUMN, compensation())


def with_pay(
    employees: DataFrame,
    salaries: DataFrame,
    *extra_columns: str,
    pay: DataFrame | None = None
) -> DataFrame:
    """Inner join employees to their current pay, preserving duplicate employee rows.

    Pass ``pay`` to reuse a precomputed ``current_pay`` result for the same salaries.
    """
    if pay is None:
        pay = current_pay(salaries, *extra_columns)
    return lookup_join(employees, pay, ["employee_id"], "inner")


def filter_with_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return the employee rows that ``with_pay`` keeps, for jobs that only need counts."""
    return lookup_join(
        employees, salaries.select("employee_id").distinct(), ["employee_id"], "semi"
    )


def with_department(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the department name, location and budget, leaving nulls for unmatched rows."""
    return lookup_join(
        df, departments.select(*DEPARTMENTS_SCHEMA.names), ["department_id"]
    )


def enrich(
    employees: DataFrame,
    salaries: DataFrame,
    departments: DataFrame,
    run_date: date,
    pay: DataFrame | None = None,
) -> DataFrame:
    """The rows of ``silver.employees_enriched``, with tenure counted up to the run date."""
    employees_with_tenure = (
        employees.select(*EMPLOYEE_COLUMNS)
        .withColumn("hire_date", read_date("hire_date"))
        .withColumn("tenure_years", tenure_years(col("hire_date"), run_date))
    )
    return with_department(
        with_pay(employees_with_tenure, salaries, pay=pay), departments
    )


def build_enriched_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> Warehouse:
    """Create a scratch warehouse with the full enriched table, built from ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.store(
        ENRICHED_TABLE, enrich(*read_raw_tables(spark, data_dir, *EXPORTS), run_date)
    )
    return warehouse


def find_enrichment_gaps(
    employees: DataFrame, salaries: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return rows that enrichment drops or leaves incomplete, with the first matching reason."""
    pay = current_pay(salaries).select(
        "employee_id", PAY_COLUMN, lit(True).alias("paid")
    )
    department_ids = departments.select("department_id", lit(True).alias("known"))
    joined = lookup_join(
        lookup_join(employees, pay, ["employee_id"]), department_ids, ["department_id"]
    )
    gap_reason = (
        when(col("employee_id").isNull(), "no_id")
        .when(col("paid").isNull(), "no_salary")
        .when(col(PAY_COLUMN).isNull(), "no_compensation")
        .when(col("department_id").isNull(), "no_department")
        .when(col("known").isNull(), "unknown_department")
    )
    return joined.filter(gap_reason.isNotNull()).select(
        "employee_id",
        "department_id",
        gap_reason.alias("gap"),
        col("paid").isNull().alias("dropped"),
    )


def latest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest salary record for each ``employee_id``, including the null ID.

    The warehouse treats this record as current pay. Future-dated records are included. A record
    with an unparseable date is selected only if the employee has no record with a valid date.
    """
    return latest_records(read_raw_table(spark, data_dir, "salaries"))


def silver_employees_enriched(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Write and return the employee table with tenure, latest salary, compensation and department.

    This table is the source for the gold views. It has one row per employee row with a matching
    salary record. Rows with an unknown department are kept, with null department columns.
    """
    return (
        build_enriched_warehouse(spark, data_dir, run_date).table(ENRICHED_TABLE).read()
    )


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employees excluded from the gold totals or counted without pay or a department.

    Returns one row per affected employee row, with the reason in ``gap``. ``dropped`` flags rows
    that are missing from the enriched table.
    """
    return find_enrichment_gaps(*read_raw_tables(spark, data_dir, *EXPORTS))
