"""Gold views for payroll by department and headcount versus budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from crewledger.functions.pay import budget_status, rounded_mean_sql
from crewledger.plans.enrichment import (
    ENRICHED_TABLE,
    PAY_COLUMN,
    build_enriched_warehouse,
)
from crewledger.schemas import DEPARTMENTS_SCHEMA, TOTAL_TYPE
from crewledger.sources.raw import get_raw_path
from crewledger.sources.warehouse import Warehouse

DEPARTMENTS_TABLE = "bronze.departments"
PAYROLL_VIEW = "gold.dept_payroll_summary"
HEADCOUNT_VIEW = "gold.headcount_vs_budget"

_PAYROLL_QUERY = f"""
    SELECT department_name, location, count(*) AS employee_count,
           CAST(sum(pay) AS {TOTAL_TYPE.simpleString()}) AS total_payroll,
           {rounded_mean_sql("sum(pay)", "count(pay)")} AS avg_compensation
    FROM (SELECT department_name, location, {PAY_COLUMN} AS pay FROM {{enriched}})
    GROUP BY ALL
"""

# Aggregate before the join to avoid skew: both sides then have one row per department.
_HEADCOUNT_QUERY = """
    WITH staffed AS (SELECT department_id, count(*) AS staff FROM {enriched} GROUP BY ALL)
    SELECT department_id, department_name, location, head_count_budget,
           zeroifnull(staff) AS actual_headcount,
           zeroifnull(staff) - head_count_budget AS over_under_budget
    FROM {departments} LEFT JOIN staffed USING (department_id)
"""


def publish_payroll_view(warehouse: Warehouse, suffix: str = "") -> None:
    """Create or replace the ``gold.dept_payroll_summary`` view over the silver table.

    ``suffix`` is appended to both the view and table names, to build the view over
    access-controlled data.
    """
    warehouse.create_view(
        PAYROLL_VIEW + suffix, _PAYROLL_QUERY, enriched=ENRICHED_TABLE + suffix
    )


def publish_headcount_view(warehouse: Warehouse, suffix: str = "") -> None:
    """Create or replace ``gold.headcount_vs_budget``, including departments with no employees."""
    sources = {
        "enriched": ENRICHED_TABLE + suffix,
        "departments": DEPARTMENTS_TABLE + suffix,
    }
    warehouse.create_view(HEADCOUNT_VIEW + suffix, _HEADCOUNT_QUERY, **sources)


def read_payroll_report(warehouse: Warehouse) -> DataFrame:
    """Read the payroll view, sorted by total payroll descending."""
    return warehouse.view(PAYROLL_VIEW).orderBy(desc_nulls_last("total_payroll"))


def read_budget_report(warehouse: Warehouse) -> DataFrame:
    """Read the headcount view and add ``budget_status``, sorted by budget variance descending."""
    variance = col("over_under_budget")
    report = warehouse.view(HEADCOUNT_VIEW).withColumn(
        "budget_status", budget_status(variance)
    )
    return report.orderBy(variance.desc_nulls_last())


def gold_dept_payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, total payroll and average compensation by department name and location.

    The view is defined over the stored enriched table, so it reflects every refresh of that table.
    """
    warehouse = build_enriched_warehouse(spark, data_dir)
    publish_payroll_view(warehouse)
    return read_payroll_report(warehouse)


def gold_headcount_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's paid headcount with its headcount budget.

    The view is defined over the stored enriched table, so it reflects every refresh of that table.
    """
    warehouse = build_enriched_warehouse(spark, data_dir)
    warehouse.register_files(
        DEPARTMENTS_TABLE,
        DEPARTMENTS_SCHEMA.names,
        get_raw_path(data_dir, "departments"),
    )
    publish_headcount_view(warehouse)
    return read_budget_report(warehouse)
