"""Serving layer: the warehouse data that each user can query through the secure SQL views."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, min_by, struct, zeroifnull

from crewledger.functions.pay import total
from crewledger.parallel import run_concurrently
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.defaults import EXPORT_DATE
from crewledger.plans.enrichment import ENRICHED_TABLE, PAY_COLUMN
from crewledger.plans.gold import DEPARTMENTS_TABLE, PAYROLL_VIEW
from crewledger.plans.governance import get_account_privileges
from crewledger.plans.secure_views import (
    ACCESS_LISTS,
    DIRECTORY,
    GRANTS,
    SECURE_SUFFIX,
    publish_views_for,
)
from crewledger.sources.raw import get_raw_path
from crewledger.sources.warehouse import Warehouse
from crewledger.workflows.full_run import export_inputs, run_on_paths


def select_representative_users(
    members: DataFrame, grants: DataFrame, departments: DataFrame
) -> list[str]:
    """Return up to five users who together exercise every access rule.

    For each combination of admin and PII privileges, select the account with the most department
    grants, breaking ties by name. Also include the account named after the lowest department ID.
    """
    grant_counts_df = grants.groupBy("user_name").agg(
        count_distinct("department_id").alias("granted")
    )
    user_with_most_grants = min_by(
        "user_name", struct(-zeroifnull("granted"), "user_name")
    )
    users_df = (
        get_account_privileges(members)
        .join(grant_counts_df, "user_name", "left")
        .groupBy("is_admin", "sees_pii")
        .agg(user_with_most_grants.alias("user_name"))
        .select("user_name")
    )
    department_user_df = departments.agg(F.min("department_id").cast("string"))
    return sorted(
        {row[0] for row in users_df.union(department_user_df).dropna().collect()}
    )


def read_user_views(warehouse: Warehouse, user_name: str, suffix: str) -> DataFrame:
    """Read a user's enriched rows and total payroll from their own secure views."""
    total_payroll = (
        warehouse.view(PAYROLL_VIEW + suffix).agg(total("total_payroll")).scalar()
    )
    return warehouse.view(ENRICHED_TABLE + suffix).select(
        lit(user_name).alias("user_name"),
        *("employee_id", "full_name", "email", "department_id", PAY_COLUMN),
        total_payroll.alias("reader_payroll"),
    )


def workflow_secure_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow and return the rows that representative users see in the secure views.

    Each user sees the enriched rows for their departments and a payroll total over only those
    rows. Names and emails are masked without PII access. This shows that the access policies are
    enforced through to the gold layer.
    """
    warehouse = Warehouse.scratch(spark)
    access_paths = {name: get_raw_path(data_dir, name) for name in ACCESS_LISTS}
    run_on_paths(
        warehouse, export_inputs(spark, data_dir, EXPORTS) | access_paths, EXPORT_DATE
    )
    users = select_representative_users(
        *map(warehouse.view, (DIRECTORY, GRANTS, DEPARTMENTS_TABLE))
    )

    def publish_and_read_views(index: int, user_name: str) -> DataFrame:
        publish_views_for(warehouse, user_name, f"_reader_{index}")
        return read_user_views(warehouse, user_name, f"_reader_{index}")

    user_dfs = run_concurrently(
        spark, *(partial(publish_and_read_views, *args) for args in enumerate(users))
    )
    return reduce(
        DataFrame.union,
        user_dfs or [read_user_views(warehouse, "", SECURE_SUFFIX).limit(0)],
    )
