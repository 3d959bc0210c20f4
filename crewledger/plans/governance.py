"""Access control: the PII column mask, the department row filter and reports that apply them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, grouping, zeroifnull

from crewledger.functions.pay import budget_columns, rounded_mean_sql, total
from crewledger.operators.joins import lookup_join, union_with_label
from crewledger.operators.policies import ColumnMask, Principal, RowFilter
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.enrichment import PAY_COLUMN, filter_with_salary, with_pay
from crewledger.sources.raw import read_raw_table, read_raw_tables

# ADMIN_GROUP is exempt from the row filter; PII_GROUP can read unmasked names and emails.
ADMIN_GROUP = "hr_admin"
PII_GROUP = "pii_hr_access"

PII_MASK = ColumnMask(["full_name", "email"], exempt_group=PII_GROUP)
DEPARTMENT_ROW_FILTER = RowFilter("department_id", exempt_group=ADMIN_GROUP)

MASK_READERS = (
    Principal("pii_reader", [PII_GROUP]),
    Principal("admin", [ADMIN_GROUP]),
    Principal("guest"),
)


def apply_access_policies(
    df: DataFrame, reader: Principal, grants: DataFrame | None = None
) -> DataFrame:
    """Apply the department row filter and the PII mask to employee rows for ``reader``."""
    return PII_MASK.apply(DEPARTMENT_ROW_FILTER.apply(df, reader, grants), reader)


def get_account_privileges(members: DataFrame) -> DataFrame:
    """Return one row per directory account, with its ``is_admin`` and ``sees_pii`` flags."""
    group = col("group_name")
    return members.groupBy("user_name").agg(
        bool_or(group == ADMIN_GROUP).alias("is_admin"),
        bool_or(group == PII_GROUP).alias("sees_pii"),
    )


def _aggregate_by_department(employee_pay: DataFrame) -> DataFrame:
    """Aggregate headcount and payroll by department.

    Access is granted per department, so accounts can join to these totals instead of employee rows.
    """
    return employee_pay.groupBy("department_id").agg(
        count("*").alias("heads"),
        count(PAY_COLUMN).alias("priced"),
        F.sum(PAY_COLUMN).alias("payroll"),
    )


def _get_non_admin_access(members: DataFrame, grants: DataFrame) -> DataFrame:
    return DEPARTMENT_ROW_FILTER.visible_values(
        get_account_privileges(members).filter(~col("is_admin")), grants
    )


def summarise_payroll_per_user(
    employee_pay: DataFrame,
    departments: DataFrame,
    members: DataFrame,
    grants: DataFrame,
) -> DataFrame:
    """Compute the payroll summary for each non-admin account, with the row filter applied."""
    totals = _aggregate_by_department(employee_pay).join(
        departments, "department_id", "left"
    )
    return (
        lookup_join(
            _get_non_admin_access(members, grants), totals, ["department_id"], "inner"
        )
        .groupBy("user_name", "department_name", "location")
        .agg(
            F.sum("heads").alias("employee_count"),
            total("payroll").alias("total_payroll"),
            expr(rounded_mean_sql("sum(payroll)", "sum(priced)")).alias(
                "avg_compensation"
            ),
        )
    )


def summarise_budgets_per_user(
    paid_employees: DataFrame,
    departments: DataFrame,
    members: DataFrame,
    grants: DataFrame,
) -> DataFrame:
    """Compute each non-admin account's budget report over the known departments it can access."""
    headcounts = departments.join(
        paid_employees.groupBy("department_id").count(), "department_id", "left"
    )
    report = headcounts.select(
        *departments.columns, *budget_columns(zeroifnull("count"))
    )
    return lookup_join(
        _get_non_admin_access(members, grants), report, ["department_id"], "inner"
    )


def compute_access_exposure(
    employee_pay: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """Compute the row count, department count and payroll each account sees under the row filter.

    Admins are joined to a single company-wide total rather than to every department.
    """
    join_keys = ["is_admin", "department_id"]
    totals = (
        _aggregate_by_department(employee_pay)
        .withColumn("departments", col("department_id").isNotNull().cast("int"))
        .rollup("department_id")
        .agg(
            (grouping("department_id") == 1).alias("is_admin"),
            *(F.sum(name).alias(name) for name in ("heads", "departments", "payroll")),
        )
    )
    users = get_account_privileges(members)
    non_admin_access = lookup_join(
        _get_non_admin_access(members, grants), users, ["user_name"]
    )
    # Add one row per account with a null department_id. In the null-safe join, it matches the
    # company-wide total for admins and nothing for other accounts.
    access_scopes = non_admin_access.unionByName(users, allowMissingColumns=True)
    visible_totals = totals.filter(col("is_admin") | col("department_id").isNotNull())
    return (
        lookup_join(access_scopes, visible_totals, join_keys, nulls_match=True)
        .groupBy(*users.columns)
        .agg(
            zeroifnull(F.sum("heads")).alias("visible_rows"),
            zeroifnull(F.sum("departments")).alias("visible_departments"),
            zeroifnull(total("payroll")).alias("visible_payroll"),
        )
    )


def _build_row_filter_readers(departments: DataFrame) -> dict[str, Principal]:
    min_department_id = departments.agg(F.min("department_id")).first()[0]
    return {
        "admin": Principal("admin", [ADMIN_GROUP]),
        "manager": Principal(f"{min_department_id}"),
        "padded": Principal(f"0{min_department_id}"),
        "guest": Principal("guest"),
    }


def pii_column_mask(
    spark: SparkSession, data_dir: str, readers: Sequence[Principal] = MASK_READERS
) -> DataFrame:
    """Return the employee table as seen by a PII reader, an admin and a guest.

    All three see every row, but only the PII reader sees names and emails. Admin privileges do not
    grant access to PII.
    """
    employees = read_raw_table(spark, data_dir, "employees")
    masked_by_reader = {
        reader.name: PII_MASK.apply(employees, reader) for reader in readers
    }
    return union_with_label(masked_by_reader, "reader")


def department_row_filter(
    spark: SparkSession, data_dir: str, readers: Mapping[str, Principal] | None = None
) -> DataFrame:
    """Return enriched rows as seen by an admin, a manager, a zero-padded account and a guest.

    The manager account is named after the lowest department ID and sees that department. The same
    name with a leading zero sees no rows, as does the guest, and neither raises an error.
    """
    employees, salaries, departments = read_raw_tables(spark, data_dir, *EXPORTS)
    employee_pay = with_pay(employees, salaries).select(
        "employee_id", "department_id", "job_title", PAY_COLUMN
    )
    readers = readers or _build_row_filter_readers(departments)
    filtered_by_reader = {
        label: DEPARTMENT_ROW_FILTER.apply(employee_pay, reader)
        for label, reader in readers.items()
    }
    return union_with_label(filtered_by_reader, "reader")


def governed_payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payroll summary for each non-admin user, limited to the rows they can access.

    Users can access their granted departments and the department whose ID matches their user name.
    Access is filtered before grouping by department name, so a restricted department's totals never
    leak through another department with the same name.
    """
    employees, salaries, departments, members, grants = read_raw_tables(
        spark, data_dir, *EXPORTS, "group_members", "department_access"
    )
    return summarise_payroll_per_user(
        with_pay(employees, salaries), departments, members, grants
    )


def governed_headcount_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount versus budget for the departments each non-admin user can access.

    Other departments are excluded entirely. Filtering only the employees would report those
    departments with zero headcount and expose their budgets.
    """
    employees, salaries, departments, members, grants = read_raw_tables(
        spark, data_dir, *EXPORTS, "group_members", "department_access"
    )
    return summarise_budgets_per_user(
        filter_with_salary(employees, salaries), departments, members, grants
    )


def access_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of employee rows and the total payroll each account can access.

    Returns one row per directory account with its privileges, to help identify over-privileged
    accounts in access reviews.
    """
    employees, salaries, members, grants = read_raw_tables(
        spark, data_dir, "employees", "salaries", "group_members", "department_access"
    )
    return compute_access_exposure(with_pay(employees, salaries), members, grants)
