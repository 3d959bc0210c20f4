"""SQL functions for column masking and row-level security, and the views that apply them."""

from crewledger.plans.enrichment import ENRICHED_TABLE
from crewledger.plans.gold import (
    DEPARTMENTS_TABLE,
    publish_headcount_view,
    publish_payroll_view,
)
from crewledger.plans.governance import DEPARTMENT_ROW_FILTER, PII_MASK
from crewledger.plans.title_history import HISTORY_TABLE
from crewledger.sources.warehouse import Warehouse, quoted

ACCESS_LISTS = ("group_members", "department_access")
DIRECTORY, GRANTS = (f"bronze.{name}" for name in ACCESS_LISTS)
SECURE_SUFFIX = "_secure"
MASK_FUNCTION = "silver.unless_masked"
ROW_FILTER_FUNCTION = "silver.may_read_department"

_MASK_DEFINITION = f"""
    (personal STRING, memberships ARRAY<STRING>) RETURNS STRING
    RETURN if(array_contains(memberships, '{PII_MASK.exempt_group}'), personal, NULL)
"""
_ROW_FILTER_DEFINITION = f"""
    (department BIGINT, reader STRING, memberships ARRAY<STRING>, granted ARRAY<BIGINT>)
    RETURNS BOOLEAN
    RETURN (array_contains(memberships, '{DEPARTMENT_ROW_FILTER.exempt_group}')
            OR CAST(department AS STRING) = reader
            OR array_contains(granted, department)) IS TRUE
"""


def create_policy_functions(warehouse: Warehouse) -> None:
    """Create or replace the column mask and row filter SQL functions."""
    warehouse.create_function(MASK_FUNCTION, _MASK_DEFINITION)
    warehouse.create_function(ROW_FILTER_FUNCTION, _ROW_FILTER_DEFINITION)


def create_secure_view(
    warehouse: Warehouse,
    table: str,
    user: str | None = None,
    suffix: str = SECURE_SUFFIX,
) -> None:
    """Create a masked, row-filtered view of a registered table, named ``table + suffix``.

    Policies are evaluated for ``user``, or for the querying user if it is None. Memberships and
    grants are looked up once per statement, so access changes apply immediately and need no join.
    """
    user_sql = (
        "current_user()"
        if user is None
        else f"CAST(X'{user.encode().hex()}' AS STRING)"
    )
    groups_sql = f"(SELECT collect_set(group_name) FROM {{directory}} WHERE user_name = {user_sql})"
    grants_sql = f"(SELECT collect_set(department_id) FROM {{grants}} WHERE user_name = {user_sql})"
    select_list = ", ".join(
        (
            f"{{mask}}({column}, {groups_sql}) AS {column}"
            if column in PII_MASK.columns
            else quoted(column)
        )
        for column in warehouse.view(table).columns
    )
    is_visible = f"{{may_read}}({DEPARTMENT_ROW_FILTER.column}, {user_sql}, {groups_sql}, {grants_sql})"
    warehouse.create_view(
        table + suffix,
        f"SELECT {select_list} FROM {{table}} WHERE {is_visible}",
        table=table,
        directory=DIRECTORY,
        grants=GRANTS,
        mask=MASK_FUNCTION,
        may_read=ROW_FILTER_FUNCTION,
    )


def publish_views_for(warehouse: Warehouse, user: str | None, suffix: str) -> None:
    """Create secure views of the two silver tables and build both gold views on top of them.

    Departments are filtered too. Otherwise, restricted departments would appear with zero
    headcount and expose their budgets.
    """
    for table in (ENRICHED_TABLE, HISTORY_TABLE, DEPARTMENTS_TABLE):
        create_secure_view(warehouse, table, user, suffix)
    publish_payroll_view(warehouse, suffix)
    publish_headcount_view(warehouse, suffix)


def publish_secure_views(warehouse: Warehouse) -> None:
    """Publish the ``_secure`` views, which enforce the access policies for the querying user."""
    create_policy_functions(warehouse)
    publish_views_for(warehouse, None, SECURE_SUFFIX)
