"""Tests for column masks and row filters on DataFrames and SQL views. All PII is synthetic."""

import pytest
from pyspark.sql.functions import col

from crewledger.operators.policies import Principal
from crewledger.plans.governance import apply_access_policies
from crewledger.plans.secure_views import (
    DIRECTORY,
    GRANTS,
    create_policy_functions,
    create_secure_view,
)
from crewledger.schemas import DEPARTMENT_ACCESS_SCHEMA, GROUP_MEMBERS_SCHEMA
from crewledger.sources.raw import read_raw_table
from tests.support import (
    assert_rows,
    collect_multiset,
    make_df,
    get_query_plan,
    get_sample_dir,
)

EMPLOYEES = [
    (7, "Ann", "ann@staff.example"),
    (8, "Bo", "bo@staff.example"),
    (None, "Cy", None),
]
MASKED_EMPLOYEES = [(department, None, None) for department, _, _ in EMPLOYEES]
MALFORMED_DEPARTMENT_IDS = ["07", " 7", "+7", "7.0", "9" * 30, "7 OR true", "", None]


@pytest.fixture
def staff():
    return make_df("department_id bigint, full_name string, email string", EMPLOYEES)


@pytest.mark.parametrize(
    "reader, expected",
    [
        (Principal("x", ["hr_admin", "pii_hr_access"]), EMPLOYEES),
        (Principal("x", ["hr_admin"]), MASKED_EMPLOYEES),
        (Principal("7", ["pii_hr_access"]), EMPLOYEES[:1]),
        (Principal("7", ["HR_Admin", "pii_hr_access_old"]), MASKED_EMPLOYEES[:1]),
        *((Principal(name), []) for name in MALFORMED_DEPARTMENT_IDS),
    ],
)
def test_principals_see_only_authorised_rows_and_columns(staff, reader, expected):
    assert_rows(apply_access_policies(staff, reader), expected)


def test_grants_add_departments_without_duplicating_rows(staff):
    grants_df = make_df(
        DEPARTMENT_ACCESS_SCHEMA, [("7", 8), ("7", 8), ("7", 7), ("7", None), (None, 8)]
    )
    assert_rows(
        apply_access_policies(staff, Principal("7"), grants_df), MASKED_EMPLOYEES[:2]
    )
    assert_rows(apply_access_policies(staff, Principal(None), grants_df), [])


def test_filters_do_not_leak_masked_values(staff):
    assert_rows(
        apply_access_policies(staff, Principal("7")).filter(col("full_name") == "Ann"),
        [],
    )


def test_policies_are_pushed_down_to_scan(spark):
    plan = get_query_plan(
        apply_access_policies(
            read_raw_table(spark, get_sample_dir(), "employees"), Principal("7")
        )
    )
    read_schema = next(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "EqualTo(department_id,7)" in plan
    assert "full_name" not in read_schema and "email" not in read_schema


def test_secure_views_reflect_current_user_group_membership(spark, warehouse, staff):
    user = spark.sql("SELECT current_user()").first()[0]

    def make_group_members_df(*groups):
        other_memberships = [("other", "hr_admin"), ("other", "pii_hr_access")]
        return make_df(
            GROUP_MEMBERS_SCHEMA,
            [*other_memberships, *((user, group) for group in groups)],
        )

    warehouse.store("silver.staff", staff)
    warehouse.store(DIRECTORY, make_group_members_df())
    warehouse.store(GRANTS, make_df(DEPARTMENT_ACCESS_SCHEMA, [("other", 7)]))
    for _ in range(2):
        create_policy_functions(warehouse)
        create_secure_view(warehouse, "silver.staff")
        assert_rows(warehouse.view("silver.staff_secure"), [])
    warehouse.store(
        GRANTS, make_df(DEPARTMENT_ACCESS_SCHEMA, [(user, 7), (user, 7), (user, None)])
    )
    assert_rows(warehouse.view("silver.staff_secure"), MASKED_EMPLOYEES[:1])
    warehouse.store(DIRECTORY, make_group_members_df("hr_admin"))
    assert_rows(warehouse.view("silver.staff_secure"), MASKED_EMPLOYEES)
    warehouse.store(DIRECTORY, make_group_members_df("hr_admin", "pii_hr_access"))
    assert_rows(warehouse.view("silver.staff_secure"), EMPLOYEES)
    assert "Join" not in get_query_plan(warehouse.view("silver.staff_secure"))


def test_sql_policies_match_dataframe_policies_for_named_principals(warehouse, staff):
    principals = [
        Principal("7", ["pii_hr_access"]),
        Principal("07"),
        Principal("o'{x}\\ OR true --"),
    ]
    grants_df = make_df(
        DEPARTMENT_ACCESS_SCHEMA, [("7", 8), (principals[2].name, 8), (None, 7)]
    )
    warehouse.store("silver.staff", staff)
    warehouse.store(DIRECTORY, make_df(GROUP_MEMBERS_SCHEMA, [("7", "pii_hr_access")]))
    warehouse.store(GRANTS, grants_df)
    create_policy_functions(warehouse)
    for principal in principals:
        create_secure_view(warehouse, "silver.staff", principal.name, "_theirs")
        assert collect_multiset(
            warehouse.view("silver.staff_theirs")
        ) == collect_multiset(apply_access_policies(staff, principal, grants_df))
