"""Tests for audits and data erasure, using synthetic employees and hand-computed results."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq

from crewledger.plans.governance import summarise_budgets_per_user
from crewledger.plans.pay_audits import (
    find_post_termination_pay,
    find_misstated_months,
    get_restatement_months,
    aggregate_corrections,
)
from crewledger.plans.snapshots import load_snapshots
from crewledger.schemas import RAW_TABLE_SCHEMAS
from crewledger.sources import files
from crewledger.streaming.ingest import EMPLOYEE_FEED_TABLE
from crewledger.workflows.erasure import (
    EMPLOYEES_TABLE,
    read_all_versions,
    copy_without_leavers,
)
from tests.support import assert_rows, collect_multiset, make_df

MARCH = date(2024, 3, 31)
JUNE = date(2024, 6, 30)
SEPTEMBER = date(2024, 9, 30)


def raw(table_name, rows):
    return make_df(RAW_TABLE_SCHEMAS[table_name], rows)


def salary_updates(*changes):
    rows = (
        (
            index,
            "f",
            datetime.fromisoformat(landed_at),
            index,
            id,
            salary,
            "0",
            "EUR",
            effective_date,
        )
        for index, (id, salary, effective_date, landed_at) in enumerate(changes)
    )
    return raw("salary_updates", rows)


def make_employee(id, **fields):
    return {"employee_id": id, "full_name": f"No. {id}", **fields}


def make_snapshots(*entries):
    return raw(
        "employee_snapshots",
        [make_employee(id, snapshot_date=day) for id, day in entries],
    )


def test_backdated_updates_restate_closed_months_across_years():
    employees = raw(
        "employees", [{"employee_id": id, "department_id": 9} for id in (1, 2)]
    )
    salaries = [
        (id, id, Decimal(100), Decimal(0), "EUR", "2020-01-01") for id in (1, 2)
    ]
    updates = salary_updates(
        (1, "130", "2023-11-15", "2024-01-10"), (2, "90", "2024-12-01", "2025-02-03")
    )
    months = get_restatement_months(updates)
    misstated = find_misstated_months(raw("salaries", salaries), updates, months)
    assert_rows(
        aggregate_corrections(misstated, employees, months),
        [
            (date(2023, 11, 30), 9, 1, 30, 0),
            (date(2023, 12, 31), 9, 1, 30, 0),
            (date(2024, 12, 31), 9, 1, 0, 10),
            (date(2025, 1, 31), 9, 1, 0, 10),
        ],
    )


def test_post_termination_pay_starts_at_first_snapshot_after_last_appearance():
    snapshots = make_snapshots(
        (1, MARCH), (2, MARCH), (2, SEPTEMBER), (3, JUNE), (3, SEPTEMBER)
    )
    effective_dates = [
        (1, "2024-06-29"),
        (1, "2024-06-30"),
        (2, "2024-07-01"),
        (4, "2024-07-01"),
    ]
    updates = salary_updates(
        *((id, "50", day, "2024-10-01") for id, day in effective_dates)
    )
    assert_rows(find_post_termination_pay(updates, snapshots), [(1, 1, JUNE, JUNE, 50)])


def test_restricted_users_see_only_their_own_department_budgets():
    employees = raw("employees", [{"department_id": 1}, {"department_id": 1}])
    departments = raw("departments", [(1, "Sales", "Oslo", 1), (2, "Legal", "Oslo", 3)])
    members = raw(
        "group_members", [("1", "staff"), ("ann", "staff"), ("boss", "hr_admin")]
    )
    grants = raw(
        "department_access", [("ann", 2), ("ann", 99), ("boss", 1), ("gone", 1)]
    )
    report = summarise_budgets_per_user(employees, departments, members, grants)
    assert_rows(
        report.select(
            "user_name", "department_id", "actual_headcount", "budget_status"
        ),
        [("1", 1, 2, "OVER BUDGET"), ("ann", 2, 0, "WITHIN BUDGET")],
    )


def test_erasure_removes_leaver_pii_from_files_of_all_versions(warehouse, tmp_path):
    first_copy, second_copy = (
        replace(warehouse, root=str(tmp_path / name)) for name in ("once", "twice")
    )
    landing_times = {
        1: datetime(2024, 6, 30, 23),
        2: datetime(2024, 7, 1),
        4: datetime(2024, 1, 1),
    }
    feed = [
        make_employee(id, landed_at=landed_at)
        for id, landed_at in landing_times.items()
    ]
    with files.temporary_folder(warehouse.spark, str(tmp_path)) as root:
        original = replace(warehouse, root=root)
        load_snapshots(
            original.table(EMPLOYEES_TABLE),
            make_snapshots((1, MARCH), (2, MARCH), (3, JUNE)),
        )
        original.table(EMPLOYEE_FEED_TABLE).append(raw("employee_updates", feed))
        copy_without_leavers(original, first_copy)
    copy_without_leavers(first_copy, second_copy)
    versions = read_all_versions(first_copy.table(EMPLOYEES_TABLE))
    assert_rows(
        versions.select("version", "employee_id", "full_name", "erased"),
        [(0, 1, None, True), (0, 2, "No. 2", False), (1, 3, "No. 3", False)],
    )
    assert collect_multiset(
        read_all_versions(second_copy.table(EMPLOYEES_TABLE))
    ) == collect_multiset(versions)
    name_columns = (
        pq.read_table(path)["full_name"] for path in tmp_path.rglob("*.parquet")
    )
    names = {name for column in name_columns for name in column.to_pylist()}
    assert names == {None, "No. 2", "No. 3", "No. 4"}
