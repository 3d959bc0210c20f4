"""Tests for change data feeds and incrementally maintained tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crewledger.operators.changes import (
    apply_changes,
    diff,
    diff_copies,
    read_changes,
    record_changes,
    write_changes,
    upsert,
)
from crewledger.plans.pay_refresh import IncrementalPayrollTotals
from crewledger.plans.snapshots import EmployeeReplica, load_snapshots
from crewledger.schemas import EMPLOYEES_SCHEMA, SALARIES_SCHEMA, SALARY_UPDATES_SCHEMA
from crewledger.workflows.drills import StopsBeforePublishing, failing
from tests.support import assert_rows, make_df, get_query_plan

SCHEMA = "employee_id bigint, title string"
BEFORE = [(1, "same"), (2, None), (3, "gone"), (4, None), (5, "lost")]
AFTER = [(1, "same"), (2, None), (4, "found"), (5, None), (6, None)]


def test_diff_emits_changes_that_reproduce_target_state():
    before = make_df(SCHEMA, BEFORE)
    feed = diff(before, make_df(SCHEMA, AFTER), ["employee_id"])
    assert_rows(
        feed,
        [
            (3, "delete", "gone"),
            (4, "update_preimage", None),
            (4, "update_postimage", "found"),
            (5, "update_preimage", "lost"),
            (5, "update_postimage", None),
            (6, "insert", None),
        ],
    )
    assert_rows(apply_changes(before, feed, ["employee_id"]), AFTER)


def test_diff_without_keys_counts_duplicates():
    before = make_df("n int", zip([1, 1, None]))
    after = make_df("n int", zip([1, None, 2, 2]))
    assert_rows(diff(before, after, []), [("delete", 1), ("insert", 2), ("insert", 2)])


def test_diff_copies_emits_update_only_for_non_null_key_with_one_delete_and_one_insert():
    before = make_df(
        SCHEMA, [(None, "a"), (1, None), (2, "a"), (2, "a"), (3, "a"), (3, "a")]
    )
    after = make_df(SCHEMA, [(None, "b"), (1, ""), (2, "b"), (3, "a"), (3, "b")])
    assert_rows(
        diff_copies(before, after, ["employee_id"]),
        [
            *[("delete", None, "a"), ("insert", None, "b")],
            *[("update_preimage", 1, None), ("update_postimage", 1, "")],
            *[("delete", 2, "a"), ("delete", 2, "a"), ("insert", 2, "b")],
            *[("update_preimage", 3, "a"), ("update_postimage", 3, "b")],
        ],
    )
    assert_rows(
        diff_copies(make_df(SCHEMA, []), make_df(SCHEMA, []), ["employee_id"]), []
    )


def test_diff_copies_scans_each_version_once(table):
    for rows in (BEFORE, AFTER):
        table.overwrite(make_df(SCHEMA, rows))
    feed = diff_copies(table.read(0), table.read(1), ["employee_id"])
    assert len(feed.collect()) == 6
    final_plan = get_query_plan(feed).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 2


def test_upsert_overwrites_with_nulls_and_never_deletes():
    assert_rows(
        upsert(make_df(SCHEMA, BEFORE), make_df(SCHEMA, AFTER), ["employee_id"]),
        [
            (1, "same", "unchanged"),
            (2, None, "unchanged"),
            (3, "gone", "unchanged"),
            (4, "found", "updated"),
            (5, None, "updated"),
            (6, None, "inserted"),
        ],
    )


def test_record_changes_captures_every_pending_version(warehouse, table):
    feed = warehouse.table("silver.changes")
    for new_versions in ([[(1, "a")], []], [], [[(2, "a")], [(2, "a"), (3, "a")]]):
        for rows in new_versions:
            table.overwrite(make_df(SCHEMA, rows))
        record_changes(table, feed, ["employee_id"])
    assert_rows(
        feed.read(),
        [(1, 1, "delete", "a"), (2, 2, "insert", "a"), (3, 3, "insert", "a")],
    )
    assert_rows(read_changes(feed, 2, 2), [(2, 2, "insert", "a")])


def test_replica_applies_each_version_once_and_in_order(warehouse, table):
    feed = warehouse.table("silver.changes")
    changes = [
        (1, "insert", 2, "a"),
        (2, "delete", 2, "a"),
        (2, "update_postimage", 1, "b"),
    ]
    write_changes(
        feed, make_df(f"_commit_version bigint, _change_type string, {SCHEMA}", changes)
    )
    assert len(read_changes(feed, 1, 1).inputFiles()) < len(feed.read().inputFiles())

    EmployeeReplica(table, feed).start(make_df(SCHEMA, [(1, "a"), (3, "a")]))
    with pytest.raises(ValueError, match="cannot follow"):
        EmployeeReplica(table, feed).apply(2)
    EmployeeReplica(table, feed).apply(1)
    EmployeeReplica(table, feed).catch_up(3)
    EmployeeReplica(table, feed).apply(1)
    assert EmployeeReplica(table, feed).applied_version() == 3
    assert_rows(table.read(), [(1, "b", 2), (3, "a", 0)])


def test_load_snapshots_is_idempotent_and_supports_time_travel_by_date(table):
    snapshots = [(number, date(2024, 3 * number, 1)) for number in (1, 2, 3)]
    load_snapshots(table, make_df("id int, snapshot_date date", snapshots[:2]))
    load_snapshots(table, make_df("id int, snapshot_date date", snapshots))
    assert [version.dated for version in table.history()] == [
        day for _, day in snapshots
    ]
    assert table.version_on(date(2024, 2, 29)) is None
    assert_rows(table.read(table.version_on(date(2024, 8, 31)).number), [(2,)])


def test_payroll_refresh_processes_each_closed_quarter_once_despite_partial_failure(
    warehouse,
):
    employees = make_df(
        EMPLOYEES_SCHEMA,
        [{"employee_id": id, "department_id": 9} for id in (1, 1, 2, 3)],
    )
    salaries = [
        (id, id, Decimal(100), Decimal(0), "EUR", "2023-06-01") for id in (1, 2)
    ]
    january_changes = [
        (1, 1, "110", "2023-06-01"),
        (1, 2, "999", "2023-05-31"),
        (1, 3, "50", "2020-01-01"),
    ]
    later_changes = [
        (4, 3, "60", "2024-04-01"),
        (7, 3, "999", "2024-03-31"),
        (10, 3, "999", None),
    ]

    def make_feed(changes):
        rows = (
            (
                index,
                "f",
                datetime(2024, month, 1),
                index,
                id,
                salary,
                "0",
                "EUR",
                effective_date,
            )
            for index, (month, id, salary, effective_date) in enumerate(changes)
        )
        return make_df(SALARY_UPDATES_SCHEMA, rows)

    payroll = IncrementalPayrollTotals(warehouse)
    payroll.start(employees, make_df(SALARIES_SCHEMA, salaries))
    payroll.refresh(make_feed(january_changes[:1]), complete_before=date(2024, 2, 1))
    assert_rows(payroll.history(), [])
    with failing(
        warehouse, "silver.current_pay", StopsBeforePublishing
    ) as faulty_warehouse:
        IncrementalPayrollTotals(faulty_warehouse).refresh(
            make_feed(january_changes), date(2024, 4, 1)
        )
    for _ in range(2):
        payroll.refresh(make_feed(january_changes), date(2024, 4, 1))
    payroll.refresh(make_feed(january_changes + later_changes), date(2025, 1, 1))
    expected = {1: 370, 4: 380, 7: 380, 10: 380}
    assert_rows(
        payroll.history(),
        [(date(2024, month, 1), 9, 4, total) for month, total in expected.items()],
    )
