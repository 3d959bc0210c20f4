"""Tests for SCD Type 2 history: merge behaviour for each kind of update, and its invariants."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from crewledger.operators.history import (
    END,
    START_DATE_COLUMN,
    ChangeTracking,
    validate_history,
    versions_as_of,
    merge_versions,
    open_versions,
    validity_columns,
)
from crewledger.operators.layout import compact
from crewledger.operators.rules import RuleViolation
from crewledger.plans.title_history import (
    CLOSED_PARTITION,
    HISTORY_TABLE,
    build_history,
    merge_into_history,
    merge_new_updates,
    write_validated_history,
)
from crewledger.schemas import EMPLOYEE_UPDATES_SCHEMA, EMPLOYEES_SCHEMA
from crewledger.sources.routing import get_quarantine_name
from crewledger.workflows.drills import StopsAfterClosing, failing
from tests.support import assert_rows, collect_multiset, make_df

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


def export(*titles):
    return make_df(
        EMPLOYEES_SCHEMA,
        [{"employee_id": id, "job_title": title} for id, title in titles],
    )


def make_updates(*titles):
    defaults = {"landed_at": datetime(2024, 1, 15)}
    rows = (
        {**defaults, "arrival_id": arrival_id, "employee_id": id, "job_title": title}
        for arrival_id, (id, title) in enumerate(titles)
    )
    return make_df(EMPLOYEE_UPDATES_SCHEMA, rows)


def versions(table):
    return table.read().select("employee_id", "job_title", START_DATE_COLUMN, END)


def make_validity_intervals(*intervals):
    df = make_df("start date, end date", intervals)
    return df.select(
        lit(1).alias("employee_id"), *validity_columns(col("start"), col("end"))
    )


@pytest.fixture
def history(warehouse):
    build_history(
        warehouse, export((1, "a"), (2, "a")), make_updates((1, "b")), JAN, FEB
    )
    return warehouse.table(HISTORY_TABLE)


def test_merge_opens_versions_for_new_ids_and_changed_titles_only(warehouse):
    employees = [
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, "a"),
        (5, "a"),
        (6, "a"),
        (6, "b"),
        (None, "a"),
    ]
    updates = [
        (1, "x"),
        (1, "A"),
        (2, "x"),
        (2, "a"),
        (3, "x"),
        (4, None),
        (6, "c"),
        (None, "x"),
    ]
    build_history(warehouse, export(*employees), make_updates(*updates), JAN, FEB)
    unchanged = [(id, title, JAN, None) for id, title in employees[1:5]]
    assert_rows(
        versions(warehouse.table(HISTORY_TABLE)),
        [(1, "a", JAN, FEB), (1, "A", FEB, None), (6, "c", FEB, None), *unchanged],
    )
    assert collect_multiset(
        warehouse.table(get_quarantine_name(HISTORY_TABLE)).read(), "origin", "reason"
    ) == {
        ("export", "conflicting_rows"): 2,
        ("export", "null_key"): 1,
        ("update", "null_key"): 1,
    }


def test_null_safe_tracking_detects_null_changes_and_ignores_untracked_columns():
    schema = "id int, title string, desk int"
    current = open_versions(make_df(schema, [(1, None, 0), (2, "a", 0)]), JAN)
    changes = make_df(schema, [(1, "a", 0), (2, "a", 9)])
    assert_rows(
        merge_versions(
            current, changes, "id", ChangeTracking(["title"], nulls_count=True), FEB
        ),
        [
            (1, None, 0, False, JAN, FEB),
            (1, "a", 0, True, FEB, None),
            (2, "a", 0, True, JAN, None),
        ],
    )


def test_merge_is_idempotent_and_rejects_backdated_changes(history):
    before = collect_multiset(history.read())
    for effective_date in (FEB, MAR):
        merge_into_history(history, make_updates((1, "b")), effective_date)
    with pytest.raises(ValueError, match="last changed on 2024-03-01"):
        merge_into_history(history, make_updates((1, "c")), FEB)
    assert collect_multiset(history.read()) == before


def test_same_day_change_replaces_previous_version(history):
    merge_into_history(history, make_updates((1, "c")), FEB)
    assert_rows(
        versions(history),
        [(1, "a", JAN, FEB), (1, "c", FEB, None), (2, "a", JAN, None)],
    )


def test_closed_versions_are_not_rewritten_and_survive_compaction(history):
    closed_folders = history.version().may_hold(CLOSED_PARTITION)
    merge_into_history(history, make_updates((1, "c")), MAR)
    assert closed_folders and set(closed_folders) < set(history.version().folders)
    compact(history)
    merge_into_history(history, make_updates((2, "b")), MAR)
    employee_1_versions = [(1, "a", JAN, FEB), (1, "b", FEB, MAR), (1, "c", MAR, None)]
    assert_rows(
        versions(history),
        [*employee_1_versions, (2, "a", JAN, MAR), (2, "b", MAR, None)],
    )


def test_each_feed_append_is_merged_exactly_once(history, table):
    table.append(make_updates((2, "b")))
    merge_new_updates(history, table, FEB)
    merged_version = history.version()
    merge_new_updates(history, table, MAR)
    assert history.version() == merged_version
    merge_into_history(history, make_updates((2, "corrected")), MAR)
    table.append(make_updates((3, "c")))
    compact(table)
    merge_new_updates(history, table, MAR)
    assert_rows(
        history.read().filter("is_current").select("employee_id", "job_title"),
        [(1, "b"), (2, "corrected"), (3, "c")],
    )


def test_failed_merge_leaves_history_unchanged(warehouse, history):
    before = history.version()
    with failing(warehouse, HISTORY_TABLE, StopsAfterClosing) as faulty_warehouse:
        merge_into_history(
            faulty_warehouse.table(HISTORY_TABLE), make_updates((2, "b")), MAR
        )
    assert history.version() == before
    validate_history(history.read(), "employee_id")


@pytest.mark.parametrize(
    "days, rule",
    [
        ([(JAN, FEB)], "one_current_version"),
        ([(JAN, None), (FEB, None)], "one_current_version"),
        ([(JAN, FEB), (MAR, None)], "no_gaps_or_overlaps"),
        ([(JAN, MAR), (FEB, None)], "no_gaps_or_overlaps"),
        ([(FEB, JAN), (JAN, None)], "consistent_dates"),
    ],
)
def test_invalid_history_is_not_published(table, days, rule):
    with pytest.raises(RuleViolation, match=rule):
        write_validated_history(table, make_validity_intervals(*days))
    assert table.latest() is None


def test_validity_interval_is_start_inclusive_and_end_exclusive():
    as_of_df = versions_as_of(
        make_validity_intervals((FEB, MAR), (MAR, None)), [JAN, FEB, MAR]
    )
    assert_rows(
        as_of_df.select("as_of_date", START_DATE_COLUMN), [(FEB, FEB), (MAR, MAR)]
    )
