"""Tests that incremental writes read and rewrite only the affected key-range partitions."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest

from crewledger.operators.changes import write_changes
from crewledger.operators.key_ranges import KEYS_PER_RANGE_SETTING
from crewledger.operators.keyed import KeyedTable
from crewledger.plans.current_state import CurrentEmployees
from crewledger.plans.snapshots import EmployeeReplica
from crewledger.plans.title_history import merge_into_history, initialise_history
from crewledger.schemas import EMPLOYEE_UPDATES_SCHEMA, EMPLOYEES_SCHEMA
from crewledger.sources.versioned import part_of
from tests.support import collect_multiset, make_df

CHANGED_KEYS = range(300, 310)


@pytest.fixture
def staff(configure):
    configure({KEYS_PER_RANGE_SETTING: "100"})
    return make_df(
        EMPLOYEES_SCHEMA,
        [{"employee_id": id, "job_title": "old"} for id in range(1000)],
    )


@pytest.fixture
def updates():
    change = {"landed_at": datetime(2024, 1, 2), "job_title": "new"}
    return make_df(
        EMPLOYEE_UPDATES_SCHEMA, [change | {"employee_id": id} for id in CHANGED_KEYS]
    )


@contextmanager
def other_ranges_unreadable(table):
    """Temporarily corrupt unaffected partitions so reads fail, and assert none is rewritten."""
    other_dirs = [
        directory for directory in table.version().folders if part_of(directory) != "3"
    ]
    paths = [
        path
        for directory in other_dirs
        for path in Path(table.location(directory)).glob("*.parquet")
    ]
    original_contents = {path: path.read_bytes() for path in paths}
    assert len(other_dirs) == 9 and paths
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert set(other_dirs) < set(table.version().folders)


def test_history_merge_prunes_unaffected_partitions(table, staff, updates, configure):
    initialise_history(table, staff, date(2024, 1, 1))
    configure({KEYS_PER_RANGE_SETTING: "7"})
    with other_ranges_unreadable(table):
        merge_into_history(table, updates, date(2024, 2, 1))
    expected = {("old", True): 990, ("old", False): 10, ("new", True): 10}
    assert collect_multiset(table.read(), "job_title", "is_current") == expected


def test_upsert_prunes_unaffected_partitions(warehouse, staff, updates):
    current_employees = CurrentEmployees(warehouse)
    current_employees.start(staff)
    with other_ranges_unreadable(current_employees.table):
        current_employees.upsert(updates)
    assert collect_multiset(current_employees.read(), "outcome") == {
        ("unchanged",): 990,
        ("updated",): 10,
    }
    current_employees.upsert(make_df(EMPLOYEE_UPDATES_SCHEMA, [{"employee_id": -1}]))
    assert collect_multiset(current_employees.read(), "outcome") == {
        ("unchanged",): 1000,
        ("inserted",): 1,
    }


def test_replica_prunes_unaffected_partitions(warehouse, table, staff):
    change_feed = warehouse.table("silver.changes")
    deleted_df = staff.filter(staff.employee_id.isin(*CHANGED_KEYS))
    write_changes(
        change_feed,
        deleted_df.selectExpr("1L AS _commit_version", "'delete' _change_type", "*"),
    )
    EmployeeReplica(table, change_feed).start(staff)
    with other_ranges_unreadable(table):
        EmployeeReplica(table, change_feed).apply(1)
    assert table.read().count() == 990


def test_streaming_state_table_prunes_unaffected_partitions(table, staff, updates):
    state_table = KeyedTable(table, ["employee_id"], fold_after=1)
    state_table.upsert(staff)
    with other_ranges_unreadable(table):
        state_table.upsert(updates.select(*staff.columns))
        assert collect_multiset(
            state_table.read(updates.select("employee_id")), "job_title"
        ) == {("new",): 10}
    assert collect_multiset(state_table.read(), "job_title") == {
        ("old",): 990,
        ("new",): 10,
    }
