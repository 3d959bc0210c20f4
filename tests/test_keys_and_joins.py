"""Tests for deduplication and lookup joins, including skew with a third of the rows on one key."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewledger.operators.joins import lookup_join, as_of_join
from crewledger.operators.keys import (
    earliest_per_key,
    key_statistics,
    latest_per_key,
    consistent_rows,
    rejected_rows,
)
from crewledger.plans.enrichment import latest_salary
from crewledger.plans.payroll import payroll_rollup
from tests.support import assert_rows, make_df, get_query_plan, get_sample_dir


def test_nulls_sort_first_and_other_columns_break_ties():
    df = make_df(
        "id int, day int, value string",
        [
            (1, None, "z"),
            (1, 2, "a"),
            (1, 2, "b"),
            (2, None, "c"),
            (None, 1, "d"),
            (None, 0, "e"),
        ],
    )
    latest_df = latest_per_key(df, ["id"], ["day"])
    earliest_df = earliest_per_key(df, ["id"], ["day"])
    assert_rows(latest_df, [(1, 2, "b"), (2, None, "c"), (None, 1, "d")])
    assert_rows(earliest_df, [(1, None, "z"), (2, None, "c"), (None, 0, "e")])


def test_removes_exact_duplicates_and_rejects_conflicts_and_null_keys():
    df = make_df(
        "id int, a string, b string",
        [
            (1, None, "x"),
            (1, None, "x"),
            (2, None, "x"),
            (2, "x", None),
            (None, "y", "y"),
        ],
    )
    assert_rows(consistent_rows(df, ["id"]), [(1, None, "x")])
    assert_rows(
        rejected_rows(df, ["id"]).select("id", "reason"),
        [(2, "conflicting_rows"), (2, "conflicting_rows"), (None, "null_key")],
    )


def test_rejected_rows_are_selected_in_one_scan_without_shuffle(table):
    null_key_rows = [
        (None, 1, "a"),
        (None, 1, "a"),
        (1, None, "a"),
        (1, None, None),
        (None, None, None),
    ]
    conflicting_rows = [(1, 1, None), (1, 1, ""), (1, 1, "")]
    valid_rows = [(1, 2, None), (1, 2, None), (2, 1, "a")]
    table.overwrite(
        make_df(
            "id int, day int, value string",
            null_key_rows + conflicting_rows + valid_rows,
        )
    )
    rejected_df = rejected_rows(table.read(), ["id", "day"])
    plan_tree = get_query_plan(rejected_df).partition("\n\n")[0]
    assert (
        plan_tree.count("Scan parquet") == 2
    ), "one of the rows and one of the disputed keys"
    assert plan_tree.count("Exchange") == plan_tree.count("BroadcastExchange")
    rows_by_reason = {"null_key": null_key_rows, "conflicting_rows": conflicting_rows}
    assert_rows(
        rejected_df,
        [(*row, reason) for reason, rows in rows_by_reason.items() for row in rows],
    )
    assert_rows(rejected_rows(table.read().limit(0), ["id", "day"]), [])


def test_key_statistics_account_for_every_row():
    df = make_df("id int", zip([1, 1, 1, 2, None, None]))
    assert_rows(key_statistics(df, "id"), [(6, 2, 2, 1, 2)])


@pytest.mark.parametrize(
    "how, nulls_match, expected",
    [
        ("left", False, [(1, "one"), (2, None), (None, None)]),
        ("left", True, [(1, "one"), (2, None), (None, "none")]),
        ("inner", False, [(1, "one")]),
        ("semi", False, [(1,)]),
        ("anti", False, [(2,), (None,)]),
    ],
)
def test_lookup_join_is_null_safe_only_when_enabled(how, nulls_match, expected):
    lookup_df = make_df(
        "id int, name string", [(0, "zero"), (1, "one"), (None, "none")]
    )
    df = make_df("id int", zip([1, 2, None]))
    assert_rows(
        lookup_join(df, lookup_df, ["id"], how, nulls_match=nulls_match), expected
    )


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    sums_df = (
        lookup_join(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    assert len(sums_df.collect()) == 20_001
    assert "skew=true" in get_query_plan(sums_df)


def test_as_of_join_does_not_drop_or_duplicate_rows():
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    versions_df = make_df(
        "id int, since date, title string",
        [(1, day2, "a"), (1, day3, None), (None, day1, "b")],
    )
    left_rows = [(1, day1), (1, day2), (1, day2), (1, day3), (1, None), (None, day3)]
    joined_df = as_of_join(
        make_df("id int, day date", left_rows), versions_df, "id", "day", "since"
    )
    expected_matches = [
        (None, None),
        (day2, "a"),
        (day2, "a"),
        (day3, None),
        *[(None, None)] * 2,
    ]
    assert_rows(
        joined_df, [left + right for left, right in zip(left_rows, expected_matches)]
    )


def test_latest_salary_uses_partial_aggregation_and_one_shuffle(spark):
    plan = get_query_plan(latest_salary(spark, get_sample_dir()))
    assert plan.count("hashpartitioning") == 1
    assert "partial_max" in plan and "Window" not in plan


def test_payroll_rollup_prunes_unused_columns(spark):
    plan = get_query_plan(payroll_rollup(spark, get_sample_dir()))
    assert not any(
        column in plan for column in ("full_name", "email", "job_title", "currency")
    )
