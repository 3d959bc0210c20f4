"""Sliced window functions and exact ranks, against plain Python."""

from bisect import bisect_right
from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import IntegerType

from crewledger.operators.ranges import Ranges
from crewledger.operators.ranks import median_of_ranked, rank_values
from crewledger.operators.sequences import (
    ROWS_PER_SLICE_SETTING,
    Sequences,
    first_before,
    following,
    previous,
    sum_before,
    sum_of_key,
)
from tests.support import assert_rows, collect_multiset, make_df


def generate_skewed_rows():
    random = Random(0)
    return [
        (
            random.choice([7, None, random.randrange(40)]),
            step,
            random.choice([None, *range(60)]),
        )
        for step in range(600)
    ]


@pytest.mark.parametrize("cuts", [[], [5], [2, 2, 2, 7], [0, 1, 3, 4, 6, 8, 9]])
def test_ranges_number_values_as_a_binary_search_does(cuts):
    values = make_df("value int", zip([None, *range(-1, 11)]))
    assert_rows(
        Ranges(cuts, IntegerType()).number(values, col("value"), "range"),
        [(None, 0), *((value, bisect_right(cuts, value)) for value in range(-1, 11))],
    )


@pytest.mark.parametrize("rows_per_slice, long_keys", [("20", 2), ("1000", 0)])
def test_slicing_does_not_change_a_fold(configure, rows_per_slice, long_keys):
    configure({ROWS_PER_SLICE_SETTING: rows_per_slice})
    # Whole slices without a value must be bridged as well.
    data = [
        (key, at, None if 200 < at < 400 else value)
        for key, at, value in generate_skewed_rows()
    ]
    rows = make_df("key int, step int, value int", data)
    value = col("value")
    sequences = Sequences.sliced(rows, ["key"], ["step"])
    folds = [previous, following, first_before, sum_before, sum_of_key]
    folded = sequences.fold(rows, **{fold.__name__: fold(value) for fold in folds})

    def expected(key, step):
        known = [
            (at, value)
            for other, at, value in data
            if other == key and value is not None
        ]
        before = [value for at, value in known if at < step]
        after = [value for at, value in known if at > step]
        return (
            step,
            before[-1] if before else None,
            after[0] if after else None,
            before[0] if before else None,
            sum(before),
            sum(value for _, value in known) if known else None,
        )

    assert len(sequences.long_keys) == long_keys
    assert_rows(
        folded.select("step", *(fold.__name__ for fold in folds)),
        [expected(key, step) for key, step, _ in data],
    )


def test_no_task_sorts_a_long_key_whole(spark, configure):
    configure(
        {
            ROWS_PER_SLICE_SETTING: "100",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = spark.range(12_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    folded = Sequences.sliced(rows, ["key"], ["id"]).fold(rows, rank=sum_before(lit(1)))
    placed = collect_multiset(folded, "key", "rank", spark_partition_id())
    tasks = [task for key, _, task in placed if key == 0]
    assert len(tasks) == 4000 and max(map(tasks.count, set(tasks))) < 1500


def test_ranks_and_medians_are_exact(configure):
    configure({ROWS_PER_SLICE_SETTING: "10"})
    data = generate_skewed_rows()
    groups = defaultdict(list)
    for key, _, value in data:
        if value is not None:
            groups[key].append(value)
    ranked = rank_values(
        make_df("key int, step int, value int", data), ["key"], "value"
    )
    assert_rows(
        ranked,
        [
            (
                key,
                value,
                values.count(value),
                sum(other < value for other in values),
                len(values),
            )
            for key, values in groups.items()
            for value in set(values)
        ],
    )
    medians = ranked.groupBy("key").agg(median_of_ranked("value"))
    assert_rows(medians, [(key, median(values)) for key, values in groups.items()])
