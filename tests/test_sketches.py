"""Tests for approximate aggregations when cardinality exceeds sketch capacity."""

import pytest

from crewledger.operators.sketches import frequent_values, profile_columns
from crewledger.plans.profiles import PERCENTILES, estimate_yearly_percentiles

NUM_ROWS = 300_000


@pytest.fixture
def numbers(spark):
    return spark.range(NUM_ROWS, numPartitions=12)


def test_frequent_values_includes_one_percent_and_excludes_below_half_percent(numbers):
    df = numbers.selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 202 = 1 THEN -2 ELSE id END AS value"
    )
    [hot_key] = frequent_values(df, "value").collect()
    assert (hot_key.key_value, hot_key.total_rows) == (-1, NUM_ROWS)
    assert hot_key.approx_rows == pytest.approx(NUM_ROWS / 100, abs=NUM_ROWS / 400)


def test_profile_estimates_cardinality_and_distinguishes_nulls_from_empty_strings(
    numbers,
):
    df = numbers.selectExpr(
        "true AS load", "string(id) AS code", "if(id < 10, '', NULL) AS note"
    )
    profiles_df = profile_columns(df, "load", ["code", "note"])
    code_profile, note_profile = profiles_df.orderBy("column_name").collect()
    assert code_profile.approx_distinct == pytest.approx(NUM_ROWS, rel=0.05)
    assert (note_profile.null_count, note_profile.approx_distinct) == (NUM_ROWS - 10, 1)


def test_estimates_percentiles_of_uniformly_distributed_salaries(numbers):
    salaries_df = numbers.selectExpr(
        "CAST(id AS DECIMAL(18,2)) AS base_salary", "'2023-01-01' AS effective_date"
    )
    [estimates] = estimate_yearly_percentiles(salaries_df).collect()
    for name, quantile in PERCENTILES.items():
        assert float(estimates[name]) / NUM_ROWS == pytest.approx(quantile, abs=0.005)
