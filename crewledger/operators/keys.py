"""Deduplication by key and key quality checks.

All of these use aggregations rather than window functions: each task partially aggregates its rows
before the shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` with nulls first.

    Null keys are grouped like any other key. The remaining columns break ties, so the result is
    deterministic regardless of input order.
    """
    return _select_per_key(df, keys, order_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``; see ``latest_per_key``."""
    return _select_per_key(df, keys, order_by, F.min)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)


def consistent_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping only non-null keys whose rows are all identical."""
    consistent_df = _min_max_rows_per_key(df, keys).filter(
        col("_least") == col("_greatest")
    )
    return consistent_df.select(*keys, "_least.*").select(*df.columns)


def rejected_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows ``consistent_rows`` rejects, with a ``reason``: null_key or conflicting_rows.

    The conflicting keys are materialized first, so Spark knows their size when it plans the join
    and avoids shuffling the full input to match a few keys.
    """
    conflicting_keys_df = (
        _min_max_rows_per_key(df, keys)
        .filter(col("_least") != col("_greatest"))
        .select(*keys)
    )
    flagged_df = lookup_join(
        df, materialize(conflicting_keys_df).withColumn("_disputed", lit(True)), keys
    )
    reason = when(_keys_not_null(keys), "conflicting_rows").otherwise("null_key")
    rejected_df = flagged_df.filter(~_keys_not_null(keys) | col("_disputed")).drop(
        "_disputed"
    )
    return rejected_df.withColumn("reason", reason)


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).isNotNull() for key in keys))


def _min_max_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    grouped = df.filter(_keys_not_null(keys)).groupBy(*keys)
    return grouped.agg(F.min(values).alias("_least"), F.max(values).alias("_greatest"))


def key_statistics(df: DataFrame, key: str) -> DataFrame:
    """Return one row of exact row, null, distinct and duplicate counts for a candidate key."""
    rows_per_key = col("count")
    is_not_null = col(key).isNotNull()

    def sum_if(condition: Column, count: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    return (
        df.groupBy(key)
        .count()
        .agg(
            sum_if(lit(True), rows_per_key).alias("row_count"),
            sum_if(~is_not_null, rows_per_key).alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            count_if(is_not_null & (rows_per_key > 1)).alias("repeated_keys"),
            sum_if(is_not_null, rows_per_key - 1).alias("surplus_rows"),
        )
    )
