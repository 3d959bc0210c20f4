"""Joins and unions that tolerate heavily skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, last, lit, struct


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    No broadcast is forced; Spark broadcasts the lookup table if it is small enough. Otherwise
    adaptive query execution splits the skewed partitions of ``df`` across many tasks, but only if
    both sides come directly from a shuffle and no later step relies on the join's partitioning.
    A plain join to a table just grouped by the same key meets neither condition. Null-safe
    equality hashes the keys differently, which gives the join its own shuffles.
    """
    if not nulls_match:
        for key in keys:
            lookup_df = lookup_df.filter(col(key).isNotNull())
            if how in ("inner", "semi"):
                df = df.filter(col(key).isNotNull())
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def as_of_join(
    df: DataFrame, versions_df: DataFrame, key: str, day: str, start: str
) -> DataFrame:
    """Join each row to its key's latest version whose ``start`` is on or before its ``day``.

    ``versions_df`` has at most one row per key and day. The distinct lookup dates are unioned with
    the versions and forward-filled in one sorted pass, with at most two rows per key and calendar
    day, then equi-joined back. This avoids pairing each row with every version of its key.
    """
    value_cols = [name for name in versions_df.columns if name != key]
    starts_df = versions_df.select(
        key, col(start).alias(day), struct(*value_cols).alias("_version")
    )
    lookup_dates_df = df.select(key, day).distinct().withColumn("_asked", lit(True))
    running_window = (
        Window.partitionBy(key)
        .orderBy(day, asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved_df = (
        starts_df.unionByName(lookup_dates_df, allowMissingColumns=True)
        .withColumn("_version", last("_version", ignorenulls=True).over(running_window))
        .filter("_asked")
        .select(key, day, "_version.*")
    )
    return lookup_join(df, resolved_df, [key, day])


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_col`` with each row's source name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
