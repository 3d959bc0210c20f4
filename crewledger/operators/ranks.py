"""Exact ranks and medians within groups of any size.

Spark's built-in exact percentile collects a group's values in one task's memory. This module counts
rows per distinct value first, then takes a cumulative sum of the counts with a sliced window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from crewledger.operators.sequences import Sequences, sum_before, sum_of_key
from crewledger.sources.scratch import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and distinct non-null value. Without keys, all rows form one group.

    Within each group, ``copies`` counts the rows with that value, ``below`` the rows with a smaller
    value, and ``group_size`` all rows with a non-null value.
    """
    if not keys:
        return rank_values(
            df.withColumn("_all", lit(True)), ["_all"], value_column
        ).drop("_all")
    non_null_df = df.filter(col(value_column).isNotNull())
    counts_df = materialize(
        non_null_df.groupBy(*keys, value_column).agg(count("*").alias("copies"))
    )
    frequency = col("copies")
    ranked_df = Sequences.sliced(counts_df, keys, [value_column]).fold(
        counts_df, below=sum_before(frequency), group_size=sum_of_key(frequency)
    )
    return ranked_df.select(*keys, value_column, "copies", "below", "group_size")


def median_of_ranked(value_column: str) -> Column:
    """Aggregate ``rank_values`` output to the median: the middle value, or the mean of the middle two."""
    rows_below = col("below")
    group_size = col("group_size")
    is_middle = (2 * rows_below <= group_size) & (
        2 * (rows_below + col("copies")) >= group_size
    )
    return avg(when(is_middle, col(value_column))).cast("double")
