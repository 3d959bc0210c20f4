"""Single-pass column statistics that shuffle small sketches instead of rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

# 2 ** 14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
MAX_SKETCHING_TASKS = 10_000


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    A single task merges all of a group's partial sketches, so their number must not grow with the
    file count.
    """
    return df.coalesce(MAX_SKETCHING_TASKS)


def profile_columns(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per group and column."""

    def build_profile(name: str) -> Column:
        # HLL sketches ignore empty strings and support few types; hashing avoids both limitations.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )

    profiles = array(*map(build_profile, columns)).alias("profiles")
    return (
        coalesce_for_sketching(df)
        .groupBy(group_column)
        .agg(profiles)
        .select(group_column, inline("profiles"))
    )


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Return values found in at least ``min_share`` of the non-null rows, with approximate counts.

    The frequent-items sketch is sized to keep the error below a quarter of ``min_share``. A cutoff
    at three quarters of it therefore misses no frequent value and includes none below half of it.
    """
    sketch = call_function(
        "approx_top_k", col(column), lit(ceil(2 / min_share)), lit(ceil(20 / min_share))
    )
    return (
        coalesce_for_sketching(df.filter(col(column).isNotNull()))
        .agg(count("*").alias("total_rows"), sketch.alias("top"))
        .select("total_rows", inline("top"))
        .filter(col("count") >= 0.75 * min_share * col("total_rows"))
        .select(
            col("item").alias("key_value"),
            "total_rows",
            col("count").alias("approx_rows"),
        )
    )
