"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count and halves long chains in each iteration. A node's neighbours are
aggregated rather than collected, so a very large component does not create an oversized task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialize, materialize_partitioned


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, named by its smallest node."""
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges_df = materialize(
        edges_df.filter(col(src_col) != col(dst_col)).select(*endpoints)
    )
    moved_flags = {"true"}
    # Converged once no edge changes: every component is then a star centred on its smallest node.
    while "true" in moved_flags:
        edges_df, moved_flags = materialize_partitioned(
            _small_star(_large_star(edges_df)), "moved"
        )
    roots_df = edges_df.select("low", "low").distinct()
    return edges_df.select("high", "low").union(roots_df).toDF("node", "component")


def _min_neighbours(edges_df: DataFrame, key: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df, "low"), ["low"])
    return joined_df.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_rewired = col("low") != col("lowest")
    high = when(is_rewired, col("low")).otherwise(col("high"))
    return (
        lookup_join(edges_df, _min_neighbours(edges_df, "high"), ["high"], "inner")
        .groupBy(high.alias("high"), col("lowest").alias("low"))
        .agg(bool_or(is_rewired | col("moved")).alias("moved"))
    )
