"""Shared helpers for both vector searches: cleaning vectors and pairing queries with shards."""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.tasks import prepare_executors
from crewledger.session import get_shuffle_partitions
from crewledger.sources.scratch import materialize

_QUERY_BATCH_SIZE = 512


class VectorSet(NamedTuple):
    """Materialized ``id`` and ``vector`` rows, with their count and maximum Euclidean norm."""

    rows: DataFrame
    size: int
    max_norm: float

    def blocks(self, rows_per_block: int) -> int:
        """Return the number of blocks of about ``rows_per_block`` rows needed, at least one."""
        return max(1, ceil(self.size / rows_per_block))


def clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> VectorSet:
    """Drop vectors with null or non-finite components and keep the smallest per integer id."""
    valid_df = (
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .where(col("id").isNotNull() & forall("vector", is_finite))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    materialized_df = materialize(valid_df)
    norm = aggregate("vector", lit(0.0), hypot)
    size, max_norm = materialized_df.agg(count("*"), F.max(norm)).first()
    return VectorSet(materialized_df, size, max_norm or 0.0)


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(number.cast("double")) < float("inf")


def assign_block(num_blocks: int) -> Column:
    """Assign each row a block by hashing only its id, so duplicate vectors are spread evenly."""
    return pmod(xxhash64("id"), lit(num_blocks))


def map_tiles(
    queries: DataFrame,
    query_blocks: int,
    sharded: DataFrame,
    shards: int,
    function: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``function`` to every tile, i.e. every pair of a query block and a ``shard``.

    Both sides of a tile are bounded in size, and neither is broadcast. Shards are replicated once
    per block, so blocks should be large; ``function`` receives the queries in small batches.
    """

    def process_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return schema.empty_table()
        offsets = range(0, block.num_rows, _QUERY_BATCH_SIZE)
        results = (
            function(block.slice(offset, _QUERY_BATCH_SIZE), shard)
            for offset in offsets
        )
        return pa.concat_tables([pa.table(result, schema) for result in results])

    def group_by_tile(df: DataFrame, tile_ids: Column) -> GroupedData:
        # Tiles are small but slow to process, so their partitions must not be coalesced by size.
        num_partitions = min(
            query_blocks * shards, get_shuffle_partitions(df.sparkSession)
        )
        tiled_df = df.withColumn("tile", explode(tile_ids.cast("array<int>")))
        return tiled_df.repartitionById(num_partitions, "tile").groupBy("tile")

    prepare_executors(queries.sparkSession)
    block_start = assign_block(query_blocks) * shards
    last_tile = lit(query_blocks * shards - 1)
    query_groups = group_by_tile(
        queries, sequence(block_start, block_start + shards - 1)
    )
    shard_groups = group_by_tile(
        sharded, sequence(col("shard"), last_tile, lit(shards))
    )
    return query_groups.cogroup(shard_groups).applyInArrow(
        process_tile, from_arrow_schema(schema)
    )


def top_k_per_query(
    candidates_df: DataFrame, k: int, order_by: Column, id_col: str
) -> DataFrame:
    """Return the top ``k`` rows per ``query_id`` with ``rank``; ties go to the smaller ``id``."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "id"))
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked_df.where(col("rank") <= k)


def as_matrices(*tables: pa.Table, dtype: type) -> list[np.ndarray]:
    """Convert each table's ``vector`` column to a matrix, zero-padded to a common width."""
    table_lengths = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    width = max(1, *(lengths.max() for lengths in table_lengths))
    matrices = [np.zeros((len(lengths), width), dtype) for lengths in table_lengths]
    for matrix, lengths, table in zip(matrices, table_lengths, tables):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices
