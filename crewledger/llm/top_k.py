"""Exact top-k inner product search using distributed histogram selection.

Every query is scored against every candidate, one tile at a time, without storing the scores. Each
pass sums the per-tile histograms and narrows each query's score range to the bin containing its kth
highest score. Once the bin width is 1 that score is known, and a final pass keeps the candidates
that score at least as high.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    desc,
    floor,
    lit,
    shiftleft,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from crewledger.llm.vectors import (
    as_matrices,
    top_k_per_query,
    assign_block,
    clean_vectors,
    is_finite,
    map_tiles,
)
from crewledger.sources.scratch import materialize

_HISTOGRAM_SCHEMA = pa.schema(
    {"id": pa.int64(), "bin": pa.int64(), "count": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Non-finite components become null."""
    return transform(
        vector, lambda x: when(is_finite(x), floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    bin_bits: int = 10,
    query_rows: int = 8192,
    shard_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, key and ``score``.

    Keys and vector components must be integers (see ``quantize``), so scores are exact. Raises
    ``OverflowError`` if a score could exceed 2**61. Each histogram has ``2**bin_bits`` bins and
    each tile about ``query_rows`` by ``shard_rows`` scores; these settings do not affect the result.

    A query never matches its own key. Ties are broken by the smaller key, and if there are fewer
    than ``k`` candidates, all are returned. Rows with a null key, a null vector or a null component
    are ignored. Duplicate keys are deduplicated by keeping the smallest vector. Shorter vectors,
    including empty ones, are zero-padded. The result is empty if either input is empty.
    """
    for df in (queries, candidates):
        if not isinstance(
            df.select(vector).schema[0].dataType.elementType, IntegralType
        ):
            raise TypeError(f"{vector} must hold integers; quantize it first")
    query_set = clean_vectors(queries, key, vector)
    candidate_set = clean_vectors(candidates, key, vector)
    # By Cauchy-Schwarz, scores and their partial sums are less than 2**score_bits in magnitude.
    score_bits = ceil(
        query_set.max_norm * candidate_set.max_norm * (1 + 1e-9)
    ).bit_length()
    if score_bits > 61:
        raise OverflowError("the inner products of these vectors might not fit 64 bits")
    dtype = np.float64 if score_bits <= 53 else np.int64
    num_shards = candidate_set.blocks(shard_rows)
    apply_to_tiles = partial(
        map_tiles,
        query_blocks=query_set.blocks(query_rows),
        sharded=candidate_set.rows.withColumn("shard", assign_block(num_shards)),
        shards=num_shards,
    )

    # Invariant: the kth score has rank `wanted` among the scores in [low, low + 2**range_bits).
    search_df = query_set.rows.withColumns(
        {"low": lit(-(1 << score_bits)).cast("long"), "wanted": lit(k)}
    )
    range_bits = score_bits + 1
    while range_bits:
        shift = max(0, range_bits - bin_bits)
        histogram_fn = partial(
            _compute_histograms,
            shift=shift,
            bins=1 << (range_bits - shift),
            dtype=dtype,
        )
        histograms_df = apply_to_tiles(
            search_df, function=histogram_fn, schema=_HISTOGRAM_SCHEMA
        )
        search_df = materialize(_narrow_score_range(search_df, histograms_df, shift))
        range_bits = shift
    matches_df = apply_to_tiles(
        search_df,
        function=partial(_select_top_scores, dtype=dtype),
        schema=_RESULT_SCHEMA,
    )
    return top_k_per_query(matches_df, k, desc("score"), key)


def _narrow_score_range(
    search_df: DataFrame, histograms_df: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's range to the lowest bin with fewer than ``wanted`` scores above it."""
    window = Window.partitionBy("id").orderBy(desc("bin"))
    bins_df = (
        histograms_df.groupBy("id", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(window) - col("count"))
        .groupBy("id")
        .agg(collect_list(struct("bin", "above")).alias("bins"))
    )
    target_bin = array_min(F.filter("bins", lambda x: x["above"] < col("wanted")))
    return search_df.join(bins_df, "id").select(
        "id",
        "vector",
        (col("low") + shiftleft(target_bin["bin"], shift)).alias("low"),
        (col("wanted") - target_bin["above"]).alias("wanted"),
    )


def _relative_scores(queries: pa.Table, shard: pa.Table, dtype: type) -> np.ndarray:
    """Return each score minus its query's ``low``, with self-matches set to -1."""
    query_matrix, shard_matrix = as_matrices(queries, shard, dtype=dtype)
    relative_scores = (query_matrix @ shard_matrix.T).astype(np.int64) - queries[
        "low"
    ].to_numpy()[:, None]
    relative_scores[queries["id"].to_numpy()[:, None] == shard["id"].to_numpy()] = -1
    return relative_scores


def _compute_histograms(
    queries: pa.Table, shard: pa.Table, shift: int, bins: int, dtype: type
) -> dict[str, np.ndarray]:
    """Compute the score histogram of each query in a tile.

    Bins with at least ``wanted`` scores above them in this tile are pruned, since they cannot
    contain the global kth score.
    """
    binned = _relative_scores(queries, shard, dtype) >> shift
    flat_idx = (binned + bins * np.arange(len(binned))[:, None])[
        (binned >= 0) & (binned < bins)
    ]
    counts = np.bincount(flat_idx, minlength=len(binned) * bins).reshape(-1, bins)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts_above < queries["wanted"].to_numpy()[:, None])
    )
    return {
        "id": queries["id"].to_numpy()[query_idx],
        "bin": bin_idx,
        "count": counts[query_idx, bin_idx],
    }


def _select_top_scores(
    queries: pa.Table, shard: pa.Table, dtype: type
) -> dict[str, np.ndarray]:
    """Select the scores above the kth score, plus up to ``wanted`` ties, smallest ids first."""
    shard = shard.sort_by("id")
    relative_scores = _relative_scores(queries, shard, dtype)
    tie_mask = relative_scores == 0
    tie_mask &= tie_mask.cumsum(axis=1) <= queries["wanted"].to_numpy()[:, None]
    query_idx, candidate_idx = np.nonzero((relative_scores > 0) | tie_mask)
    return {
        "query_id": queries["id"].to_numpy()[query_idx],
        "id": shard["id"].to_numpy()[candidate_idx],
        "score": relative_scores[query_idx, candidate_idx]
        + queries["low"].to_numpy()[query_idx],
    }
