"""Approximate nearest-neighbour search by Euclidean distance, over sharded robust-pruned graphs.

Rows are partitioned by key into shards of bounded size, and a directed graph is built for each
shard. Every query runs a beam search on every shard, and the candidates are rescored in double
precision before the per-shard results are merged. The index is an ordinary DataFrame.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, exists

from crewledger.llm.pruned_graph import (
    NO_NODE,
    SEARCH_BATCH_SIZE,
    beam_search,
    build_graph,
)
from crewledger.llm.tasks import sizes_to_offsets, positions_in_runs, prepare_executors
from crewledger.llm.vectors import (
    VectorSet,
    as_matrices,
    top_k_per_query,
    assign_block,
    clean_vectors,
    map_tiles,
)
from crewledger.sources.scratch import materialize

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BLOCK = 8192


def build_index(
    df: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 48,
    relaxation: float = 1.2,
) -> DataFrame:
    """Build an index with one row per ``shard`` and ``node``, holding ``ids``, vector and ``edges``.

    Identical vectors in a shard share a node. Rows are dropped if the key is null, or if the vector
    is null, empty, all zeros or has a null or non-finite component. Duplicate keys are
    deduplicated, keeping the smallest vector. Shorter vectors are zero-padded. Empty input produces
    an empty index. Larger shards take longer to build but make each query cheaper.
    """
    prepare_executors(df.sparkSession)
    vectors = _clean_nonzero_vectors(df, key, vector)
    num_shards = vectors.blocks(shard_rows)
    vector_type = vectors.rows.schema["vector"].dataType.simpleString()
    schema = f"shard int, node int, ids array<long>, vector {vector_type}, edges array<int>, entry boolean"

    def index_shard(shard: pa.Table) -> pa.Table:
        return _index_shard(shard.sort_by("id"), degree, beam, relaxation)

    return materialize(
        vectors.rows.withColumn("shard", assign_block(num_shards).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(index_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = 96,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows: ``query_id``, ``rank``, key, ``score``.

    The score is the exact distance. A wider ``beam`` improves recall. A query's own key is excluded
    and ties are broken by the smaller key. If there are fewer than ``k`` candidates, all are
    returned. Queries are cleaned as in ``build_index``. The result is empty if there are no valid
    queries or the index is empty.
    """
    return _find_nearest(index, queries, k, key, vector, max(beam, k + 1))


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = 96,
) -> float:
    """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
    approx_df = search_index(index, queries, k, key=key, vector=vector, beam=beam)
    exact_df = _find_nearest(index, queries, k, key, vector, beam=None).select(
        "query_id", key
    )
    counts = (
        exact_df.join(approx_df, exact_df.columns, "left")
        .agg(count("rank"), count("*"))
        .first()
    )
    return counts[0] / counts[1] if counts[1] else 1.0


def _clean_nonzero_vectors(df: DataFrame, key: str, vector: str) -> VectorSet:
    return clean_vectors(df.filter(exists(vector, lambda x: x != 0)), key, vector)


def _find_nearest(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    key: str,
    vector: str,
    beam: int | None,
) -> DataFrame:
    query_set = _clean_nonzero_vectors(queries, key, vector)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    search_fn = partial(_search_shard, k=k, beam=beam)
    candidates_df = map_tiles(
        query_set.rows,
        query_set.blocks(_QUERIES_PER_BLOCK),
        index,
        num_shards,
        search_fn,
        _RESULT_SCHEMA,
    )
    return top_k_per_query(candidates_df, k, asc("score"), key)


def _index_shard(
    shard: pa.Table, degree: int, beam: int, relaxation: float
) -> pa.Table:
    (vectors,) = as_matrices(shard, dtype=np.float64)
    _, first_idx, inverse_idx, counts = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True, return_counts=True
    )
    ids = shard["id"].to_numpy()[np.argsort(inverse_idx, kind="stable")]
    order = np.random.default_rng(0).permutation(len(first_idx))
    (points,) = _to_float32_if_safe(vectors[first_idx[order]])
    edges, is_entry = build_graph(points, degree, beam, relaxation)
    return pa.table(
        {
            "shard": shard["shard"][: len(order)],
            "node": np.arange(len(order), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(sizes_to_offsets(counts), ids).take(order),
            "vector": shard["vector"].take(first_idx[order]),
            "edges": pa.array(list(edges)),
            "entry": is_entry,
        }
    )


def _search_shard(
    queries: pa.Table, nodes: pa.Table, k: int, beam: int | None
) -> dict[str, np.ndarray]:
    """Return each query's ``k`` nearest rows in a shard, by brute force if ``beam`` is None."""
    nodes = nodes.sort_by("node")
    query_vectors, node_vectors = as_matrices(queries, nodes, dtype=np.float64)
    candidate_lists = (
        _beam_search_batches(nodes, node_vectors, query_vectors, beam)
        if beam
        else repeat(np.arange(len(node_vectors)))
    )
    matches = []
    for query_idx, (query_vector, candidates) in enumerate(
        zip(query_vectors, candidate_lists)
    ):
        distances = np.sqrt(
            np.square(node_vectors[candidates] - query_vector).sum(axis=1)
        )
        is_nearest = distances <= np.sort(distances)[: k + 1][-1]
        matches.append(
            (
                np.full(is_nearest.sum(), query_idx),
                candidates[is_nearest],
                distances[is_nearest],
            )
        )
    query_idx, node_idx, match_distances = map(np.concatenate, zip(*matches))

    id_lists = pc.list_slice(nodes["ids"].combine_chunks(), 0, k + 1).take(node_idx)
    match_idx = id_lists.value_parent_indices().to_numpy()
    ids = id_lists.flatten().to_numpy()
    query_ids = queries["id"].to_numpy()[query_idx[match_idx]]
    scores = match_distances[match_idx]
    order = np.lexsort((ids, scores, query_ids))
    order = order[ids[order] != query_ids[order]]
    top_k_idx = order[positions_in_runs(query_ids[order]) < k]
    return {
        "query_id": query_ids[top_k_idx],
        "id": ids[top_k_idx],
        "score": scores[top_k_idx],
    }


def _beam_search_batches(
    nodes: pa.Table, node_vectors: np.ndarray, query_vectors: np.ndarray, beam: int
) -> Iterator[np.ndarray]:
    points, query_vectors = _to_float32_if_safe(node_vectors, query_vectors)
    edges = pc.list_flatten(nodes["edges"]).to_numpy().reshape(len(points), -1)
    entry_points = np.flatnonzero(nodes["entry"].to_numpy())
    for start in range(0, len(query_vectors), SEARCH_BATCH_SIZE):
        batch = query_vectors[start : start + SEARCH_BATCH_SIZE]
        nearest, _ = beam_search(points, edges, entry_points, batch, beam)
        yield from (candidates[candidates != NO_NODE] for candidates in nearest)


def _to_float32_if_safe(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to float32 for speed, unless squaring would overflow or underflow."""
    fits_float32 = 1e-12 < max(np.abs(matrix).max() for matrix in matrices) < 1e12
    return [
        matrix.astype(np.float32) if fits_float32 else matrix for matrix in matrices
    ]
