import numpy as np
from pytest import approx

from crewledger.llm.neighbours import build_index, measure_recall, search_index
from crewledger.llm.pruned_graph import NO_NODE, robust_prune
from crewledger.llm.queries import nearest_neighbours
from tests.llm.support import collect_dicts, load_sample_table, add_conflicting_columns
from tests.support import assert_rows, make_df, get_sample_dir

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids, k=10):
    """Return recall@k, also asserting the ranks and scores. IDs are indices into ``vectors``."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        exact_neighbours = [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ][:k]
        rows = sorted(
            (row["score"], row["vec_id"], row["rank"]) for row in results[query_id]
        )
        scores, ids, ranks = zip(*rows)
        assert (
            ranks == tuple(range(1, k + 1))
            and query_id not in ids
            and len(set(ids)) == k
        )
        assert scores == approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(exact_neighbours))
    return hits / (k * len(query_ids))


def group_by_query(df):
    rows_by_query = {}
    for row in collect_dicts(df):
        rows_by_query.setdefault(row["query_id"], []).append(row)
    return rows_by_query


def test_nearest_neighbours_has_high_recall(spark):
    rows = sorted(
        load_sample_table("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = group_by_query(nearest_neighbours(spark, get_sample_dir("sf0.1")))
    assert sorted(results) == list(range(0, len(rows), 100))
    assert compute_recall(results, vectors, sorted(results)) >= 0.95


def test_indexes_all_rows_and_maintains_recall_with_duplicates_and_dense_clusters():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + rng.normal(scale=0.01, size=(500, 16))
    vectors_df = make_df(SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=500, degree=12)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert sorted(
        vec_id for node in collect_dicts(index) for vec_id in node["ids"]
    ) == list(range(1500))
    results = group_by_query(search_index(index, queries_df, 10, beam=16))
    recall = compute_recall(results, vectors, range(0, 1500, 20))
    assert recall >= 0.9
    assert measure_recall(index, queries_df, 10, beam=16) == approx(recall)


def test_pruning_keeps_edges_in_different_directions():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [30, 0]], np.float32)
    candidates = np.array([[4, 3, NO_NODE, 2, 1]])

    def get_retained_neighbours(relaxation):
        return robust_prune(points, np.array([0]), candidates, 3, relaxation)[
            0
        ].tolist()

    assert get_retained_neighbours(1.0) == [1, 3, NO_NODE]
    assert get_retained_neighbours(1.2) == [1, 3, 4]


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates():
    rows = [
        (1, [3.0]),
        (1, [3.0]),
        (9, [3.0, 4.0]),
        (2, [3.0, -4.0]),
        (10, [1e30]),
        (3, [0.0, -0.0]),
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan"), 1.0]),
        (7, [float("inf"), 1.0]),
        (8, []),
        (None, [1.0, 1.0]),
    ]
    input_df = add_conflicting_columns(make_df(SCHEMA, rows))
    result_df = search_index(
        build_index(input_df), input_df.filter("vec_id NOT IN (2, 9, 10)"), 10
    )
    assert_rows(result_df, [(1, 1, 2, 4.0), (1, 2, 9, 4.0), (1, 3, 10, 1e30)])


def test_returns_no_rows_without_queries_or_candidates():
    single_row_df = make_df(SCHEMA, [(1, [1.0])])
    empty_df = make_df(SCHEMA, [])
    index = build_index(single_row_df)
    cases = (
        (build_index(empty_df), single_row_df),
        (index, empty_df),
        (index, single_row_df),
    )
    assert [search_index(*args, 3).count() for args in cases] == [0] * 3
