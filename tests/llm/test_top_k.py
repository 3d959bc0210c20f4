from random import Random

import pytest

from crewledger.llm.queries import highest_inner_products
from crewledger.llm.queries_sql import HIGHEST_INNER_PRODUCTS
from crewledger.llm.top_k import quantize, top_k
from tests.llm.support import run_corpus_sql, add_conflicting_columns
from tests.support import assert_rows, assert_tables_equal, make_df, get_sample_dir

SCHEMA = "vec_id long, embedding array<long>"


def compute_expected_top_k(queries, candidates, k):
    for query_id, query_vector in queries:
        scores = [
            (-sum(map(int.__mul__, query_vector, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_matches = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        )


def test_highest_inner_products_matches_reference_sql(spark):
    actual = highest_inner_products(spark, get_sample_dir("sf0.1")).toArrow()
    assert_tables_equal(actual, run_corpus_sql(HIGHEST_INNER_PRODUCTS, "sf0.1"))


@pytest.mark.parametrize(
    ("base", "bin_bits"), [(0, 2), (1 << 29, 16)], ids=["ties", "huge"]
)
def test_multiple_tiles_and_passes_match_brute_force(base, bin_bits):
    rng = Random(0)
    rows = [(i, [base + rng.randint(-1, 1) for _ in range(3)]) for i in range(-60, 140)]
    tiling_options = {"bin_bits": bin_bits, "query_rows": 8, "shard_rows": 40}
    result_df = top_k(
        make_df(SCHEMA, rows[::10]), make_df(SCHEMA, rows), 12, **tiling_options
    )
    assert_rows(result_df, compute_expected_top_k(rows[::10], rows, 12))


def test_handles_query_block_larger_than_scoring_batch():
    rows = [(i, [i % 7 - 3, i % 5]) for i in range(1100)]
    result_df = top_k(make_df(SCHEMA, rows), make_df(SCHEMA, rows[:20]), 2)
    assert_rows(result_df, compute_expected_top_k(rows, rows[:20], 2))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates():
    rows = [
        (1, [0.5, -0.26]),
        (1, [0.5, -0.26]),
        (2, [1.0]),
        (2, [2.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    input_df = add_conflicting_columns(
        make_df("vec_id long, embedding array<float>", rows)
    )
    quantized_df = input_df.withColumn("embedding", quantize("embedding", 4))
    valid_rows = [(1, [2, -2]), (2, [4]), (3, [])]
    assert_rows(
        top_k(quantized_df, quantized_df, 5),
        compute_expected_top_k(valid_rows, valid_rows, 5),
    )
    with pytest.raises(TypeError, match="quantize"):
        top_k(input_df, input_df, 5)


def test_returns_no_rows_without_queries_or_candidates():
    single_row_df = make_df(SCHEMA, [(1, [1])])
    empty_df = make_df(SCHEMA, [])
    assert [
        top_k(*args, 3).count()
        for args in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0] * 3


def test_rejects_vectors_whose_scores_could_overflow():
    large_values_df = make_df(SCHEMA, [(1, [1 << 40])])
    with pytest.raises(OverflowError):
        top_k(large_values_df, large_values_df, 1)
