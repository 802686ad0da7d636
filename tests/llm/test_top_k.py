import math

import numpy as np
import pytest

from revloom.llm.top_k import quantise, segment_statistics, top_inner_products
from tests.llm.corpora import to_multiset, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in rows
    }
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in set(vectors) - {query_id}
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def run_top_k_search(spark, rows: list[tuple], k: int, **block_sizes: int):
    vectors_df = quantise(table(spark, rows, VECTOR_SCHEMA))
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, **block_sizes
    )
    return to_multiset(top_k_df, "query_id", "rank", "vec_id", "score")


@pytest.mark.parametrize("blocks", [{}, {"query_block": 50, "candidate_block": 1200}])
def test_matches_brute_force_with_ties_and_varying_norms(spark, blocks):
    rng = np.random.default_rng(5)
    unique_vectors = rng.normal(size=(900, 11)) * rng.choice([0.01, 0.3, 1.0], (900, 1))
    rows = list(
        enumerate(unique_vectors[rng.integers(900, size=2500)].round(3).tolist(), -100)
    )
    assert run_top_k_search(spark, rows, 7, **blocks) == to_multiset(
        brute_force_top_k(rows, 7)
    )


def test_finer_segments_give_tighter_valid_upper_bounds():
    left, right = np.random.default_rng(6).integers(-40, 40, (2, 500, 32))
    bounds = [
        (segment_statistics(left, n) * segment_statistics(right, n)).sum(axis=1)
        for n in (16, 4, 2)
    ]
    assert (np.diff([*bounds, (left * right).sum(axis=1)], axis=0) <= 1e-6).all()


def test_skips_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [(0, [1.0, -0.001]), (1, [0.5, 2.0, 9.0]), (2, [-1.0]), (3, [])]
    valid_rows += [(20, [2.0**24, 2.0**24 + 1]), (5, [2.0**24])]
    invalid_rows = [
        (40, None),
        (60, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    assert run_top_k_search(
        spark, [*valid_rows, valid_rows[0], (1, [0.1]), *invalid_rows], 20
    ) == to_multiset(brute_force_top_k(valid_rows, 20))


def test_no_rows_without_queries_or_candidates(spark):
    assert (
        not run_top_k_search(spark, [], 3)
        and not run_top_k_search(spark, [(0, [1.0])], 3)
        and not run_top_k_search(spark, [(1, [1.0])], 3)
    )
