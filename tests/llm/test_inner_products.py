from __future__ import annotations

import math

import numpy as np
import pytest

from holdfast.llm.inner_products import quantise_embeddings, top_inner_products
from holdfast.llm.pruned_search import NO_SCORE, Rotation, search_top_k
from holdfast.operators.reshape import create_local_df
from tests.llm.support import with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(
    queries, candidates, k: int, exclude_self: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), i)
            for i, vector in candidates
            if not exclude_self or i != query_id
        ]
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("skip_own", [True, False])
def test_search_is_exact_with_ties_many_duplicates_and_skewed_norms(spark, skip_own):
    rng = np.random.default_rng(8)
    matrix = rng.integers(-2, 3, (900, 5)) * rng.choice([1, 1, 40, 10**8], (900, 1))
    matrix[:, 0] = np.abs(matrix[:, 0]) + 1
    matrix[::3], matrix[7], matrix[14] = matrix[0], 0, [-1, 0, 0, 0, 0]
    rows = list(enumerate(matrix.tolist()))
    result = top_inner_products(
        make_vectors_df(spark, rows[::7]),
        make_vectors_df(spark, rows),
        5,
        skip_own,
        block_cells=300,
    )
    assert sorted(result.collect()) == brute_force_top_k(rows[::7], rows, 5, skip_own)


def test_search_ignores_invalid_rows_and_deduplicates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            *valid_rows,
            (5, None),
            (6, [1, None]),
            (None, [9, 9]),
            (7, [2**62, 0]),
        ],
    )
    assert sorted(top_inner_products(df, df, 5).collect()) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(df, empty_df, 5).collect()
        == top_inner_products(empty_df, df, 5).collect()
        == []
    )


def test_quantise_floors_components_and_nulls_non_finite_values(spark):
    rows = [(1, [0.5, -0.001, math.nan, -math.inf, None]), (2, None)]
    result = quantise_embeddings(
        create_local_df(spark, rows, "vec_id long, embedding array<float>")
    )
    assert result.collect() == [(1, [128, -1, None, None, None]), (2, None)]


def test_pruning_skips_most_exact_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    einsum = np.einsum
    product_counts = []
    vectors = (
        rng.normal(size=(4_000, 32))
        * 0.8 ** np.arange(32)
        @ rng.normal(size=(32, 32))
        * 100
    ).astype(np.int64)
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, *operands: product_counts.append(len(operands[0]))
        or einsum(subscripts, *operands),
    )
    ids = np.arange(4_000)
    rotation = Rotation.of(vectors.T @ vectors)
    scores, _ = search_top_k(
        (ids[:50], vectors[:50]),
        np.full(50, NO_SCORE),
        (ids, vectors),
        rotation,
        5,
        False,
    )
    np.testing.assert_array_equal(scores, -np.sort(-vectors[:50] @ vectors.T)[:, :5])
    assert sum(product_counts) < 0.05 * 50 * 4_000
