from __future__ import annotations

import numpy as np
import pytest

from holdfast.operators import joins, neighbours
from holdfast.operators.models import NeighbourModel
from holdfast.plans.neighbours import (
    approx_nearest_customers,
    knn_choose_k,
    knn_classify_updates,
)
from tests.brute_force import (
    distances,
    fold_numbers,
    nearest_rows,
    roc_auc,
    robust_scale,
)
from tests.support import make_df, read_pandas, to_pandas


def read_customers_and_updates(data_dir):
    updates = read_pandas(data_dir, "subscriber_updates").drop_duplicates("update_id")
    return read_pandas(data_dir, "subscribers").sort_values(
        "customer_id"
    ), updates.sort_values("update_id")


def search(spark, queries, points, k):
    result = neighbours.nearest_neighbours(
        make_df(spark, query_id=range(len(queries)), features=queries),
        make_df(
            spark, point_id=range(len(points)), features=points, label=[0] * len(points)
        ),
        k,
    )
    return [
        ids.tolist()
        for ids in to_pandas(
            result.select("query_id", "neighbours.point_id"), "query_id"
        ).point_id
    ]


def test_exact_search_handles_ties_duplicates_outliers_and_cells_split_into_blocks(
    spark, monkeypatch
):
    for name, value in {
        "MIN_CELL_ROWS": 50,
        "MAX_CELLS": 4,
        "POINT_BLOCK_ROWS": 120,
        "QUERY_BLOCK_ROWS": 200,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(7)
    grid = rng.integers(0, 9, (3_000, 3)).astype(float)
    grid[::3] = 4.0
    grid[::50, 1] += 1e9
    assert (
        search(spark, grid[:600], grid[600:], 7)
        == nearest_rows(grid[:600], grid[600:], 7).tolist()
    )


def test_exact_search_bounds_cells_per_query_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 10)
    monkeypatch.setattr(neighbours, "task_count", lambda _: 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    probe_counts = []
    original_matches = neighbours._matches

    def matches_spy(probes, *args):
        probe_counts.append(probes.count())
        return original_matches(probes, *args)

    monkeypatch.setattr(neighbours, "_matches", matches_spy)
    vectors = np.random.default_rng(4).normal(size=(3_300, 8))
    assert (
        search(spark, vectors[:300], vectors[300:], 9)
        == nearest_rows(vectors[:300], vectors[300:], 9).tolist()
    )
    assert sum(probe_counts) <= 8 * 300


def test_search_returns_all_points_when_k_exceeds_point_count(spark):
    assert search(spark, np.array([[0.0], [9.0]]), np.array([[1.0], [5.0]]), 5) == [
        [0, 1],
        [1, 0],
    ]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_knn_classify_updates_matches_brute_force(request, spark, data):
    customers, updates = read_customers_and_updates(
        data_dir := request.getfixturevalue(data)
    )
    nearest = nearest_rows(
        robust_scale(updates, customers), robust_scale(customers, customers), 5
    )
    result = to_pandas(knn_classify_updates(spark, data_dir), "update_id")
    np.testing.assert_array_equal(
        np.stack(result.neighbour_ids), customers.customer_id.to_numpy()[nearest]
    )
    np.testing.assert_allclose(
        result.probability, customers.churn.to_numpy()[nearest].mean(axis=1)
    )
    assert (result.predicted == (result.probability > 0.5)).all()


def test_approximate_search_reaches_90_percent_recall(spark, medium_data, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 100)
    customers, updates = read_customers_and_updates(medium_data)
    true_distances = distances(
        robust_scale(updates, customers), robust_scale(customers, customers)
    )
    result = to_pandas(
        approx_nearest_customers(spark, medium_data), "update_id", "neighbour_rank"
    )
    indices = np.searchsorted(customers.customer_id, result.neighbour_id).reshape(
        len(updates), 5
    )
    reported_distances = result.distance.to_numpy().reshape(len(updates), 5)
    np.testing.assert_allclose(
        reported_distances, np.take_along_axis(true_distances, indices, axis=1)
    )
    assert (np.diff(reported_distances) >= 0).all() and (
        np.diff(np.sort(indices)) > 0
    ).all()
    assert (reported_distances <= np.sort(true_distances)[:, 4:5] + 1e-12).mean() >= 0.9


@pytest.mark.parametrize(("n_points", "drift"), [(3_000, 0.0), (30_000, 0.5)])
@pytest.mark.parametrize("tasks", [8, 24])
def test_approximate_search_reaches_target_recall_on_discrete_features(
    spark, monkeypatch, n_points, drift, tasks
):
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "CHECKED_QUERIES", 300)
    monkeypatch.setattr(neighbours, "task_count", lambda _: tasks)
    rng = np.random.default_rng(5)
    points = rng.integers(0, 3, (n_points, 8)) * 1.0
    queries = rng.integers(0, 3, (600, 8)) + rng.uniform(-drift, drift, (600, 8))
    result = neighbours.approximate_nearest_neighbours(
        make_df(spark, query_id=range(600), features=queries),
        make_df(spark, point_id=range(n_points), features=points, label=[0] * n_points),
        k=5,
        reach=0.7,
        true_share=0.9,
    )
    reported_distances = np.stack(
        to_pandas(result.select("query_id", "neighbours.distance"), "query_id").distance
    )
    kth_distances = [
        np.partition(np.linalg.norm(points - query, axis=1), 4)[4] for query in queries
    ]
    assert (reported_distances.T <= np.add(kth_distances, 1e-12)).mean() >= 0.9


def test_knn_scores_match_with_and_without_broadcast(spark, monkeypatch):
    rng = np.random.default_rng(9)
    grid = rng.integers(0, 4, (900, 3)).astype(float)
    labels = rng.integers(0, 2, 700).astype("int32")
    model = NeighbourModel(
        make_df(spark, point_id=range(700), features=grid[200:], label=labels), 5
    )
    df = make_df(spark, customer_id=range(200), features=grid[:200])
    expected = labels[nearest_rows(grid[:200], grid[200:], 5)].mean(axis=1)
    for threshold in (joins.BROADCAST_BYTES, 0):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", threshold)
        np.testing.assert_allclose(
            to_pandas(model.score(df), "customer_id").probability, expected
        )


def test_knn_cross_validation_matches_brute_force(spark, medium_data):
    customers, _ = read_customers_and_updates(medium_data)
    folds = fold_numbers(customers, 2)
    rows = knn_choose_k(spark, medium_data).collect()
    assert sorted((row.k, row.fold_no) for row in rows) == [
        (k, fold) for k in (5, 7, 9) for fold in (0, 1)
    ]
    for row in rows:
        test = customers[folds == row.fold_no]
        train = customers[folds != row.fold_no]
        scores = train.churn.to_numpy()[
            nearest_rows(robust_scale(test, train), robust_scale(train, train), row.k)
        ].mean(axis=1)
        assert row.roc_auc == pytest.approx(roc_auc(test.churn, scores))
        assert row.accuracy == pytest.approx(((scores > 0.5) == test.churn).mean())
        assert row.recall == pytest.approx((scores[test.churn == 1] > 0.5).mean())
