"""Tests that query plans and partitioning scale to large and skewed tables."""

from __future__ import annotations

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.jobs import JOBS
from holdfast.operators import joins, slicing
from holdfast.operators.classifiers import RandomForest, KNearestNeighbours
from holdfast.operators.metrics import all_metrics
from holdfast.operators.recipes import Recipe
from holdfast.operators.running_totals import assign_range_slices, add_running_totals
from holdfast.operators.slicing import assign_value_slices
from holdfast.plans import evaluation_sql, profiling_sql
from holdfast.session import CHECKPOINT_DIR_KEY, get_shared_dir
from holdfast.sources.inputs import read_table
from tests.support import assert_same_table, explain_plan, run_sql, to_pandas


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Return a session with broadcast joins and AQE partition coalescing disabled."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def max_partition_fraction(df, partition_expr) -> float:
    counts = [
        row["count"]
        for row in df.select(partition_expr.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


def test_lookup_join_spreads_skewed_key_across_partitions_without_broadcast(
    without_broadcasts,
):
    without_broadcasts.conf.set("spark.sql.shuffle.partitions", "32")
    facts = without_broadcasts.range(0, 6_000, 1, 32).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 1000) AS key"
    )
    lookup = without_broadcasts.range(501).selectExpr(
        "nullif(id, 500) AS key", "id AS found"
    )
    joined = joins.lookup_join(facts, lookup, ["key"], "left")
    expected = [
        500 if i % 2 == 0 else i % 1000 if i % 1000 < 500 else None
        for i in range(6_000)
    ]
    assert [
        row.found for row in sorted(joined.select("id", "found").collect())
    ] == expected
    assert max_partition_fraction(joined, F.spark_partition_id()) < 0.15


def test_area_profiles_match_sql_without_broadcast(without_broadcasts, awkward_data):
    result = JOBS["area_column_profiles"](without_broadcasts, awkward_data).toArrow()
    assert_same_table(result, run_sql(awkward_data, profiling_sql.AREA_COLUMN_PROFILES))


def test_running_totals_split_skewed_group_across_tasks(spark):
    df = spark.range(4_000).selectExpr(
        "id", "IF(id % 3 > 0, NULL, id % 50) AS key", "id % 5 AS n"
    )
    result = to_pandas(add_running_totals(df, ["key"], ["id"], ["n"]), "id")
    by_key = result.groupby("key", dropna=False).n
    np.testing.assert_array_equal(result.n_before, by_key.cumsum() - result.n)
    np.testing.assert_array_equal(result.n_total, by_key.transform("sum"))
    assert (
        max_partition_fraction(assign_range_slices(df, ["key"], ["id"]), F.col("slice"))
        < 0.25
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///scratch/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///scratch"


def test_filters_and_projections_are_pushed_down(spark, small_data):
    plan = explain_plan(JOBS["cross_validation_summary"](spark, small_data))
    assert "In(data_split" in re.search("PushedFilters: .*", plan)[0]
    assert "customer_id" not in re.search("ReadSchema: .*", plan)[0]
    assert "ReadSchema: struct<churn:int>" in explain_plan(
        JOBS["churn_share"](spark, small_data)
    )


@pytest.mark.parametrize(
    "job",
    [
        "top_churn_risk",
        "extreme_values",
        "experiment_leaderboard",
        "robust_scale_updates",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_data, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(JOBS[job](spark, small_data))
    )


@pytest.mark.parametrize(
    "job", ["stratified_folds", "interaction_features", "selected_feature_matrix"]
)
def test_fitted_transforms_are_applied_without_shuffle(spark, small_data, job):
    assert "Exchange" not in explain_plan(JOBS[job](spark, small_data))


@pytest.mark.parametrize(
    "classifier",
    [RandomForest(n_estimators=128), KNearestNeighbours()],
    ids=lambda c: c.family,
)
def test_model_scores_in_single_pass(spark, small_data, classifier):
    customers = read_table(spark, small_data, "subscribers")
    plan = explain_plan(
        Recipe(classifier, ["minutes_mean", "data_gb"])
        .fit(customers)
        .score(customers, ["customer_id"])
    )
    assert "Scan parquet" in plan and not re.search(
        "Exchange|Generate|ExistingRDD", plan
    )


def test_exact_auc_shuffles_scores_once_then_only_slice_totals(spark, small_data):
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)",
        explain_plan(JOBS["roc_auc_by_fold"](spark, small_data)),
    )
    assert [re.sub(r"#\d+", "", keys) for keys in shuffle_keys] == [
        "run_id, data_split, fold_no, slice, share",
        "run_id, data_split, fold_no",
    ]


@pytest.mark.parametrize("n_rows", [20_000, 80_000])
def test_auc_rows_per_task_stay_bounded_as_table_grows(spark, monkeypatch, n_rows):
    scores = spark.range(0, n_rows, 1, 8).selectExpr(
        "IF(id % 2 = 0, -1, id % 999) AS key",
        "CAST(id % 3 = 0 AS INT) AS churn",
        "hash(id) * 1D AS score",
    )
    expected = sorted(all_metrics(scores, ["key"]).collect())
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", 1_000)
    assert (
        max_partition_fraction(
            assign_value_slices(scores, ["key"], "score"), F.spark_partition_id()
        )
        * n_rows
        < 2_500
    )
    assert sorted(all_metrics(scores, ["key"]).collect()) == expected


def test_cross_validation_summary_matches_sql_with_many_small_tasks(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", 100)
    result = JOBS["cross_validation_summary"](spark, small_data).toArrow()
    assert_same_table(
        result, run_sql(small_data, evaluation_sql.CROSS_VALIDATION_SUMMARY)
    )


def test_value_slices_split_skewed_group_and_its_ties_but_not_small_groups(spark):
    scores = spark.range(0, 9_000, 1, 8).selectExpr(
        "IF(id % 3 > 0, -1, id % 999) AS key", "IF(id % 2 = 0, 5, id) * 1D AS x"
    )
    sliced = assign_value_slices(scores, ["key"], "x")
    assert max_partition_fraction(sliced, F.struct("key", "slice", "share")) < 0.06
    assert sliced.where("key >= 0 AND slice + share > 0").isEmpty()
    assert to_pandas(sliced.where("key < 0"), "x").slice.is_monotonic_increasing


def test_broadcast_size_estimate_includes_nested_values(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
    for oversized_expr in (
        "sequence(1, 1000)",
        "array(struct(repeat('x', 6000)))",
        "map(1, repeat('x', 6000))",
    ):
        assert not joins.fits_broadcast(
            spark.range(1).selectExpr(f"{oversized_expr} AS value")
        )
    assert joins.fits_broadcast(
        spark.range(1).selectExpr("array(array(struct('x', NULL))) AS value")
    )
