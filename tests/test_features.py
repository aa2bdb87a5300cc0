from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from holdfast.operators.features import (
    FeatureChain,
    fit_feature_chains,
    fit_scalers,
    interactions,
)
from holdfast.operators.splitting import assign_folds, assign_holdout
from holdfast.operators.stages import Cleaner, FeatureSelector
from holdfast.plans.features import stratified_split
from holdfast.sources.inputs import read_table
from holdfast.sources.outputs import Table
from tests.brute_force import roc_auc
from tests.support import make_df, to_pandas


def test_interactions_appends_pairwise_products_at_fixed_positions(spark):
    df = make_df(spark, a=[2, 0], b=[3, None], c=[5, 2**62], d=[7, 2**62])
    without_nulls, with_nulls = (
        row.features for row in interactions(df, df.columns).collect()
    )
    assert without_nulls == [2, 3, 5, 7, 6, 10, 14, 15, 21, 35]
    assert with_nulls == [0, None, 2.0**62, 2.0**62, None, 0, 0, None, None, 2.0**124]


def test_zero_iqr_column_is_centered_but_not_scaled(spark):
    df = make_df(spark, x=[7, 7, 7, 7, 9, None])
    [scaler] = fit_scalers(df, ["x"])
    assert [row.x for row in scaler.transform(df, ["x"]).collect()] == [
        0,
        0,
        0,
        0,
        2,
        None,
    ]


def test_selection_ranks_perfect_predictors_first_constants_last_and_ties_in_reverse_order(
    spark,
):
    churn = np.arange(40) % 2
    noisy = np.random.default_rng(5).normal(size=40) + np.arange(40) % 2
    df = make_df(
        spark,
        churn=churn,
        exact=0.1 + 0.6 * churn,
        noisy=noisy,
        twin=noisy,
        flat=[0.3] * 40,
    )
    [chain] = fit_feature_chains(df, ["exact", "noisy", "twin", "flat"], 10)
    assert (chain.names[0], chain.features[0].f_score) == ("exact", math.inf)
    assert chain.names.index("twin") + 1 == chain.names.index("noisy")
    assert chain.names[-4:] == ["twin*flat", "noisy*flat", "exact*flat", "flat"]
    assert FeatureChain.from_json(json.loads(json.dumps(chain.to_json()))) == chain


def test_selection_ranks_features_when_p_values_underflow(spark):
    df = spark.range(50_000).selectExpr(
        "id % 2 AS churn", "churn * 9 + id % 7 AS a", "churn * 5 + id % 11 AS b"
    )
    assert fit_feature_chains(df, ["b", "a"], 2)[0].names == ["a", "b"]


def test_rows_outside_subset_do_not_leak_into_feature_chain(spark):
    df = spark.range(200).selectExpr(
        "id", "id % 2 AS churn", "churn + id % 7 AS a", "id % 11 * 1.5D AS b"
    )
    corrupted_df = df.withColumn("a", F.expr("IF(id < 150, a, churn * 1e9)"))
    filters = [F.col("id") < 150]
    [expected], [actual] = (
        fit_feature_chains(input_df, ["a", "b"], 3, filters)
        for input_df in (df, corrupted_df)
    )
    assert (expected.scaler, expected.names) == (actual.scaler, actual.names)
    assert [f.f_score for f in expected.features] == pytest.approx(
        [f.f_score for f in actual.features]
    )


def test_remainder_rows_of_each_class_are_assigned_to_first_folds(spark):
    df = make_df(
        spark, customer_id=[i**3 - 99 for i in range(15)], churn=[0] * 12 + [1] * 3
    )
    folds_pdf = to_pandas(assign_folds(df), "customer_id")
    assert folds_pdf.fold_no.tolist() == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4, 0, 1, 2]


def test_holdout_is_exactly_stratified_and_depends_only_on_keys_and_seed(spark):
    df = spark.range(1_013).selectExpr(
        "id AS customer_id", "CAST(id % 4 = 0 AS INT) AS churn"
    )
    split_pdf = to_pandas(assign_holdout(df, folds=5), "customer_id")
    for _, rows in split_pdf.groupby("churn"):
        assert (
            (rows.data_split == "test").sum()
            == rows.fold_no.isna().sum()
            == math.floor(0.2 * len(rows) + 0.5)
        )
        assert rows.fold_no.nunique() == 5 and np.ptp(rows.fold_no.value_counts()) <= 1
    assert split_pdf.customer_id[
        split_pdf.data_split == "test"
    ].mean() == pytest.approx(506, abs=60)
    assert split_pdf.equals(
        to_pandas(assign_holdout(df.repartition(5), folds=5), "customer_id")
    )
    assert not split_pdf.equals(
        to_pandas(assign_holdout(df, seed=78, folds=5), "customer_id")
    )


def test_saved_train_and_test_splits_are_disjoint_and_complete(
    spark, awkward_data, tmp_path
):
    split_pdf = to_pandas(
        stratified_split(spark, awkward_data, str(tmp_path)), "customer_id"
    )
    assert len(split_pdf) == split_pdf.customer_id.nunique() == 300
    for split_name in ("train", "test"):
        saved_pdf = to_pandas(
            Table(spark, f"{tmp_path}/{split_name}").read(), "customer_id"
        )
        assert (
            saved_pdf.customer_id.tolist()
            == split_pdf.customer_id[split_pdf.data_split == split_name].tolist()
        )
        assert len(saved_pdf.columns) == 38


def test_stages_support_mllib_pipeline_fit_save_and_load(spark, medium_data, tmp_path):
    customers_df = read_table(spark, medium_data, "subscribers")
    stages = [
        Cleaner(null_pct=20.0),
        FeatureSelector(k=8),
        LogisticRegression(labelCol="churn"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(customers_df)
    pipeline_model.save(f"{tmp_path}/pipeline")
    predictions, reloaded_predictions = (
        model.transform(customers_df)
        .orderBy("customer_id")
        .select("churn", "features", "probability")
        .collect()
        for model in (pipeline_model, PipelineModel.load(f"{tmp_path}/pipeline"))
    )
    assert predictions == reloaded_predictions and len(predictions[0].features) == 8
    assert (
        roc_auc(
            [row.churn for row in predictions],
            [row.probability[1] for row in predictions],
        )
        > 0.65
    )
