from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassifier

from holdfast.operators import voting
from holdfast.operators.classifiers import (
    GradientBoosting,
    RandomForest,
    Logistic,
    KNearestNeighbours,
    build_training_set,
)
from holdfast.operators.recipes import ChurnModel, Recipe
from holdfast.operators.vectors import VECTOR_COL
from holdfast.plans.cleaning import clean_subscribers
from holdfast.plans.runs import run_comparison, run_stage_durations
from holdfast.sources.inputs import read_table
from holdfast.sources.outputs import Table
from tests.brute_force import holdout_size, roc_auc
from tests.support import to_pandas, write_table

SMALL_FOREST = RandomForest(n_estimators=16, max_depth=5)


def held_out_auc(predictions) -> float:
    assert predictions.probability.between(0, 1).all()
    assert (predictions.predicted == (predictions.probability > 0.5)).all()
    holdout = predictions[predictions.data_split == "test"]
    assert len(holdout) == holdout_size(predictions.churn)
    return roc_auc(holdout.churn, holdout.probability)


def make_toy_customers(spark):
    return spark.range(300).selectExpr(
        "id AS customer_id",
        "CAST(id % 2 AS INT) AS churn",
        "churn * 3D + id % 7 AS a",
        "id % 11 * 1D AS b",
    )


@pytest.mark.parametrize(
    "classifier",
    [Logistic(), GradientBoosting(n_estimators=3), KNearestNeighbours()],
    ids=lambda c: c.family,
)
def test_model_scores_match_after_save_and_load(spark, tmp_path, classifier):
    customers = make_toy_customers(spark)
    fitted = Recipe(classifier, ["a", "b"]).fit(customers)
    fitted.save(spark, str(tmp_path))
    models = (fitted, ChurnModel.load(spark, str(tmp_path)))
    before, after = (
        sorted(model.score(customers, ["customer_id"]).collect()) for model in models
    )
    assert before == after and len(before) == 300


@pytest.mark.parametrize(
    "variants",
    [
        [
            RandomForest(max_depth=6, n_estimators=64),
            RandomForest(max_depth=6, n_estimators=70),
        ],
        [GradientBoosting(n_estimators=2), GradientBoosting(n_estimators=4)],
        [Logistic(max_iter=2), Logistic(max_iter=50)],
    ],
    ids=lambda variants: variants[0].family,
)
def test_variant_scores_from_shared_fit_match_standalone_fit_regardless_of_partitioning(
    spark, variants
):
    df = make_toy_customers(spark).selectExpr(
        "customer_id", "churn", "array(a, b) AS features"
    )
    training_set = build_training_set(df, 2)
    repartitioned_set = build_training_set(df.repartition(3), 2)
    shared_scores = np.stack(
        to_pandas(
            variants[0].score_variants(training_set, df, variants), "customer_id"
        ).probabilities
    ).T
    for variant, probabilities in zip(variants, shared_scores, strict=True):
        standalone_scores = to_pandas(
            variant.fit(repartitioned_set).score(df), "customer_id"
        )
        np.testing.assert_allclose(
            probabilities, standalone_scores.probability, rtol=1e-12
        )
    assert not np.allclose(*shared_scores)


def test_unlimited_depth_tree_matches_mllib_on_large_input(spark):
    label = (
        "CAST(hash(id % 32, id DIV 32 % 32) % 3 = 0 AND id % 5000 > 0 AS INT) AS churn"
    )
    features = "array(id % 32 * 1D, id DIV 32 % 32 * 1D, IF(id % 5000 = 0, id, 0) * 1D, id % 7 * 1D) AS features"
    training_set = build_training_set(
        spark.range(140_000).selectExpr("id AS customer_id", label, features), 4
    )
    [actual] = (
        RandomForest(max_depth=None, max_features=4, n_estimators=1)
        .fit(training_set)
        .groups
    )
    expected = RandomForestClassifier(
        featuresCol=VECTOR_COL,
        labelCol="churn",
        numTrees=1,
        maxDepth=30,
        featureSubsetStrategy="4",
        seed=RandomForest.seed,
    ).fit(training_set.frame)
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
        and expected.trees[0].depth > 16
    )


def test_random_forest_rejects_unsupported_max_depth():
    with pytest.raises(ValueError, match="max_depth"):
        RandomForest(max_depth=31)


def test_deep_forest_fits_on_stratified_sample_and_scores_all_rows_in_multiple_passes(
    spark, monkeypatch
):
    customers = make_toy_customers(spark).where("churn = 0 OR customer_id < 100")
    sample = build_training_set(
        customers.selectExpr("*", "array(a) AS features"), 1
    ).at_most(80)
    assert (sample.n_stayed, sample.n_churned) == (60, 20)
    fitted = Recipe(
        RandomForest(max_depth=20, n_estimators=130), ["a", "b"], max_fit_rows=80
    ).fit(customers)
    single_pass_scores = sorted(fitted.score(customers, ["customer_id"]).collect())
    monkeypatch.setattr(voting, "NODES_PER_TASK", 1)
    assert (
        sorted(fitted.score(customers, ["customer_id"]).collect()) == single_pass_scores
    )
    assert (fitted.n_fit_rows, len(single_pass_scores)) == (80, 200)
