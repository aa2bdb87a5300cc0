"""Tests for gradient boosting on tables too large for the MLlib implementation."""

from __future__ import annotations

import numpy as np
import pytest

from holdfast.operators import classifiers
from holdfast.operators.classifiers import GradientBoosting, build_training_set
from holdfast.operators.models import BinnedBoostedModel, BoostedModel
from tests.support import make_df, to_pandas

N_ROWS = 12_000


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set with one bin per distinct feature value, so bin boundaries do not depend on sampling."""
    rng = np.random.default_rng(5)
    features = np.column_stack([rng.integers(-6, 7, (N_ROWS, 3)), np.zeros(N_ROWS)])
    churn = (
        features[:, 0] / 3 + features[:, 1] * features[:, 2] / 9
        > rng.logistic(size=N_ROWS)
    ).astype("int32")
    return build_training_set(
        make_df(spark, customer_id=range(N_ROWS), churn=churn, features=features), 4
    )


def probabilities(model, training):
    return to_pandas(model.score(training.frame), "customer_id").probability


@pytest.mark.parametrize("learning_rate", [0.1, 1.0])
def test_binned_boosting_matches_mllib_probabilities(
    training, monkeypatch, learning_rate
):
    binned_model = GradientBoosting(learning_rate, 5).fit(training)
    monkeypatch.setattr(classifiers, "SMALL_FOREST_ROWS", N_ROWS)
    mllib_model = GradientBoosting(learning_rate, 5).fit(training)
    assert isinstance(binned_model, BinnedBoostedModel) and isinstance(
        mllib_model, BoostedModel
    )
    np.testing.assert_allclose(
        probabilities(binned_model, training),
        probabilities(mllib_model, training),
        atol=1e-6,
    )


def test_truncated_ensemble_matches_reloaded_standalone_model(
    spark, training, tmp_path
):
    variants = [GradientBoosting(n_estimators=n_trees) for n_trees in (2, 4)]
    reloaded = BinnedBoostedModel.load(
        spark, str(tmp_path), variants[0].fit(training).save(str(tmp_path))
    )
    variant_scores = to_pandas(
        variants[0].score_variants(training, training.frame, variants), "customer_id"
    )
    np.testing.assert_array_equal(
        np.stack(variant_scores.probabilities)[:, 0], probabilities(reloaded, training)
    )


@pytest.mark.parametrize(
    "settings", [{"learning_rate": 0.0}, {"learning_rate": 2.0}, {"n_estimators": -1}]
)
def test_rejects_invalid_hyperparameters_on_large_tables(training, settings):
    with pytest.raises(Exception, match="invalid value"):
        GradientBoosting(**settings).fit(training)
