from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from holdfast.operators.classifiers import (
    GradientBoosting,
    RandomForest,
    parse_classifier,
)
from holdfast.plans.cleaning import clean_export
from holdfast.sources.outputs import Table
from tests.support import write_table

SMALL_GRID = {
    "Logistic Regression": {"C": (1,), "max_iter": (256, 512)},
    "Random Forest": {
        "criterion": ("entropy", "log_loss"),
        "max_depth": (2, 3),
        "n_estimators": (8,),
    },
    "Gradient Boosting": {"learning_rate": (0.1,), "n_estimators": (2, 4)},
    "KNN": {"n_neighbors": (5, 9)},
}
ONE_CANDIDATE = {"Logistic Regression": {"C": (1,)}}


@pytest.mark.parametrize(
    ("family", "params"),
    [
        ("SVM", {}),
        ("KNN", {"weights": "distance"}),
        ("Random Forest", {"criterion": "luck"}),
    ],
)
def test_parse_classifier_rejects_unknown_families_and_parameters(family, params):
    with pytest.raises(ValueError, match="unknown"):
        parse_classifier(family, params)
