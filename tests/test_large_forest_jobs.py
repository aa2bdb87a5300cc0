"""Test the training jobs on the large-table code path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from holdfast.operators import classifiers, features
from holdfast.operators.classifiers import RandomForest
from tests.brute_force import roc_auc
from tests.support import to_pandas

FOREST = RandomForest(n_estimators=16, max_depth=5)


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(classifiers, "SMALL_FOREST_ROWS", 0)
    monkeypatch.delattr(classifiers, "TreeGroupEstimator")


def test_categories_are_counted_in_one_scan_without_leaking_across_folds(
    spark, monkeypatch
):
    plan_expr = (
        "CASE WHEN id = 0 THEN 'rare' WHEN id % 7 > 0 THEN string(id % 4) END AS plan"
    )
    df = spark.range(90).selectExpr("id", "CAST(id % 2 AS INT) AS churn", plan_expr)
    filters = [F.col("id") % 3 != fold for fold in range(3)]
    expected = [
        features.fit_feature_chains(df.where(condition), [], 9, text=["plan"])[0]
        for condition in filters
    ]
    scans = []
    original_text_cells = features.text_cells
    monkeypatch.setattr(
        features,
        "text_cells",
        lambda *args: scans.append(1) or original_text_cells(*args),
    )
    actual = features.fit_feature_chains(df, [], 9, filters, ["plan"])
    assert actual == expected and len(scans) == 1
    common = [f"plan={category}" for category in range(4)]
    assert [sorted(chain.names) for chain in actual] == [
        common,
        [*common, "plan=rare"],
        [*common, "plan=rare"],
    ]
