"""Test that held-out customers do not leak into model training."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from holdfast.operators.classifiers import RandomForest
from holdfast.plans.backtest import backtest_retraining
from tests.brute_force import roc_auc
from tests.support import read_pandas, to_pandas, write_table

# Deep enough to memorise any customer that leaked into training.
FOREST = RandomForest(n_estimators=8)
GRID = {"Random Forest": {"n_estimators": (8,)}, "KNN": {"n_neighbors": (1,)}}


def with_shuffled_labels(source_dir: str, output_dir) -> str:
    rng = np.random.default_rng(8)
    for name in ("subscribers", "subscriber_updates"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = table.take(np.unique(table.column(0), return_index=True)[1])
        shuffled_labels = table["churn"].take(rng.permutation(len(table)))
        write_table(
            output_dir,
            name,
            table.set_column(
                table.column_names.index("churn"), "churn", shuffled_labels
            ),
        )
    lines = read_pandas(source_dir, "export_lines")
    lines["line_text"] = lines.line_text.str.replace(
        r"^(\d+);[01];", lambda m: f"{m[1]};{rng.integers(2)};", regex=True
    )
    return write_table(output_dir, "export_lines", pa.Table.from_pandas(lines))


def held_out_auc(result: pd.DataFrame) -> float:
    if "probability" in result:
        test_rows = result[result.data_split == "test"]
        return roc_auc(test_rows.churn, test_rows.probability)
    if "metric_name" in result:
        return result.set_index("metric_name").metric_value["test_roc_auc"]
    return result["test_roc_auc" if "test_roc_auc" in result else "mean_roc_auc"].max()


def test_backtest_trains_on_prior_periods_and_tests_on_next_period(spark, medium_data):
    dates = ("2025-03-01", "2025-03-31", "2030-01-01")
    actual = to_pandas(
        backtest_retraining(
            spark, medium_data, dates, forest=RandomForest(n_estimators=16, max_depth=5)
        ),
        "run_date",
    )
    updates = read_pandas(medium_data, "subscriber_updates").drop_duplicates(
        "update_id"
    )
    updates = updates.dropna(subset=["snapshot_at", "customer_id", "churn"])
    period = (
        pd.to_datetime(list(dates), utc=True).searchsorted(updates.snapshot_at, "right")
        - 1
    )
    initial_ids = set(read_pandas(medium_data, "subscribers").customer_id)
    assert actual.n_train.tolist() == [
        len(initial_ids | set(updates.customer_id[period < i])) for i in range(3)
    ]
    assert actual.n_test.tolist() == [(period == i).sum() for i in range(3)]
    assert actual.first_model_roc_auc[0] == actual.test_roc_auc[0] > 0.65
    assert 0.65 < actual.first_model_roc_auc[1] != actual.test_roc_auc[1] > 0.65
    assert actual.iloc[2, 4:].isna().all()
