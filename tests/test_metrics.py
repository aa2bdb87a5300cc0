from __future__ import annotations

import numpy as np
import pytest

from holdfast.operators.metrics import all_metrics, binned_roc_auc, fold_summary
from holdfast.plans import evaluation_sql
from holdfast.plans.evaluation import approx_roc_auc
from holdfast.schema import METRICS
from tests.brute_force import roc_auc
from tests.support import make_df, run_sql, to_pandas


def test_tied_scores_get_half_credit_and_undefined_ratios_are_zero(spark):
    scores_df = make_df(
        spark,
        group="aaaabb",
        churn=[0, 0, 1, 1, 0, 0],
        score=[0.1, 0.4, 0.4, 0.8, 0.5, 0.2],
    )
    tied, one_class = sorted(all_metrics(scores_df, ["group"]).collect())
    assert (tied.roc_auc, tied.accuracy, tied.precision, tied.recall) == (
        0.875,
        0.75,
        1.0,
        0.5,
    )
    assert (
        one_class.roc_auc,
        one_class.accuracy,
        one_class.precision,
        one_class.f1,
    ) == (None, 1.0, 0.0, 0.0)


def test_roc_auc_handles_groups_spanning_partitions_or_concentrated_in_one_bin(spark):
    rng = np.random.default_rng(6)
    churn = rng.integers(0, 2, 6_000)
    group = rng.choice(["hot", "hot", "hot", "crowded", "outside", "tied"], 6_000)
    signal = (churn + 3 * rng.random(6_000)) / 4
    scores_by_group = {"crowded": signal * 1e-9, "outside": signal + 5, "tied": 0.5}
    score = np.select(
        [group == name for name in scores_by_group],
        list(scores_by_group.values()),
        signal,
    )
    df = make_df(spark, group=group.tolist(), churn=churn, score=score)
    expected = {
        name: roc_auc(churn[group == name], score[group == name]) for name in set(group)
    }
    for metrics_df, tolerance in (
        (all_metrics(df, ["group"]), 1e-12),
        (binned_roc_auc(df, ["group"]), 0.002),
    ):
        assert dict(metrics_df.select("group", "roc_auc").collect()) == pytest.approx(
            expected, abs=tolerance
        )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_binned_roc_auc_is_within_tolerance_for_every_run(request, spark, data):
    data_dir = request.getfixturevalue(data)
    keys = "run_id, data_split"
    sql = f"WITH {evaluation_sql.SCORES} {evaluation_sql.metrics_sql('scores', keys)} ORDER BY {keys}"
    actual = to_pandas(approx_roc_auc(spark, data_dir), "run_id", "data_split")
    expected = run_sql(data_dir, sql).to_pandas()
    exact_columns = ["run_id", "data_split", "n_positive", "n_negative"]
    assert actual[exact_columns].equals(expected[exact_columns])
    np.testing.assert_allclose(actual.roc_auc, expected.roc_auc, atol=0.002)


def test_fold_summary_uses_population_standard_deviation(spark):
    fold_metrics_df = make_df(
        spark, **dict.fromkeys(METRICS, [1.0, 2.0, 3.0, 4.0, 5.0, None])
    )
    assert tuple(fold_summary(fold_metrics_df, []).first())[1:] == pytest.approx(
        (5, 3.0, 2**0.5)
    )
