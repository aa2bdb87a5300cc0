from __future__ import annotations

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.functions.statistics import Quartiles
from holdfast.operators import quantiles
from holdfast.operators.sketches import estimate_quantiles
from holdfast.plans.cleaning import approx_replace_outliers
from holdfast.plans.profiling import approx_distinct_counts, approx_quantiles
from holdfast.schema import NUMERIC_ATTRIBUTES
from holdfast.sources.outputs import Table
from tests.brute_force import finite_values
from tests.support import make_df, read_pandas, to_pandas, write_table


def make_edge_case_columns(n_rows: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "heavy_tails": rng.standard_cauchy(n_rows) ** 3,
        "one_hot_value": np.where(
            rng.random(n_rows) < 0.34, 0.7, rng.normal(size=n_rows)
        ),
        "crowded": 1.7e9 + rng.random(n_rows) * 1e-3,
        "neighbouring_doubles": 1.0 + rng.integers(0, 4, n_rows) * 2.0**-52,
        "all_magnitudes": rng.choice([-1, 1], n_rows)
        * 10.0 ** rng.uniform(-320, 300, n_rows),
        "not_finite": rng.choice([np.nan, np.inf, -np.inf, -0.0, 0.0, 2.0], n_rows),
    }


def assert_quartiles(actual: Quartiles, values: np.ndarray) -> None:
    expected = np.quantile(values[np.isfinite(values)], quantiles.QUARTILES)
    np.testing.assert_allclose(astuple(actual), expected, rtol=1e-15)


def test_quartiles_interpolate_and_skip_columns_without_values(spark):
    df = make_df(
        spark, four=[1, 2, 3, 4, None], one=[None] * 4 + [5.0], none=[float("nan")] * 5
    )
    assert quantiles.exact_quartiles(df, df.columns) == {
        "four": Quartiles(1.75, 2.5, 3.25),
        "one": Quartiles(5.0, 5.0, 5.0),
    }


@pytest.mark.parametrize("fanout", [quantiles.FANOUT, 8])
def test_quartiles_are_exact_regardless_of_fanout(spark, monkeypatch, fanout):
    monkeypatch.setattr(quantiles, "FANOUT", fanout)
    columns = make_edge_case_columns(2_002)
    result = quantiles.exact_quartiles(make_df(spark, **columns), list(columns))
    for name, values in columns.items():
        assert_quartiles(result[name], values)


def test_subset_quartiles_are_computed_independently(spark):
    columns = make_edge_case_columns(1_000)
    fold = np.arange(1_000) % 3
    subsets = [F.col("fold") != 0, F.col("fold") == 1, F.col("fold") == 9]
    nonzero_folds, fold_1, empty = quantiles.subset_quartiles(
        make_df(spark, fold=fold, **columns), list(columns), subsets
    )
    assert empty == {}
    for name, values in columns.items():
        assert_quartiles(nonzero_folds[name], values[fold != 0])
        assert_quartiles(fold_1[name], values[fold == 1])


def assert_rank_error(values: np.ndarray, p: float, estimate: float) -> None:
    tolerance = 0.001 + 1 / len(values)
    assert (values < estimate).mean() <= p + tolerance and (
        values <= estimate
    ).mean() >= p - tolerance


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approx_quantiles_stay_within_rank_error(request, spark, data):
    data_dir = request.getfixturevalue(data)
    customers = read_pandas(data_dir, "subscribers")
    rows = approx_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(NUMERIC_ATTRIBUTES)
    for row in rows:
        values = finite_values(customers[row.column_name])
        assert row.n_values == len(values) and (row.estimate is None) == (
            len(values) == 0
        )
        if len(values):
            assert_rank_error(values, row.p, row.estimate)


def test_sketches_stay_within_rank_error_after_compression_and_merge(spark):
    values = np.arange(600_000.0) ** 2
    df = spark.range(0, len(values), 1, 12).selectExpr("id * id AS x")
    for row in estimate_quantiles(df, ["x"], [0.01, 0.5, 0.99]).collect():
        assert_rank_error(values, row.p, row.estimate)


def test_outlier_replacement_uses_reported_approx_quartiles(
    spark, awkward_data, tmp_path
):
    customers = read_pandas(awkward_data, "subscribers").sort_values("customer_id")
    report = approx_replace_outliers(spark, awkward_data, str(tmp_path)).collect()
    stored = to_pandas(Table(spark, f"{tmp_path}/fenced").read(), "customer_id")
    assert {row.column_name for row in report} == {
        c for c in NUMERIC_ATTRIBUTES if len(finite_values(customers[c])) == 300
    }
    for row in report:
        values = finite_values(customers[row.column_name])
        for p, estimate in zip(quantiles.QUARTILES, (row.q1, row.median, row.q3)):
            assert_rank_error(values, p, estimate)
        is_outlier = (values < row.fence_low) | (values > row.fence_high)
        replaced = np.where(is_outlier, row.median, values)
        assert row.n_replaced == is_outlier.sum()
        assert (
            row.dropped == (len(set(replaced)) == 1) == (row.column_name not in stored)
        )
        assert row.dropped or (stored[row.column_name] == replaced).all()


def test_distinct_counts_are_exact_near_chart_thresholds(spark, awkward_data):
    result = {
        name: tuple(rest)
        for name, *rest in approx_distinct_counts(spark, awkward_data).collect()
    }
    assert len(result) == 38
    assert result["minutes_change"] == result["has_children"] == (0, "few")
    assert result["overage_minutes"] == (2, "few")
    assert (result["cars_owned"], result["uniqsubs"]) == ((5, "few"), (6, "some"))
    assert (result["handsets_owned"], result["handset_age_days"]) == (
        (50, "some"),
        (51, "many"),
    )
    assert (result["service_area"], result["customer_id"]) == (
        (8, "some"),
        (300, "many"),
    )


def test_large_distinct_counts_are_within_five_percent(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "subscribers", spark.range(200_000).toDF("customer_id").toArrow()
    )
    assert approx_distinct_counts(spark, data_dir).first().n_distinct == pytest.approx(
        200_000, rel=0.05
    )
