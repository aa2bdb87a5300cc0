from __future__ import annotations

import numpy as np
import pytest

from holdfast.operators.cleaning import (
    STRICT_THRESHOLDS,
    CleaningModel,
    fit_cleaning,
    fit_collinearity,
    fit_missing_values,
    fit_outliers,
)
from holdfast.plans.cleaning import (
    clean_subscribers,
    clean_subscribers_strict,
    get_cleaned_csv_table,
    fill_missing_values,
)
from holdfast.plans.features import stratified_split
from holdfast.sources.inputs import read_table
from tests.support import make_df, read_pandas, write_table


def test_column_at_exact_null_threshold_is_neither_imputed_nor_dropped(spark):
    null_exprs = {
        f"gaps_{n}": f"IF(id < {n}, NULL, id % 2 + id % 7)" for n in (98, 99, 100)
    }
    df = spark.range(30_000).selectExpr(
        "id % 2 AS churn", *(f"{sql} AS {name}" for name, sql in null_exprs.items())
    )
    model = fit_missing_values(df, list(null_exprs), [], STRICT_THRESHOLDS)
    assert [rule.decision for rule in model.rules] == [
        "impute_median",
        "untouched",
        "drop_sparse",
    ]


def test_outliers_are_replaced_with_median_only_in_columns_without_nulls(spark):
    df = make_df(
        spark,
        tail=[*range(10, 19), 200],
        rare=[0] * 8 + [1] * 2,
        gapped=[1, 2, 3, 4] * 2 + [1000, None],
    )
    model, _ = fit_outliers(df, df.columns)
    assert (model.rules[0].fence_low, model.rules[0].fence_high) == (-1.25, 30.25)
    assert model.transform(df).toArrow().to_pydict() == {
        "tail": [*range(10, 19), 14.5],
        "gapped": [1, 2, 3, 4] * 2 + [1000, None],
    }


def test_column_collinear_with_dropped_column_is_also_dropped(spark):
    base, noise = np.random.default_rng(3).normal(size=(2, 500))
    df = make_df(spark, a=base, b=base + 0.6 * noise, c=base + 1.6 * noise)
    assert abs(np.corrcoef(base, base + 1.6 * noise)[0, 1]) < 0.8
    assert [rule.first_match for rule in fit_collinearity(df, df.columns).rules] == [
        None,
        "a",
        "b",
    ]


def test_outlier_fences_are_computed_after_imputation(spark):
    values = np.random.default_rng(4).normal(size=41) + 3 * (np.arange(41) % 2)
    columns = {
        f"gaps_{n}": np.where(np.arange(41) < n, np.nan, values) for n in range(14)
    }
    for rule in fit_cleaning(
        make_df(spark, churn=np.arange(41) % 2, **columns), list(columns)
    ).rules:
        column = columns[rule.column_name]
        q1, median, q3 = np.quantile(
            np.nan_to_num(column, nan=np.nanmedian(column)), [0.25, 0.5, 0.75]
        )
        assert (rule.median, rule.fence_high) == pytest.approx(
            (median, q3 + 3 * (q3 - q1))
        )


def test_label_is_cleaned_when_listed_in_input_columns(spark):
    df = make_df(spark, x=range(20), churn=[0] * 17 + [1] * 3)
    assert [rule.outcome for rule in fit_cleaning(df, ["x", "churn"]).rules] == [
        "kept",
        "constant",
    ]


def test_cleaning_handles_special_characters_in_column_names_and_values(spark):
    columns = {
        "a.b `c`": [1.0, 5.0, 2.0, 6.0] * 9 + [None] * 4,
        "it's": ["\\'", "${x}"] * 18 + [None] * 4,
    }
    df = make_df(spark, churn=[0, 1] * 20, **columns)
    cleaned_df = fit_cleaning(df, ["a.b `c`"], text=["it's"]).transform(df)
    assert cleaned_df.collect()[-1].asDict() == {"a.b `c`": 3.5, "it's": "${x}"}


def test_saved_rules_reproduce_cleaned_csv(spark, awkward_data, tmp_path):
    clean_subscribers_strict(spark, awkward_data, str(tmp_path))
    table = get_cleaned_csv_table(spark, str(tmp_path))
    model = CleaningModel.from_json(table.notes())
    expected_df = model.transform(
        read_table(spark, awkward_data, "subscribers"), ["customer_id", "churn"]
    )
    assert sorted(table.read().collect()) == sorted(expected_df.collect())
    assert next(tmp_path.glob("cleaned/*.csv")).read_text().splitlines()[0] == ",".join(
        expected_df.columns
    )
    assert any(
        line.startswith("dropped as collinear: peak_calls_mean (|r| = ")
        for line in model.describe()
    )


def test_standard_spark_reader_returns_each_customer_once_after_rerun(
    spark, small_data, tmp_path
):
    clean_subscribers(spark, small_data, str(tmp_path), keep_text=True)
    assert "plan_code" in spark.read.parquet(f"{tmp_path}/cleaned").columns
    for _ in range(2):
        clean_subscribers_strict(spark, small_data, str(tmp_path))
    ids = [
        int(row.customer_id)
        for row in spark.read.csv(f"{tmp_path}/cleaned", header=True).collect()
    ]
    assert sorted(ids) == sorted(read_pandas(small_data, "subscribers").customer_id)


@pytest.mark.parametrize(
    "job", [clean_subscribers, fill_missing_values, stratified_split]
)
@pytest.mark.parametrize("label", [None, 2])
def test_invalid_label_fails_job_before_writing_output(spark, tmp_path, job, label):
    customers = [{"customer_id": 1, "churn": 0}, {"customer_id": 2, "churn": label}]
    data_dir = write_table(tmp_path, "subscribers", customers)
    with pytest.raises(ValueError, match="churn must be 0 or 1"):
        job(spark, data_dir, f"{tmp_path}/work")
    assert not (tmp_path / "work").exists()
