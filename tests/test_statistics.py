from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.functions.statistics import chi_square_tail, interpolated_quantile
from holdfast.operators.association import (
    anova_scores,
    independence_tests,
    target_correlations,
)
from holdfast.operators.correlation import correlation_table
from tests.support import make_df


@settings(database=None)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=30), st.floats(0, 1))
def test_interpolated_quantile_matches_numpy(values, p):
    result = interpolated_quantile(p, len(values), sorted(values).__getitem__)
    assert result == pytest.approx(np.quantile(values, p), abs=1e-6)


@settings(database=None)
@given(st.floats(1e-6, 900))
def test_chi_square_tail_matches_closed_forms(statistic):
    half = statistic / 2
    assert chi_square_tail(statistic, 1) == pytest.approx(
        math.erfc(math.sqrt(half)), rel=1e-10, abs=0
    )
    assert chi_square_tail(statistic, 4) == pytest.approx(
        (1 + half) * math.exp(-half), rel=1e-10, abs=0
    )


def test_chi_square_tail_handles_large_degrees_of_freedom():
    assert chi_square_tail(1e9 + 1.6449 * math.sqrt(2e9), 10**9) == pytest.approx(
        0.05, abs=1e-4
    )


def test_2x2_contingency_tables_use_continuity_correction(spark):
    churn = [0] * 10 + [1] * 20 + [0] * 18 + [1] * 12
    df = make_df(spark, churn=churn, pair="b" * 30 + "a" * 30, single="x" * 60)
    results = independence_tests(df, ["pair", "single"])
    assert (results["pair"].statistic, results["pair"].p_value) == pytest.approx(
        (3.28125, 0.070076), abs=1e-6
    )
    assert results["pair"].mode == "a"
    assert (results["single"].dof, results["single"].p_value) == (0, 1.0)


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_offset(
    spark,
):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.integers(0, 50, (25_000, 4)).cumsum(axis=1),
        columns=list("abcd"),
        dtype=float,
    )
    pdf = pdf.mask(rng.random(pdf.shape) < [0, 0, 0.3, 0.9])
    pdf["constant_beside_d"] = np.where(pdf.d.isna(), pdf.a, 3.0)
    expected = pdf.corr()
    for row in correlation_table(
        make_df(spark, **(pdf + 2.0**32)).coalesce(2), list(pdf)
    ).collect():
        assert row.n_pairs == len(pdf[[row.column_a, row.column_b]].dropna())
        r = expected.loc[row.column_a, row.column_b]
        assert row.r is None if math.isnan(r) else row.r == pytest.approx(r, abs=1e-8)


def test_constant_columns_have_null_correlation_and_f_score(spark):
    df = make_df(
        spark,
        churn=[0, 1, 0, 1],
        constant=[0.1, 0.1, None, 0.1],
        label_copy=[0.1, 0.7, 0.1, 0.7],
    )
    columns = ["constant", "label_copy"]
    assert [row.r for row in sorted(target_correlations(df, columns).collect())] == [
        None,
        pytest.approx(1.0),
    ]
    assert [row.f_score for row in sorted(anova_scores(df, columns).collect())] == [
        None,
        math.inf,
    ]
