"""Measures of association with the binary target: correlation, ANOVA and chi-square tests."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.statistics import chi_square_tail
from holdfast.operators.reshape import (
    column_name,
    fill_missing_column_stats,
    create_local_df,
    unpivot_numeric,
    text_cells,
)
from holdfast.schema import TARGET

MIN_P_VALUE = 1e-200


def validate_label_count(n_rows: int, n_labelled: int, target: str = TARGET) -> None:
    if n_labelled != n_rows:
        n_invalid = n_rows - n_labelled
        raise ValueError(
            f"{target} must be 0 or 1, but {n_invalid} of {n_rows} rows hold null or another value"
        )


def class_sizes(df: DataFrame, target: str = TARGET) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1. Raise ``ValueError`` for any other label, including null."""
    label = F.col(target)
    n_rows, n_stayed, n_churned = df.agg(
        F.count("*"), F.count_if(label == 0), F.count_if(label == 1)
    ).collect()[0]
    validate_label_count(n_rows, n_stayed + n_churned, target)
    return n_stayed, n_churned


def target_correlation(target: str = TARGET) -> Column:
    """Build an aggregate for Pearson's r between non-null ``value`` and the target, null if either is constant.

    The built-in ``corr`` fails on constant input in ANSI mode. Floating-point error can make a constant column
    appear to vary, so constant input is detected by comparing min and max.
    """
    label = F.when(F.col("value").isNotNull(), F.col(target).cast("double"))
    r = F.try_divide(
        F.covar_pop("value", label), F.stddev_pop("value") * F.stddev_pop(label)
    )
    has_variance = (F.min("value") < F.max("value")) & (F.min(label) < F.max(label))
    return F.when(
        has_variance & r.isNotNull() & ~F.isnan(r),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)),
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute ``n_pairs``, ``mean`` and ``r`` for each column over its non-null rows.

    ``n_rows`` and ``n_labelled`` (rows with a target of 0 or 1) are counted over the whole table.
    """
    counts = {
        "n_pairs": F.count("value"),
        "n_rows": F.count("*"),
        "n_labelled": F.count_if(F.col(target).isin(0, 1)),
    }
    stats_df = (
        unpivot_numeric(df, columns, [target])
        .groupBy("column_no")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.avg("value").alias("mean"),
            target_correlation(target).alias("r"),
        )
    )
    return fill_missing_column_stats(stats_df, columns, list(counts))


def anova_scores(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute class means and the one-way ANOVA F per column. F is infinite if all variance is between classes."""
    value = F.col("value")
    stayed, churned = (F.when(F.col(target) == label, value) for label in (0, 1))
    n = F.count(value)
    # Derive the between-class sum of squares from the covariance to avoid subtracting two large means.
    class_size_product = F.count(stayed).cast("double") * F.count(churned)
    ss_between = (
        F.covar_pop(value, target) ** 2 * n * n * F.try_divide(n, class_size_product)
    )
    ss_within = sum(
        F.when(F.min(x) < F.max(x), F.var_pop(x) * F.count(x)).otherwise(0.0)
        for x in (stayed, churned)
    )
    is_defined = (
        (F.count(stayed) > 0)
        & (F.count(churned) > 0)
        & (n >= 3)
        & (F.min(value) < F.max(value))
    )
    f_score = F.coalesce(F.try_divide(ss_between * (n - 2), ss_within), F.lit(math.inf))
    stats_df = (
        unpivot_numeric(df, columns, [target])
        .groupBy("column_no")
        .agg(
            n.alias("n_values"),
            F.avg(stayed).alias("mean_stayed"),
            F.avg(churned).alias("mean_churned"),
            F.when(is_defined & ~F.isnan(f_score), f_score).alias("f_score"),
        )
    )
    return fill_missing_column_stats(stats_df, columns, ["n_values"]).drop("column_no")


def level_counts(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Count ``n_stayed`` and ``n_churned`` per ``column_no`` and non-null text ``value``."""
    return (
        text_cells(df, columns, [target])
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(
            F.count_if(F.col(target) == 0).alias("n_stayed"),
            F.count_if(F.col(target) == 1).alias("n_churned"),
        )
    )


def _with_expected_counts(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("column_no").agg(
        F.sum("n_stayed").alias("all_stayed"),
        F.sum("n_churned").alias("all_churned"),
        F.count("*").alias("n_levels"),
    )
    level_share = F.expr("try_divide(n_stayed + n_churned, all_stayed + all_churned)")
    return counts_df.join(F.broadcast(totals_df), "column_no").withColumns(
        {
            "expected_stayed": level_share * F.col("all_stayed"),
            "expected_churned": level_share * F.col("all_churned"),
        }
    )


def crosstabs(df: DataFrame, columns: Sequence[str], target: str = TARGET) -> DataFrame:
    """Return observed counts per level and class, along with the expected counts under independence."""
    return _with_expected_counts(level_counts(df, columns, target)).select(
        column_name(columns),
        F.col("value").alias("level_text"),
        "n_stayed",
        "n_churned",
        "expected_stayed",
        "expected_churned",
    )


@dataclass(frozen=True)
class IndependenceTest:
    """Chi-square test result for one text column, with summary statistics from the same aggregation."""

    n_values: int = 0
    n_levels: int = 0
    dof: int = 0
    statistic: float = 0.0
    mode: str | None = None

    @property
    def p_value(self) -> float:
        p = chi_square_tail(self.statistic, self.dof)
        return p if p >= MIN_P_VALUE else 0.0


def independence_tests(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> dict[str, IndependenceTest]:
    """Test each text column for independence from the target, with Yates's correction at one degree of freedom."""
    tests = {name: IndependenceTest() for name in columns}
    if not columns:
        return tests

    def build_chi_square_term(class_name: str) -> Column:
        deviation_sql = f"greatest(abs(n_{class_name} - expected_{class_name}) - IF(dof = 1, 0.5D, 0D), 0D)"
        return F.expr(
            f"IF(dof = 0, 0D, try_divide(pow({deviation_sql}, 2), expected_{class_name}))"
        )

    frequency = F.col("n_stayed") + F.col("n_churned")
    rows = (
        _with_expected_counts(level_counts(df, columns, target))
        .withColumn(
            "dof", F.expr("IF(all_stayed > 0 AND all_churned > 0, n_levels - 1, 0)")
        )
        .groupBy("column_no", "n_levels", "dof")
        .agg(
            F.sum(frequency).alias("n_values"),
            F.sum(
                build_chi_square_term("stayed") + build_chi_square_term("churned")
            ).alias("statistic"),
            F.min(F.struct(-frequency, "value"))["value"].alias("mode"),
        )
        .collect()
    )
    for row in rows:
        tests[columns[row.column_no]] = IndependenceTest(
            row.n_values, row.n_levels, row.dof, row.statistic, row.mode
        )
    return tests


def ranked_independence_tests(
    df: DataFrame, columns: Sequence[str], target: str = TARGET, alpha: float = 0.05
) -> DataFrame:
    """Return the chi-square results as a DataFrame, ranked by ascending p-value with ties broken by column order."""
    tests = sorted(
        independence_tests(df, columns, target).items(),
        key=lambda item: item[1].p_value,
    )
    rows = [
        (
            name,
            test.n_levels,
            test.dof,
            test.statistic,
            test.p_value,
            test.p_value <= alpha,
            rank,
        )
        for rank, (name, test) in enumerate(tests, 1)
    ]
    schema = (
        "column_name string, n_levels bigint, dof bigint, statistic double, p_value double, "
        "significant boolean, p_rank int"
    )
    return create_local_df(df.sparkSession, rows, schema)
