"""Paired comparison of ROC AUCs on the same customers (DeLong, DeLong and Clarke-Pearson, 1988).

A customer's placement value is the fraction of the opposite class that the run ranks correctly relative to them.
The AUC is the mean placement value, and the standard error of an AUC difference follows from the variances of the
paired placements. Placements are computed as running totals over distinct scores, which avoids a pairwise join of
customers and lets a large run be distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.operators.running_totals import add_running_totals
from holdfast.schema import TARGET
from holdfast.session import checkpoint_df, run_concurrently

# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96


def _placements(paired_df: DataFrame, score_col: str) -> DataFrame:
    """Compute the placements for labels 0 and 1 per run and distinct score, as doubled customer counts."""
    counts_df = paired_df.groupBy("run_id", score_col).agg(
        F.count_if(F.col(TARGET) == 1).alias("left"),
        F.count_if(F.col(TARGET) == 0).alias("stayed"),
    )
    placements_sql = (
        "array(2 * (left_total - left_before) - left, 2 * stayed_before + stayed)"
    )
    totals_df = add_running_totals(
        counts_df, ["run_id"], [score_col], ["left", "stayed"]
    )
    return checkpoint_df(
        totals_df.selectExpr(
            "run_id", score_col, f"{placements_sql} AS {score_col}_placements"
        )
    )


def compare_aucs(paired_df: DataFrame) -> DataFrame:
    """Return both AUCs and a verdict per ``run_id``, given labelled rows with ``score`` and ``incumbent_score``."""
    challenger, incumbent = run_concurrently(
        paired_df.sparkSession,
        lambda: _placements(paired_df, "score"),
        lambda: _placements(paired_df, "incumbent_score"),
    )
    joined = lookup_join(
        lookup_join(paired_df, challenger, ["run_id", "score"]),
        incumbent,
        ["run_id", "incumbent_score"],
    )
    challenger_col, incumbent_col = (
        F.get(f"{name}_placements", F.col(TARGET))
        for name in ("score", "incumbent_score")
    )
    class_counts = [F.count_if(F.col(TARGET) == label) for label in (0, 1)]

    def compute_auc(placement: Column) -> Column:
        return F.try_divide(
            F.avg(F.when(F.col(TARGET) == 1, placement)), 2 * class_counts[0]
        )

    def compute_variance(label: int) -> Column:
        diff_variance = F.var_samp(
            F.when(F.col(TARGET) == label, challenger_col - incumbent_col)
        )
        return F.try_divide(
            diff_variance, F.pow(2 * class_counts[1 - label], 2) * class_counts[label]
        )

    auc_diff = F.col("roc_auc") - F.col("incumbent_roc_auc")
    margin = CRITICAL_VALUE * F.col("std_error")
    comparison_df = joined.groupBy("run_id").agg(
        F.count("*").alias("n_shared"),
        compute_auc(challenger_col).alias("roc_auc"),
        compute_auc(incumbent_col).alias("incumbent_roc_auc"),
        F.sqrt(compute_variance(0) + compute_variance(1)).alias("std_error"),
    )
    verdict = (
        F.when(auc_diff > margin, "better")
        .when(auc_diff < -margin, "worse")
        .otherwise("undecided")
    )
    return comparison_df.withColumn("verdict", verdict)
