"""Binary classification metrics that scale to any number of groups of any size.

Input DataFrames have a 0/1 ``churn`` label and a ``score``. Class 1 is predicted for scores strictly above 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import finite, ratio_or_zero
from holdfast.operators.joins import lookup_join
from holdfast.operators.latest import latest_per_key
from holdfast.operators.running_totals import add_running_totals, exclusive_running_sum
from holdfast.operators.slicing import assign_value_slices
from holdfast.schema import METRICS, TARGET
from holdfast.session import checkpoint_df

THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a non-null label and a finite score."""
    return scores.filter(F.col(TARGET).isNotNull() & finite("score").isNotNull())


def predicted_class(probability_col: str = "probability") -> Column:
    return (F.col(probability_col) > THRESHOLD).cast("int").alias("predicted")


def confusion_counts(scores: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per group. Supports streaming DataFrames."""
    flagged = F.col("score") > THRESHOLD
    positive = F.col(TARGET) == 1
    conditions = (
        flagged & positive,
        flagged & ~positive,
        ~flagged & ~positive,
        ~flagged & positive,
    )
    return scores.groupBy(*keys).agg(
        *(
            F.count_if(cond).alias(name)
            for name, cond in zip(CONFUSION_COLUMNS, conditions)
        )
    )


def with_threshold_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. A metric is 0 when its denominator is 0."""
    tp, fp, tn, fn = map(F.col, CONFUSION_COLUMNS)
    return counts_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(TARGET) == 1).alias("positives"),
        F.count_if(F.col(TARGET) == 0).alias("negatives"),
    ]


def _score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each class per group and distinct score, so tied scores are aggregated before the shuffle."""
    return scores.groupBy(*keys, "score").agg(*_class_counts())


def _concordant_pairs() -> Column:
    """Build an aggregate that counts concordant (positive, negative) pairs over ascending scores. Ties count as 0.5."""
    return F.sum(
        F.col("positives").cast("double")
        * (F.col("lower_negatives") + F.col("negatives") / 2)
    )


def _pair_fraction(pair_count: Column) -> Column:
    return F.try_divide(
        pair_count, F.sum("positives").cast("double") * F.sum("negatives")
    )


def all_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts, confusion counts and all five metrics per group, with three scans and one shuffle of scores.

    ``roc_auc`` is exact, with ties counted as 0.5, and is null if either class is missing.
    """
    flagged = F.col("score") > THRESHOLD
    partition_cols = [*keys, "slice", "share"]
    # Count concordant pairs within each slice of a group's scores first, then across slices.
    partition_counts_df = (
        assign_value_slices(scores.select(*keys, TARGET, "score"), keys, "score")
        .transform(_score_counts, partition_cols)
        .withColumn(
            "lower_negatives",
            exclusive_running_sum(
                "negatives", Window.partitionBy(*partition_cols).orderBy("score")
            ),
        )
        .groupBy(*partition_cols)
        .agg(
            _concordant_pairs().alias("pairs"),
            F.sum(F.when(flagged, F.col("positives")).otherwise(0)).alias("tp"),
            F.sum(F.when(flagged, F.col("negatives")).otherwise(0)).alias("fp"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
    )
    # A slice has several sub-partitions (``share``) only if all its scores are equal, so pairs across them are ties.
    slice_window = Window.partitionBy(*keys).orderBy("slice")
    slice_negatives = F.sum("negatives").over(
        slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    lower_negatives = (
        F.sum("negatives").over(slice_window)
        - (slice_negatives + F.col("negatives")) / 2
    )
    slices_df = partition_counts_df.withColumn("lower_negatives", lower_negatives)
    concordant_pairs = F.sum(
        F.col("pairs") + F.col("positives").cast("double") * F.col("lower_negatives")
    )
    return with_threshold_metrics(
        slices_df.groupBy(*keys).agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.sum("tp").alias("tp"),
            F.sum("fp").alias("fp"),
            (F.sum("negatives") - F.sum("fp")).alias("tn"),
            (F.sum("positives") - F.sum("tp")).alias("fn"),
            _pair_fraction(concordant_pairs).alias("roc_auc"),
        )
    )


def binned_roc_auc(
    scores: DataFrame, keys: Sequence[str], tolerance: float = 0.002, n_bins: int = 2048
) -> DataFrame:
    """Compute class counts and ``roc_auc`` within ``tolerance``, shuffling at most ``n_bins`` rows per group and task.

    Only pairs in the same bin of unequal scores can be misordered, which gives an error bound for each group.
    Groups whose scores are so concentrated that the bound reaches the tolerance are recomputed exactly.
    """
    bin_no = F.least(
        F.greatest(F.col("score") * n_bins, F.lit(0.0)), F.lit(float(n_bins))
    ).cast("int")
    max_pair_error = F.expr("sum(IF(mixed, positives / 2 * negatives, 0D))")
    estimates_df = checkpoint_df(
        scores.groupBy(*keys, bin_no.alias("bin_no"))
        .agg(*_class_counts(), (F.min("score") < F.max("score")).alias("mixed"))
        .withColumn(
            "lower_negatives",
            exclusive_running_sum(
                "negatives", Window.partitionBy(*keys).orderBy("bin_no")
            ),
        )
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            _pair_fraction(_concordant_pairs()).alias("roc_auc"),
            F.coalesce(_pair_fraction(max_pair_error) >= tolerance, F.lit(False)).alias(
                "doubtful"
            ),
        )
    )
    accepted_df = estimates_df.filter("NOT doubtful").drop("doubtful")
    recompute_keys_df = estimates_df.filter("doubtful").select(*keys)
    if recompute_keys_df.isEmpty():
        return accepted_df
    return accepted_df.union(
        all_metrics(lookup_join(scores, recompute_keys_df, keys, "semi"), keys).select(
            *accepted_df.columns
        )
    )


def _cumulative_score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts per score with running totals, plus ``tp`` and ``fp`` at or above each score."""
    totals_df = add_running_totals(
        _score_counts(scores, keys), keys, [F.desc("score")], ["positives", "negatives"]
    )
    return totals_df.selectExpr(
        "*", "positives_before + positives AS tp", "negatives_before + negatives AS fp"
    )


def roc_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per group and distinct score, with counts and rates for rows at or above that score."""
    return _cumulative_score_counts(scores, keys).selectExpr(
        *keys,
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, positives_total) AS tpr",
        "try_divide(fp, negatives_total) AS fpr",
    )


def best_thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the threshold that maximises F1 for each group with positives, breaking ties by highest threshold."""
    roc_points_df = _cumulative_score_counts(scores, keys).filter("positives_total > 0")
    candidates_df = roc_points_df.selectExpr(
        *keys,
        "2 * tp / (tp + fp + positives_total) AS f1",
        "score AS threshold",
        "tp + fp AS n_flagged",
        "tp / (tp + fp) AS precision",
        "tp / positives_total AS recall",
    )
    return latest_per_key(candidates_df, keys, ["f1", "threshold"])


def cumulative_gains(
    scores: DataFrame, keys: Sequence[str], n_steps: int = 10
) -> DataFrame:
    """Compute the fraction of positives in the top ``step / n_steps`` of rows by score, per group and ``step``.

    When a cutoff falls among tied scores, their positives are prorated so the result is independent of row order.
    """
    return (
        _cumulative_score_counts(scores, keys)
        .selectExpr(
            "*",
            "positives_total + negatives_total AS n_rows",
            "positives_before + negatives_before AS n_higher",
            f"n_higher * {n_steps} DIV n_rows + 1 AS first_step",
            f"(tp + fp) * {n_steps} DIV n_rows AS last_step",
        )
        .filter("first_step <= last_step")
        .withColumn("step", F.explode(F.sequence("first_step", "last_step")))
        .withColumn(
            "taken",
            F.expr(f"(step * n_rows / {n_steps} - n_higher) / (positives + negatives)"),
        )
        .selectExpr(
            *keys,
            "CAST(step AS INT) AS step",
            "score AS lowest_score",
            "try_divide(positives_before + taken * positives, positives_total) AS gain",
            f"gain * {n_steps} / step AS lift",
        )
    )


def unpivot_metrics(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the five metric columns into ``metric_name`` and ``metric_value`` rows."""
    return metrics_df.unpivot(list(keys), list(METRICS), "metric_name", "metric_value")


def fold_summary(fold_metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of each metric across folds, ignoring nulls."""
    return (
        unpivot_metrics(fold_metrics_df, keys)
        .groupBy(*keys, "metric_name")
        .agg(
            F.count("metric_value").cast("int").alias("n_folds"),
            F.avg("metric_value").alias("mean_value"),
            F.stddev_pop("metric_value").alias("std_value"),
        )
    )
