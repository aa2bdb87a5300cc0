"""Evaluate previous model runs from their stored scores. Metrics use only rows with a label and a finite score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import finite
from holdfast.operators import metrics
from holdfast.operators.comparison import compare_aucs
from holdfast.operators.joins import lookup_join
from holdfast.operators.latest import latest_per_key
from holdfast.schema import KEY, TARGET
from holdfast.session import checkpoint_df
from holdfast.sources.inputs import read_table

FOLD_SIDE = ("run_id", "data_split", "fold_no")
OUT_OF_SAMPLE = ("holdout", "test")


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per run, split and fold.

    Scores above 0.5 are predicted positive. A metric with a zero denominator is reported as 0.
    """
    return metrics.with_threshold_metrics(
        metrics.confusion_counts(_read_scores(spark, data_dir), FOLD_SIDE)
    )


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run, split and fold.

    AUC is the probability that a churner scores above a non-churner, with ties counted as half. It needs no threshold.
    """
    fold_metrics = metrics.all_metrics(_read_scores(spark, data_dir), FOLD_SIDE)
    return fold_metrics.select(*FOLD_SIDE, "n_positive", "n_negative", "roc_auc")


def approx_roc_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Approximate the ROC AUC per run and split within a guaranteed error bound.

    Scores are binned to avoid a sort. Runs with scores too tightly clustered for the bins fall back to the exact AUC.
    """
    return metrics.binned_roc_auc(
        _read_scores(spark, data_dir), ["run_id", "data_split"], tolerance
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve on the test set, for choosing a decision threshold.

    There is one point per distinct score, counting the customers at or above that score.
    """
    return metrics.roc_curve(
        _read_scores(spark, data_dir).filter("data_split = 'test'"), ["run_id"]
    )


def best_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each run.

    The threshold is tuned on the pooled holdout folds, reserving the test set for evaluation.
    """
    thresholds = metrics.best_thresholds(
        _read_scores(spark, data_dir).filter("data_split = 'holdout'"), ["run_id"]
    )
    return thresholds.select(
        "run_id", "threshold", "n_flagged", "precision", "recall", "f1"
    )


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift by risk decile on each run's test set, starting from the highest risk.

    ``gain`` is the fraction of churners a campaign reaches up to a decile; ``lift`` is its ratio to random targeting.
    """
    test_scores = _read_scores(spark, data_dir).filter("data_split = 'test'")
    return metrics.cumulative_gains(test_scores, ["run_id"], 10).withColumnRenamed(
        "step", "decile"
    )


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of five metrics across folds for each run's train and holdout splits.

    A gap between the splits indicates overfitting. High variance indicates too little data for a reliable estimate.
    """
    cv_scores = _read_scores(spark, data_dir).filter(
        "data_split IN ('train', 'holdout') AND fold_no IS NOT NULL"
    )
    return metrics.fold_summary(
        metrics.all_metrics(cv_scores, FOLD_SIDE), ["run_id", "data_split"]
    )


def area_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test accuracy and ROC AUC per service area, to find where a model underperforms.

    Scores for unknown customers and customers with no service area are grouped under a null area.
    """
    test_scores = (
        _read_scores(spark, data_dir)
        .filter("data_split = 'test'")
        .select("run_id", KEY, TARGET, "score")
    )
    scores_with_area = lookup_join(
        test_scores,
        read_table(spark, data_dir, "subscribers").select(KEY, "service_area"),
        [KEY],
        "left",
    )
    return metrics.all_metrics(scores_with_area, ["run_id", "service_area"]).select(
        "run_id",
        "service_area",
        (F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
        "accuracy",
        "roc_auc",
    )


def top_churn_risk(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ``top`` active customers per service area, ranked by their latest out-of-sample score.

    This is the retention call list. Training scores are excluded to avoid label leakage.
    """
    scores = read_table(spark, data_dir, "model_scores").filter(
        F.col("data_split").isin(*OUT_OF_SAMPLE)
        & finite("score").isNotNull()
        & F.col(KEY).isNotNull()
    )
    latest_scores = latest_per_key(
        scores.select(KEY, "scored_at", "score"), [KEY], ["scored_at", "score"]
    )
    active_customers = (
        read_table(spark, data_dir, "subscribers")
        .filter(F.col(TARGET) == 0)
        .select(KEY, "service_area")
    )
    # Spark turns the rank filter into a per-task limit, so a large area shuffles only ``top`` rows from each task.
    rank = F.row_number().over(
        Window.partitionBy("service_area").orderBy(F.desc("score"), KEY)
    )
    ranked_df = active_customers.join(latest_scores, KEY).select(
        "service_area", rank.alias("risk_rank"), KEY, "score"
    )
    return ranked_df.filter(F.col("risk_rank") <= top)


def compare_with_incumbent(
    spark: SparkSession, data_dir: str, incumbent: str | None = None
) -> DataFrame:
    """Compare each run with the incumbent model on the customers that both scored out of sample.

    Uses current labels and each run's latest score per customer. A run is 'better' or 'worse' only if
    its ROC AUC differs by more than 1.96 standard errors of the paired difference.
    """
    model_scores = read_table(spark, data_dir, "model_scores")
    model_scores = model_scores.filter(
        F.col("data_split").isin(*OUT_OF_SAMPLE) & finite("score").isNotNull()
    )
    latest_scores = model_scores.groupBy("run_id", KEY).agg(
        F.max(F.struct("scored_at", "score"))["score"].alias("score")
    )
    scores = checkpoint_df(
        lookup_join(
            latest_scores,
            read_table(spark, data_dir, "subscribers").select(KEY, TARGET),
            [KEY],
        )
    )
    run_counts = scores.groupBy("run_id").count().orderBy(F.desc("count"), "run_id")
    incumbent_row = (
        run_counts
        if incumbent is None
        else run_counts.filter(F.col("run_id") == incumbent)
    ).first()
    if incumbent is not None and incumbent_row is None:
        raise ValueError(
            f"run {incumbent!r} has no out-of-sample score for any customer"
        )
    incumbent_id = F.lit(incumbent_row and incumbent_row.run_id).cast("string")
    incumbent_scores = scores.filter(F.col("run_id") == incumbent_id).select(
        KEY, F.col("score").alias("incumbent_score")
    )
    comparison = compare_aucs(
        checkpoint_df(
            lookup_join(
                scores.filter(F.col("run_id") != incumbent_id), incumbent_scores, [KEY]
            )
        )
    )
    return comparison.select(
        "run_id", incumbent_id.alias("incumbent_run_id"), *comparison.columns[1:]
    )
