"""Experiment tracking reports. Logs are aggregated to one row per run before being joined to the runs table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import finite, seconds_between
from holdfast.operators.joins import lookup_join
from holdfast.schema import FINISHED, METRICS

FOREST_PARAMS = ("criterion", "max_depth", "max_features", "n_estimators", "cv_folds")
TEST_METRICS = tuple(f"test_{metric}" for metric in METRICS)

# When a metric is logged more than once, use the entry that sorts last by these columns.
METRIC_ORDER = ("step_no", "logged_at", "metric_value")


def latest_metrics(metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Return one row per run, with a column for the latest value of each requested metric."""
    name_col = F.col("metric_name")
    entry = F.struct(*METRIC_ORDER)
    return (
        metrics.filter(name_col.isin(*metric_names))
        .groupBy("run_id")
        .agg(
            *(
                F.max(F.when(name_col == name, entry))["metric_value"].alias(name)
                for name in metric_names
            )
        )
    )


def compare_runs(
    runs: DataFrame, experiments: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return every run with its experiment, random forest hyperparameters and latest test metrics."""
    name_col = F.col("param_name")
    hyperparams_df = (
        params.filter(name_col.isin(*FOREST_PARAMS))
        .groupBy("run_id")
        .agg(
            *(
                F.max(F.when(name_col == name, F.col("param_value"))).alias(name)
                for name in FOREST_PARAMS
            )
        )
    )
    joined_df = lookup_join(
        runs,
        experiments.select("experiment_id", "experiment_name"),
        ["experiment_id"],
        "left",
    )
    return (
        joined_df.select("run_id", "experiment_name", "run_status")
        .join(hyperparams_df, "run_id", "left")
        .join(latest_metrics(metrics, TEST_METRICS), "run_id", "left")
    )


def compare_with_logged_metrics(
    measured_df: DataFrame, metrics: DataFrame, tolerance: float
) -> DataFrame:
    """Compare measured test metrics (``run_id``, ``metric_name``, ``metric_value``) with the latest logged values."""
    logged_df = latest_metrics(metrics, TEST_METRICS).unpivot(
        "run_id", TEST_METRICS, "metric_name", "logged_value"
    )
    return measured_df.join(logged_df, ["run_id", "metric_name"], "left").select(
        "run_id",
        "metric_name",
        F.col("metric_value").alias("measured_value"),
        "logged_value",
        (F.abs(finite("logged_value") - F.col("metric_value")) <= tolerance).alias(
            "agrees"
        ),
    )


def build_leaderboard(
    runs: DataFrame, experiments: DataFrame, metrics: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top finished, active runs of each active experiment by test ROC AUC, with the train-test gap.

    Spark turns the rank filter into a per-task limit, so a large experiment shuffles only ``top_n`` rows per task.
    """
    is_active = F.col("lifecycle_stage") == "active"
    auc_df = latest_metrics(metrics, ["test_roc_auc", "mean_train_roc_auc"]).filter(
        finite("test_roc_auc").isNotNull()
    )
    rank_window = Window.partitionBy("experiment_id").orderBy(
        F.desc("test_roc_auc"), "start_time", "run_id"
    )
    return (
        runs.filter(is_active & (F.col("run_status") == FINISHED))
        .join(auc_df, "run_id")
        .withColumn("run_rank", F.row_number().over(rank_window))
        .filter(F.col("run_rank") <= top_n)
        .join(
            experiments.filter(is_active).select("experiment_id", "experiment_name"),
            "experiment_id",
        )
        .select(
            "experiment_id",
            "run_rank",
            "experiment_name",
            "run_id",
            "test_roc_auc",
            (finite("mean_train_roc_auc") - F.col("test_roc_auc")).alias("train_gap"),
        )
    )


def compute_stage_durations(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute each run's total, cross-validation and final fit durations in seconds.

    Stage boundaries are inferred from the earliest timestamps of three marker metrics.
    """
    name_col = F.col("metric_name")
    marker_metrics = ("mean_train_accuracy", "std_train_f1", "test_accuracy")
    timestamps_df = (
        metrics.filter(name_col.isin(*marker_metrics))
        .groupBy("run_id")
        .agg(
            *(
                F.min(F.when(name_col == name, F.col("logged_at"))).alias(name)
                for name in marker_metrics
            )
        )
    )
    return runs.join(timestamps_df, "run_id", "left").select(
        "run_id",
        "run_status",
        seconds_between("start_time", "end_time").alias("total_s"),
        seconds_between("start_time", "mean_train_accuracy").alias("cv_s"),
        seconds_between("std_train_f1", "test_accuracy").alias("fit_s"),
    )


def _hash_run_params(params: DataFrame) -> DataFrame:
    """Compute a 240-bit digest of each run's parameter set. XORing the entries' SHA-256 hashes avoids collecting them."""
    entry_hash = F.sha2(
        F.concat_ws(":", F.length("param_name"), "param_name", "param_value"), 256
    )
    digest_words = [
        F.bit_xor(F.conv(F.substring("entry", 1 + 15 * i, 15), 16, 10).cast("bigint"))
        for i in range(4)
    ]
    hashes_df = params.select("run_id", entry_hash.alias("entry")).distinct()
    return hashes_df.groupBy("run_id").agg(F.array(*digest_words).alias("settings"))


def check_reproducibility(
    runs: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Check whether finished runs with the same source commit and parameters have the same test ROC AUC."""
    return (
        runs.filter(
            (F.col("run_status") == FINISHED) & F.col("source_commit").isNotNull()
        )
        .join(
            latest_metrics(metrics, ["test_roc_auc"]).filter(
                finite("test_roc_auc").isNotNull()
            ),
            "run_id",
        )
        .join(_hash_run_params(params), "run_id")
        .groupBy("source_commit", "settings")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.count("*").alias("n_runs"),
            F.min("test_roc_auc").alias("min_roc_auc"),
            F.max("test_roc_auc").alias("max_roc_auc"),
        )
        .filter("n_runs > 1")
        .select(
            "first_run_id",
            "source_commit",
            "n_runs",
            "min_roc_auc",
            "max_roc_auc",
            (F.col("min_roc_auc") == F.col("max_roc_auc")).alias("reproduced"),
        )
    )
