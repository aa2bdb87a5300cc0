"""Jobs that report on the run log, merge an external run store into it, and export it as a run store.

Each merge job keeps its own copy of the target table in ``work_dir``. The first run seeds it from
the data directory; later runs continue from the stored copy and are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import merging, metrics, tracking
from holdfast.session import checkpoint_df, get_job_dir
from holdfast.sources import run_store
from holdfast.sources.file_trees import write_file_tree
from holdfast.sources.inputs import read_table
from holdfast.sources.outputs import PublishedVersionStore, Table
from holdfast.sources.run_log import RunLog
from holdfast.sources.run_store_layout import build_run_store_files


def _read_log_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read tables from the training jobs' log in ``data_dir/run_log``, or from ``data_dir`` if no log exists."""
    log = RunLog(spark, f"{data_dir}/run_log")
    return [
        log.read(name) if log.exists() else read_table(spark, data_dir, name)
        for name in names
    ]


def _seed_table(spark: SparkSession, data_dir: str, folder: str, name: str) -> Table:
    return Table(spark, f"{folder}/{name}").seed(read_table(spark, data_dir, name))


def _to_metric_rows(metrics_df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Unpivot metrics into rows, drop null values and prefix the metric names to match the log."""
    rows = metrics.unpivot_metrics(metrics_df, keys).dropna(subset="metric_value")
    return rows.withColumn("metric_name", F.concat(F.lit(prefix), "metric_name"))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its experiment, random forest hyperparameters and latest test metrics.

    Includes runs of every status. Values that a run never logged are null.
    """
    return tracking.compare_runs(
        *_read_log_tables(
            spark, data_dir, "tracked_runs", "experiments", "run_params", "run_metrics"
        )
    )


def experiment_leaderboard(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return each experiment's top finished runs by test ROC AUC, with their train-test gap.

    Deleted runs and experiments are excluded. A large ``train_gap`` indicates overfitting.
    """
    return tracking.build_leaderboard(
        *_read_log_tables(
            spark, data_dir, "tracked_runs", "experiments", "run_metrics"
        ),
        top,
    )


def run_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's total, cross-validation and final fit durations in seconds.

    Stage boundaries are inferred from when their metrics were first logged. A duration is null if it is
    negative or a timestamp is missing.
    """
    return tracking.compute_stage_durations(
        *_read_log_tables(spark, data_dir, "tracked_runs", "run_metrics")
    )


def run_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs by source commit and parameters, and check whether their test results match.

    A mismatch within a group suggests an unseeded step or data that changed between the runs.
    """
    return tracking.check_reproducibility(
        *_read_log_tables(spark, data_dir, "tracked_runs", "run_params", "run_metrics")
    )


def logged_metric_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Recompute each run's test metrics from its stored scores and compare them with the logged values.

    ``agrees`` is false on a mismatch, which makes the leaderboard unreliable, and null if no finite value was logged.
    """
    test_scores = metrics.filter_valid_scores(
        read_table(spark, data_dir, "model_scores")
    ).filter("data_split = 'test'")
    test_metrics = _to_metric_rows(
        metrics.all_metrics(test_scores, ["run_id"]), ["run_id"], "test_"
    )
    return tracking.compare_with_logged_metrics(
        test_metrics, *_read_log_tables(spark, data_dir, "run_metrics"), tolerance
    )


def import_run_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Append new metric entries from the run store to the log; return all distinct entries with an ``is_new`` flag.

    Lines that do not match ``epoch_ms value step`` are written to the ``invalid_metric_lines`` table with their path.
    """
    folder = get_job_dir(spark, "import_run_metrics", work_dir)
    store = run_store.read_run_store(spark, store_dir or data_dir)
    metrics_table = _seed_table(spark, data_dir, folder, "run_metrics")
    logged_metrics = metrics_table.read()
    merged = checkpoint_df(
        merging.merge_metric_entries(logged_metrics, run_store.parse_metrics(store))
    )
    Table(spark, f"{folder}/invalid_metric_lines").replace(
        run_store.invalid_metric_lines(store)
    )
    metrics_table.append(merged.filter("is_new").select(*logged_metrics.columns))
    return merged


def import_run_params(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Append new parameters from the run store to the log, recording conflicts without overwriting logged values."""
    folder = get_job_dir(spark, "import_run_params", work_dir)
    store = run_store.read_run_store(spark, store_dir or data_dir)
    params_table = _seed_table(spark, data_dir, folder, "run_params")
    merged = checkpoint_df(
        merging.merge_parameters(params_table.read(), run_store.parse_params(store))
    )
    Table(spark, f"{folder}/parameter_conflicts").replace(
        merged.filter("outcome = 'conflict'").drop("outcome")
    )
    params_table.append(
        merged.filter("outcome = 'inserted'").select(
            "run_id", "param_name", "param_value"
        )
    )
    return merged.drop("file_value")


def merge_store_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert runs from the run store: insert new runs and update those that ended but are still marked as running.

    Runs already recorded as ended are unchanged. Files without a status or start time go to ``unusable_run_files``.
    """
    folder = get_job_dir(spark, "merge_store_runs", work_dir)
    store = run_store.read_run_store(spark, store_dir or data_dir)
    runs_table = Table(spark, f"{folder}/tracked_runs")
    parsed_runs = run_store.parse_runs(store)
    existing_runs = (
        runs_table.read()
        if runs_table.exists()
        else read_table(spark, data_dir, "tracked_runs")
    )
    merged = checkpoint_df(
        merging.merge_runs(existing_runs, parsed_runs.filter("usable"))
    )
    Table(spark, f"{folder}/unusable_run_files").replace(
        parsed_runs.filter("NOT usable").select("file_path", "file_text")
    )
    runs_table.replace(merged.drop("outcome"))
    return merged.select(
        "run_id", "experiment_id", "run_status", "start_time", "end_time", "outcome"
    )


def export_run_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_tree: bool = False,
) -> DataFrame:
    """Export experiments, runs, parameters and metrics as a run store and return one row per file.

    Overwrites the ``run_files`` table or, with ``as_tree``, the ``run_store`` directory. The import jobs read
    either format. Rows that cannot be exported are written to ``unexported_rows`` with the reason.
    """
    folder = get_job_dir(spark, "export_run_store", work_dir)
    log_tables = _read_log_tables(
        spark, data_dir, "experiments", "tracked_runs", "run_params", "run_metrics"
    )
    run_files, rejected_rows = build_run_store_files(*log_tables)
    Table(spark, f"{folder}/unexported_rows").replace(rejected_rows)
    if not as_tree:
        return Table(spark, f"{folder}/run_files").replace(run_files).read()
    run_files = checkpoint_df(run_files)
    PublishedVersionStore(spark, f"{folder}/run_store").publish(
        lambda root: write_file_tree(run_files, root)
    )
    return run_files


def log_holdout_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missing holdout fold metrics in the log and return the new entries.

    Metrics are named ``holdout_METRIC``, with the fold number as their step. Existing entries are skipped.
    """
    metrics_table = _seed_table(
        spark,
        data_dir,
        get_job_dir(spark, "log_holdout_metrics", work_dir),
        "run_metrics",
    )
    logged_metrics = metrics_table.read()
    join_keys = ["run_id", "metric_name", "step_no"]
    scores = metrics.filter_valid_scores(read_table(spark, data_dir, "model_scores"))
    holdout_scores = scores.filter("data_split = 'holdout' AND fold_no IS NOT NULL")
    fold_metrics = _to_metric_rows(
        metrics.all_metrics(holdout_scores, ["run_id", "fold_no"]),
        ["run_id", "fold_no"],
        "holdout_",
    ).select(
        "run_id",
        "metric_name",
        F.col("fold_no").cast("bigint").alias("step_no"),
        "metric_value",
    )
    existing_keys = (
        logged_metrics.filter(F.col("metric_name").startswith("holdout_"))
        .select(*join_keys)
        .distinct()
    )
    new_metrics = checkpoint_df(
        fold_metrics.join(existing_keys, join_keys, "anti").withColumn(
            "logged_at", F.current_timestamp()
        )
    )
    metrics_table.append(new_metrics.select(*logged_metrics.columns))
    return new_metrics
