"""The daily job: clean the raw export, then train on the cleaned data. Can be run from any scheduler."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.classifiers import RandomForest
from holdfast.operators.cleaning import CleaningThresholds
from holdfast.operators.reshape import create_local_df
from holdfast.plans.cleaning import clean_and_write_lines, get_cleaned_csv_table
from holdfast.plans.training import RunSettings, run_forest, run_result
from holdfast.schema import METRICS, metric_fields, numeric_attributes
from holdfast.session import get_job_dir
from holdfast.sources.export import read_export
from holdfast.sources.run_log import RunLog, run_id_for

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = f"n_customers bigint, n_train bigint, n_test bigint, feature_columns string, {metric_fields('test')}"


def _run_with_retry(task: Callable[[], object], delay: float) -> None:
    try:
        task()
    except Exception:
        logger.exception("task failed; trying once more in %s seconds", delay)
        time.sleep(delay)
        task()


def daily_churn_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: str | None = None,
    retry_delay: float = 120.0,
    limits: CleaningThresholds = CleaningThresholds(),
    forest: RandomForest = RandomForest(),
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Clean the export, then train, log and save the forest for ``run_date`` (today in UTC by default).

    A failed task is retried once. The job is idempotent: rerunning it with the same date and ``work_dir``
    skips completed tasks and returns the same row.
    """
    iso_date = (
        date.fromisoformat(run_date) if run_date else datetime.now(UTC).date()
    ).isoformat()
    job_dir = get_job_dir(spark, "daily_churn_run", work_dir)
    run_name = f"daily-{iso_date}"
    cleaned_table = get_cleaned_csv_table(spark, job_dir)
    run_id = run_id_for(settings.experiment, run_name)

    if not cleaned_table.has(iso_date):
        _run_with_retry(
            lambda: clean_and_write_lines(
                read_export(spark, data_dir), job_dir, limits, tag=iso_date
            ),
            retry_delay,
        )
    cleaned_df = cleaned_table.read(iso_date)
    if not RunLog(spark, f"{job_dir}/run_log").is_finished(run_id):
        _run_with_retry(
            lambda: run_forest(cleaned_df, job_dir, run_name, forest, settings),
            retry_delay,
        )

    result = run_result(spark, job_dir, run_id)
    row_counts = (result.n_train + result.n_test, result.n_train, result.n_test)
    test_metrics = (result.metrics[f"test_{metric}"] for metric in METRICS)
    return create_local_df(
        spark,
        [(*row_counts, ",".join(numeric_attributes(cleaned_df)), *test_metrics)],
        _SUMMARY_SCHEMA,
    )
