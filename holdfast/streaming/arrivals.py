"""Streaming jobs that validate export lines and clean and score customer snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.cleaning import CleaningThresholds, CleaningModel, fit_cleaning
from holdfast.operators.latest import latest_per_key
from holdfast.operators.models import LinearModel
from holdfast.operators.recipes import ChurnModel
from holdfast.operators.reshape import to_long_format
from holdfast.plans.training import converged_logistic
from holdfast.schema import CORE_FEATURES, KEY, numeric_attributes
from holdfast.session import cached, get_job_dir, run_concurrently
from holdfast.sources import export
from holdfast.sources.inputs import read_table, stream_table
from holdfast.sources.outputs import JsonDocument, VersionStore
from holdfast.streaming.sinks import (
    TriggerConfig,
    batch_tag,
    read_or_empty,
    run_batches,
    make_sum_merger,
)
from holdfast.streaming.tables import MergeOnReadTable, DeduplicatedTable, StreamTable


def _line_counts(parsed_df: DataFrame) -> DataFrame:
    reason = F.col("reason")
    is_skipped = F.coalesce(reason.isin(*export.SKIPPED), F.lit(False))
    counts = {
        "n_skipped": is_skipped,
        "n_accepted": reason.isNull(),
        "n_rejected": reason.isNotNull() & ~is_skipped,
        "n_bad_cells": F.col("n_bad_cells"),
    }
    return parsed_df.select(
        "file_name",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def stream_export_intake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Parse incoming export lines, append them to ``accepted`` or ``rejected_lines``, and return counts per file.

    Running counts of rejected lines and invalid cells reveal a bad export while it is still being ingested.
    """
    job_dir = get_job_dir(spark, "stream_export_intake", work_dir)
    sum_by_file = make_sum_merger("file_name")
    classified_df = export.classify_lines(
        stream_table(spark, data_dir, "export_lines", pace.files_per_batch)
    )
    parsed_df = export.parsed(classified_df, count_bad_cells=True)
    accepted_table = StreamTable(spark, f"{job_dir}/accepted")
    rejected_table = StreamTable(spark, f"{job_dir}/rejected_lines")
    counts_table = MergeOnReadTable(spark, f"{job_dir}/file_counts", sum_by_file)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: accepted_table.append(export.accepted(batch_df), tag),
                lambda: rejected_table.append(export.rejected(batch_df), tag),
                lambda: counts_table.upsert(sum_by_file(_line_counts(batch_df)), tag),
            )

    run_batches(parsed_df, write_batch, job_dir, "stream_export_intake", pace)
    return read_or_empty(counts_table, _line_counts(parsed_df))


def stream_clean_updates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    limits: CleaningThresholds = CleaningThresholds(),
) -> DataFrame:
    """Clean incoming snapshots with rules fitted once on the customer table and return one row per cleaned cell.

    Snapshots are deduplicated by ``update_id`` and appended to ``cleaned_updates``. The rules are reloaded
    on restart so that all rows are cleaned consistently.
    """
    job_dir = get_job_dir(spark, "stream_clean_updates", work_dir)
    id_cols = ["update_id", KEY]
    rules = JsonDocument(spark, f"{job_dir}/cleaning")
    table = DeduplicatedTable(spark, f"{job_dir}/cleaned_updates", "update_id")
    if not rules.exists():
        subscribers_df = read_table(spark, data_dir, "subscribers")
        rules.write(
            fit_cleaning(
                subscribers_df, numeric_attributes(subscribers_df), limits
            ).to_json()
        )
    updates_df = stream_table(
        spark, data_dir, "subscriber_updates", pace.files_per_batch
    )
    cleaned_df = CleaningModel.from_json(rules.read()).transform(updates_df, id_cols)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_df, batch_tag(batch_id))

    run_batches(cleaned_df, write_batch, job_dir, "stream_clean_updates", pace)
    return to_long_format(read_or_empty(table, cleaned_df), id_cols).select(
        "update_id", "column_name", KEY, "cell_value"
    )


def _get_latest_per_customer(scored: DataFrame) -> DataFrame:
    return latest_per_key(scored, [KEY], ["snapshot_at", "update_id"])


def stream_customer_risk(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    features: tuple[str, ...] = CORE_FEATURES,
) -> DataFrame:
    """Score incoming snapshots with a logistic model fitted once and upsert each customer's latest churn probability.

    Late or duplicate snapshots never overwrite newer ones. Snapshots without a customer ID go to ``anonymous_updates``.
    """
    job_dir = get_job_dir(spark, "stream_customer_risk", work_dir)
    if not VersionStore(spark, f"{job_dir}/model").exists():
        converged_logistic(features).fit(
            read_table(spark, data_dir, "subscribers")
        ).save(spark, f"{job_dir}/model")
    churn_model = ChurnModel.load(spark, f"{job_dir}/model")
    risk_table = MergeOnReadTable(spark, f"{job_dir}/risk", _get_latest_per_customer)
    updates_df = stream_table(
        spark, data_dir, "subscriber_updates", pace.files_per_batch
    )
    anonymous_table = StreamTable(spark, f"{job_dir}/anonymous_updates")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        # A model trained on a single class cannot make meaningful predictions, so no rows are scored in that case.
        scorable_df = batch_df.filter(
            F.col(KEY).isNotNull() & F.lit(isinstance(churn_model.model, LinearModel))
        )
        return churn_model.score(scorable_df, ["update_id", KEY, "snapshot_at"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: anonymous_table.append(
                batch_df.filter(F.col(KEY).isNull()), batch_tag(batch_id)
            ),
            lambda: risk_table.upsert(
                _get_latest_per_customer(score_batch(batch_df)), batch_tag(batch_id)
            ),
        )

    run_batches(updates_df, write_batch, job_dir, "stream_customer_risk", pace)
    return read_or_empty(risk_table, score_batch(updates_df)).select(
        KEY, "update_id", "probability"
    )
