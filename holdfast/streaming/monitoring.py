"""Streaming aggregates for monitoring the feeds. No watermarks are set, so late rows always update their day."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import percent, utc_day
from holdfast.operators import metrics
from holdfast.operators.cleaning import CleaningThresholds
from holdfast.operators.reshape import column_name, normalize_columns_sql
from holdfast.operators.tracking import METRIC_ORDER
from holdfast.plans.evaluation import OUT_OF_SAMPLE
from holdfast.schema import ATTRIBUTES
from holdfast.session import get_job_dir
from holdfast.sources.inputs import stream_table
from holdfast.streaming.repeats import deduplicate_stream
from holdfast.streaming.sinks import (
    TriggerConfig,
    read_or_empty,
    run_batches,
    upsert_aggregate,
    upsert_stateful_batch,
)
from holdfast.streaming.tables import MergeOnReadTable

_WORD_BITS = 63


def _null_bitmasks(updates: DataFrame) -> list[Column]:
    """Build bitmasks with one bit per attribute, set if it is null, so the state store need not keep the values."""
    mask_exprs = (
        " + ".join(
            f"IF({column_sql} IS NULL, {1 << bit}L, 0L)"
            for bit, column_sql in enumerate(chunk)
        )
        for chunk in batched(normalize_columns_sql(updates, ATTRIBUTES), _WORD_BITS)
    )
    return [
        F.expr(mask_expr).alias(f"gaps_{i}") for i, mask_expr in enumerate(mask_exprs)
    ]


def _count_nulls(snapshots: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) and nulls (``n_null``) per day and attribute."""
    sum_exprs = (
        f"sum(getbit(gaps_{i // _WORD_BITS}, {i % _WORD_BITS}))"
        for i in range(len(ATTRIBUTES))
    )
    return (
        snapshots.groupBy("snapshot_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"array({', '.join(sum_exprs)})").alias("gaps"),
        )
        .select(
            "snapshot_day", "n_rows", F.posexplode("gaps").alias("column_no", "n_null")
        )
        .select("snapshot_day", column_name(ATTRIBUTES), "n_rows", "n_null")
    )


def _compute_null_rates(counts: DataFrame, max_null_pct: float) -> DataFrame:
    """Sum the counts across batches and flag null rates above ``max_null_pct``."""
    return (
        counts.groupBy("snapshot_day", "column_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"))
        .withColumn("null_pct", percent("n_null", "n_rows"))
        .withColumn("too_sparse", F.col("null_pct") > max_null_pct)
    )


def stream_daily_null_rates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    null_pct: float = CleaningThresholds.null_pct,
) -> DataFrame:
    """Compute the feed's null rate per day and attribute, flagging attributes that cleaning would drop as too sparse.

    This exposes a source outage before it causes the next model to lose a feature. Duplicate snapshots count once.
    """
    job_dir = get_job_dir(spark, "stream_daily_null_rates", work_dir)
    rates = MergeOnReadTable(
        spark,
        f"{job_dir}/daily_null_rates",
        lambda counts: _compute_null_rates(counts, null_pct),
    )
    updates = stream_table(spark, data_dir, "subscriber_updates", pace.files_per_batch)
    dated_updates = updates.filter("snapshot_at IS NOT NULL").withColumn(
        "snapshot_day", utc_day("snapshot_at")
    )
    snapshots = deduplicate_stream(
        dated_updates.select("update_id", "snapshot_day", *_null_bitmasks(updates))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_stateful_batch(rates, rates.merge(_count_nulls(batch_df)), batch_id)

    run_batches(snapshots, write_batch, job_dir, "stream_daily_null_rates", pace)
    return read_or_empty(rates, rates.merge(_count_nulls(snapshots)))


def stream_daily_model_quality(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute each run's daily out-of-sample accuracy, precision, recall and F1 as customer scores arrive.

    This gives early warning of model degradation. Days are in UTC.
    """
    keys = ["run_id", "scored_day"]
    job_dir = get_job_dir(spark, "stream_daily_model_quality", work_dir)
    scores = metrics.filter_valid_scores(
        stream_table(spark, data_dir, "model_scores", pace.files_per_batch)
    )
    dated_scores = scores.filter(F.col("data_split").isin(*OUT_OF_SAMPLE)).withColumn(
        "scored_day", utc_day("scored_at")
    )
    quality = metrics.with_threshold_metrics(
        metrics.confusion_counts(dated_scores, keys)
    )
    return upsert_aggregate(
        quality, keys, job_dir, "stream_daily_model_quality", "daily_quality", pace
    )


def stream_latest_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest value per run and metric. A late entry never overwrites one with a higher step.

    Reports can then look up a value without scanning the whole log.
    """
    keys = ["run_id", "metric_name"]
    job_dir = get_job_dir(spark, "stream_latest_metrics", work_dir)
    entries = stream_table(spark, data_dir, "run_metrics", pace.files_per_batch)
    latest = (
        entries.groupBy(*keys)
        .agg(F.max(F.struct(*METRIC_ORDER)).alias("entry"))
        .select(*keys, "entry.*")
    )
    return upsert_aggregate(
        latest, keys, job_dir, "stream_latest_metrics", "latest_metrics", pace
    )
