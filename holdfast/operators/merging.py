"""Upserts into the customer table and the run log.

Rows are deduplicated by key before any join, so hot keys are reduced before the shuffle, and
the merges are idempotent and independent of row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import name_sql
from holdfast.operators.latest import latest_per_key
from holdfast.schema import KEY, RUNNING, TARGET

VERSION_COLUMNS = ("snapshot_at", "update_id")
METRIC_ENTRY_COLUMNS = ("run_id", "metric_name", "logged_at", "step_no", "metric_value")


def to_customer_versions(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Conform snapshots or customer rows, with or without version columns, to the stored customer table schema.

    The label is versioned separately because it is retained when later snapshots have no label.
    """
    if "update_id" not in df.columns:
        df = df.selectExpr(
            "*",
            "CAST(NULL AS TIMESTAMP) AS snapshot_at",
            "CAST(NULL AS BIGINT) AS update_id",
        )
    if "label_version" not in df.columns:
        df = df.withColumn(
            "label_version",
            F.when(F.col(TARGET).isNotNull(), F.struct(*VERSION_COLUMNS)),
        )
    return df.select(
        KEY, *VERSION_COLUMNS, TARGET, "label_version", *map(name_sql, attributes)
    )


def merge_customers(versions_df: DataFrame) -> DataFrame:
    """Return the latest attributes and the latest non-null label for each customer."""
    latest_snapshots_df = latest_per_key(
        versions_df.drop(TARGET, "label_version"), [KEY], VERSION_COLUMNS
    )
    labelled_df = versions_df.select(KEY, TARGET, "label_version").filter(
        F.col(TARGET).isNotNull()
    )
    latest_labels_df = latest_per_key(labelled_df, [KEY], ["label_version"])
    return latest_snapshots_df.join(latest_labels_df, KEY, "left").select(
        *map(name_sql, versions_df.columns)
    )


def merge_metric_entries(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Union and deduplicate metric entries, flagging those missing from ``target_df`` as ``is_new``."""
    union_df = target_df.withColumn("is_new", F.lit(False)).unionByName(
        source_df.withColumn("is_new", F.lit(True))
    )
    return union_df.groupBy(*METRIC_ENTRY_COLUMNS).agg(
        F.bool_and("is_new").alias("is_new")
    )


def merge_parameters(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Merge parameters by run and name, preserving values already in ``target_df``.

    ``file_value`` is the source value with the greatest file path. ``outcome`` is inserted, conflict or unchanged.
    """
    existing = F.col("logged_value")
    incoming = F.col("file_value")
    outcome = (
        F.when(existing.isNull(), "inserted")
        .when(existing != incoming, "conflict")
        .otherwise("unchanged")
    )
    return (
        target_df.withColumnRenamed("param_value", "logged_value")
        .unionByName(source_df, allowMissingColumns=True)
        .groupBy("run_id", "param_name")
        .agg(
            F.max(existing).alias("logged_value"),
            F.max_by("param_value", "file_path").alias("file_value"),
        )
        .select(
            "run_id",
            "param_name",
            F.coalesce(existing, incoming).alias("param_value"),
            outcome.alias("outcome"),
            incoming,
        )
    )


def merge_runs(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert runs: insert new ones, and update the status and end time of running ones that have since ended.

    ``outcome`` is inserted, updated or unchanged.
    """
    columns = [name for name in target_df.columns if name != "run_id"]
    deduplicated_df = latest_per_key(
        source_df.select("run_id", "file_path", *columns), ["run_id"], ["file_path"]
    )
    joined_df = target_df.select("run_id", F.struct(*columns).alias("known")).join(
        deduplicated_df.select("run_id", F.struct(*columns).alias("filed")),
        "run_id",
        "full",
    )
    existing = F.col("known")
    has_ended = (F.col("known.run_status") == RUNNING) & (
        F.col("filed.run_status") != RUNNING
    )
    updated = existing.withField("run_status", F.col("filed.run_status")).withField(
        "end_time", F.col("filed.end_time")
    )
    return joined_df.select(
        "run_id",
        F.when(existing.isNull(), F.col("filed"))
        .when(has_ended, updated)
        .otherwise(existing)
        .alias("run"),
        F.when(existing.isNull(), "inserted")
        .when(has_ended, "updated")
        .otherwise("unchanged")
        .alias("outcome"),
    ).select("run_id", "run.*", "outcome")
