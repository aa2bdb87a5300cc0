"""Skew-resistant running totals within groups of any size.

A window partitioned only by the group key processes a hot key in a single task. Instead, rows are first
range-partitioned into slices of roughly equal size. Windows run per group and slice, and a small offsets
table adjusts the totals of groups that span multiple slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.operators.joins import null_safe_join
from holdfast.session import checkpoint_df, task_count


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition rows evenly and add the partition ID as ``slice``, non-decreasing in ``keys, order_by``."""
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession), *keys, *order_by
    )
    return partitioned_df.withColumn("slice", F.spark_partition_id())


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID for per-slice windows.

    Hash partitioning would cause skew by sending several slices of a hot key to the same task.
    """
    return sliced_df.repartitionById(task_count(sliced_df.sparkSession), "slice")


def exclusive_running_sum(weight: str, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows of an ordered window, excluding the current row."""
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(weight)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``W_before`` (sum of preceding rows) and ``W_total`` (group total) for each weight column ``W``.

    ``order_by`` must be unique within a group, so aggregate ties first. If ``keys`` is empty, all rows form one group.
    """
    if not keys:
        return add_running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, weights
        ).drop("_all")
    # Range boundaries are sampled, so checkpoint to ensure both branches below see the same slices.
    sliced_df = checkpoint_df(assign_range_slices(df, keys, order_by))
    group_window = Window.partitionBy(*keys)
    # Only groups that cross a slice boundary need offsets, so there are at most two rows per slice.
    offsets_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            *keys,
            "slice",
            F.count("*").over(group_window).alias("_slices"),
            *(
                exclusive_running_sum(w, group_window.orderBy("slice")).alias(
                    f"{w}_before"
                )
                for w in weights
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weights),
        )
        .filter("_slices > 1")
        .drop("_slices")
    )
    slice_window = Window.partitionBy(*keys, "slice")
    totals = {}
    for w in weights:
        totals[f"{w}_before"] = F.coalesce(
            f"{w}_before", F.lit(0)
        ) + exclusive_running_sum(w, slice_window.orderBy(*order_by))
        totals[f"{w}_total"] = F.coalesce(f"{w}_total", F.sum(w).over(slice_window))
    joined_df = null_safe_join(
        repartition_by_slice(sliced_df),
        F.broadcast(offsets_df),
        [*keys, "slice"],
        "left",
    )
    return joined_df.withColumns(totals).drop("slice")
