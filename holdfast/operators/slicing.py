"""Split large groups into ordered slices using a column expression, so only one shuffle is needed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import double_sql
from holdfast.session import task_count

# Tasks count and sort rows in memory, so the task count grows with table size regardless of session settings.
ROWS_PER_TASK = 500_000

# Slices are hash-partitioned, which only balances the load when there are several slices per task.
_SLICES_PER_TASK = 4
_MAX_SLICES = 100_000


def assign_value_slices(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``slice``, non-decreasing in the double column ``value`` within each group, and the salt column ``share``.

    One scan counts the rows. A second finds the groups larger than one slice and the quantiles of ``value``; smaller
    groups are not split. Each quantile boundary gets its own slice, and only these single-value slices are salted.
    Sketch accuracy affects only load balance. The result is partitioned by ``keys``, ``slice`` and ``share``, with at
    most roughly ``ROWS_PER_TASK`` rows per partition.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)
    )
    n_tasks = max(task_count(spark), n_partitions)
    n_slices = min(n_tasks * _SLICES_PER_TASK, _MAX_SLICES)
    df = df.withColumn("_group", F.xxhash64(*keys))
    top_groups, quantiles = df.selectExpr(
        f"approx_top_k(_group, {n_slices}, {8 * n_slices})",
        f"percentile_approx({value}, array({', '.join(f'{i / n_slices}D' for i in range(1, n_slices))}), {8 * n_slices})",
    ).first()
    # With an empty list, Spark would constant-fold slice and no longer recognize it as a partitioning key.
    large_groups = [
        entry["item"]
        for entry in top_groups or ()
        if entry["count"] * n_slices > n_rows
    ] or [0]
    bounds = sorted(set(quantiles or ()))
    n_steps = len(bounds).bit_length()
    padded_bounds = F.expr(
        f"array({', '.join(map(double_sql, bounds + [math.inf] * (2**n_steps - len(bounds))))})"
    )

    # Binary search for the number of bounds below the value.
    df = df.withColumn("_below", F.lit(0))
    for stride in (2**step for step in reversed(range(n_steps))):
        exceeds_bound = padded_bounds[F.col("_below") + (stride - 1)] < F.col(value)
        df = df.withColumn(
            "_below", F.col("_below") + F.when(exceeds_bound, stride).otherwise(0)
        )
    slice_id = 2 * F.col("_below") + (
        padded_bounds[F.col("_below")] == F.col(value)
    ).cast("int")
    sliced_df = df.withColumn(
        "slice", F.when(F.col("_group").isin(large_groups), slice_id).otherwise(0)
    )
    # Salt with the partition ID because, unlike a random number, it is stable across task retries.
    salt = F.when(F.col("slice") % 2 == 1, F.spark_partition_id() % n_tasks).otherwise(
        0
    )
    return (
        sliced_df.withColumn("share", salt)
        .drop("_group", "_below")
        .repartition(n_partitions, *keys, "slice", "share")
    )
