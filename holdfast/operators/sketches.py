"""Approximate quantiles and distinct counts for many columns in a single scan, using constant memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.operators.reshape import (
    unpivot_expressions,
    fill_missing_column_stats,
    unpivot_numeric,
    normalize_columns_sql,
)

_MERGE_GROUPS = 1_024
_MAX_KLL_SIZE = 65_535


def _group_for_partial_merge(long_df: DataFrame) -> GroupedData:
    """Group rows for a two-stage merge, so no single task receives a sketch from every task of a large scan."""
    return long_df.withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("column_no", "merge_group")


def sketch_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return ``n_values``, ``n_rows`` and an array of quantile ``estimates`` within ``rank_error`` per ``column_no``."""
    # KLL rank error has a standard deviation of about 1 / sketch_size, so this allows for eight standard deviations.
    sketch_size = math.ceil(8 / rank_error)
    if sketch_size > _MAX_KLL_SIZE:
        raise ValueError(
            f"no sketch is large enough for a rank error of {rank_error}; use exact quantiles"
        )
    estimates = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", sketch_size), F.lit(list(probabilities))
    )
    return (
        _group_for_partial_merge(unpivot_numeric(df, columns))
        .agg(
            F.count("value").alias("n_values"),
            F.count("*").alias("n_rows"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        .groupBy("column_no")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_rows").alias("n_rows"),
            F.when(F.sum("n_values") > 0, estimates).alias("estimates"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate quantiles, with one row per column and probability."""
    quantiles_df = fill_missing_column_stats(
        sketch_quantiles(df, columns, probabilities, rank_error), columns, ["n_values"]
    )
    return quantiles_df.select(
        "*", F.posexplode(F.lit(list(probabilities))).alias("position", "p")
    ).select(
        "column_name",
        "p",
        "n_values",
        F.get("estimates", F.col("position")).alias("estimate"),
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], log2_entries: int = 14
) -> DataFrame:
    """Estimate ``n_distinct`` for each column using a theta sketch.

    Counts are exact up to ``k = 2 ** log2_entries``. Above that, the relative standard error is ``1 / sqrt(k)``.
    """
    hash_exprs = [
        f"IF({expr} IS NULL, NULL, xxhash64({expr}))"
        for expr in normalize_columns_sql(df, columns)
    ]
    counts_df = (
        _group_for_partial_merge(
            unpivot_expressions(df, hash_exprs, "BIGINT").filter("value IS NOT NULL")
        )
        .agg(F.theta_sketch_agg("value", log2_entries).alias("sketch"))
        .groupBy("column_no")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", log2_entries)).alias(
                "n_distinct"
            )
        )
    )
    return fill_missing_column_stats(counts_df, columns, ["n_distinct"]).drop(
        "column_no"
    )
