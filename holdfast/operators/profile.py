"""Descriptive statistics for a wide table, with one result row per column.

NaN and infinities are treated as null, strings are compared exactly, and the empty string is a non-null value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import double_at, percent, text_sql
from holdfast.functions.statistics import Quartiles
from holdfast.operators.association import target_correlation
from holdfast.operators.joins import lookup_join, null_safe_join
from holdfast.operators.quantiles import exact_quartiles, grouped_quartiles
from holdfast.operators.reshape import (
    column_name,
    fill_missing_column_stats,
    get_type_category,
    unpivot_numeric,
    normalize_columns_sql,
    text_cells,
    text_columns,
)
from holdfast.schema import KEY, TARGET

WHISKER_IQR_MULTIPLIER = 1.5
FENCE_IQR_MULTIPLIER = 3.0


def quartile_columns(
    quartiles: Mapping[str, Quartiles], columns: Sequence[str]
) -> dict[str, Column]:
    """Build ``q1``, ``median`` and ``q3`` lookup expressions indexed by ``column_no``, null for empty columns."""
    return {
        field: double_at(
            (getattr(quartiles.get(name), field, None) for name in columns), "column_no"
        )
        for field in ("q1", "median", "q3")
    }


def fence_columns(iqr_multiplier: float) -> dict[str, Column]:
    """Build the Tukey fence expressions ``fence_low`` and ``fence_high`` from the ``q1`` and ``q3`` columns."""
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    return {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}


def cells_with_fences(
    df: DataFrame,
    columns: Sequence[str],
    quartiles: Mapping[str, Quartiles],
    iqr_multiplier: float,
    id_cols: Sequence = (),
) -> DataFrame:
    """Unpivot the numeric columns and add each column's ``fence_low`` and ``fence_high``."""
    fences = [
        quartiles[name].fences(iqr_multiplier) if name in quartiles else (None, None)
        for name in columns
    ]
    return unpivot_numeric(df, columns, id_cols).withColumns(
        {
            "fence_low": double_at((low for low, _ in fences), "column_no"),
            "fence_high": double_at((high for _, high in fences), "column_no"),
        }
    )


def first_rows(df: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """Look up the ``n`` rows with the smallest keys and add row numbers. Only the key column is scanned in full."""
    smallest_keys = [row[key] for row in df.select(key).orderBy(key).take(n)]
    head_df = df.filter(F.col(key).isin(smallest_keys)).orderBy(key).limit(n)
    return head_df.select(F.row_number().over(Window.orderBy(key)).alias("row_no"), "*")


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's type category, non-null count and null percentage, using a single aggregation."""
    stats_exprs = [
        f"struct({text_sql(field.name)} AS column_name, {column_no} AS column_no, "
        f"{text_sql(get_type_category(field.dataType))} AS kind, count(*) AS n_rows, count({value_sql}) AS n_filled)"
        for column_no, (field, value_sql) in enumerate(
            zip(df.schema, normalize_columns_sql(df, df.columns)), 1
        )
    ]
    return (
        df.selectExpr(f"array({', '.join(stats_exprs)}) AS described")
        .select(F.inline("described"))
        .withColumn("n_null", F.col("n_rows") - F.col("n_filled"))
        .withColumn("null_pct", percent("n_null", "n_rows"))
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles for each column."""
    is_constant = (F.min("value") == F.max("value")) & (F.count("value") > 1)
    stats_df = (
        unpivot_numeric(df, columns)
        .groupBy("column_no")
        .agg(
            F.count("value").alias("n_filled"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.avg("value").alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_samp("value")).alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return (
        fill_missing_column_stats(stats_df, columns, ["n_filled", "n_null"])
        .withColumns(quartile_columns(exact_quartiles(df, columns), columns))
        .select(
            "column_name",
            "n_filled",
            "n_null",
            "mean",
            "std",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        )
    )


def text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, min, max and mode (the smallest value on ties) from pre-aggregated value counts."""
    is_not_null = F.col("value").isNotNull()
    mode_struct = F.min(
        F.when(is_not_null, F.struct((-F.col("n")).alias("minus_n"), "value"))
    )
    stats_df = (
        text_cells(df, columns)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("column_no")
        .agg(
            F.sum(F.when(is_not_null, F.col("n"))).alias("n_filled"),
            F.sum(F.when(~is_not_null, F.col("n"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.min("value").alias("min_text"),
            F.max("value").alias("max_text"),
            mode_struct["value"].alias("mode_text"),
            (-mode_struct["minus_n"]).alias("n_mode"),
        )
    )
    return fill_missing_column_stats(
        stats_df, columns, ["n_filled", "n_null", "n_distinct", "n_mode"]
    ).drop("column_no")


def detect_constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flag columns with a single distinct value. A column that contains a null is never considered constant."""

    def compute_flags(names: Sequence[str]) -> DataFrame:
        flag_exprs = (
            f"struct({text_sql(name)} AS column_name, count({value_sql}) < count(*) AS has_null, "
            f"coalesce(min({value_sql}) = max({value_sql}), false) AS single_valued)"
            for name, value_sql in zip(names, normalize_columns_sql(df, names))
        )
        return df.selectExpr(f"array({', '.join(flag_exprs)}) AS facts").select(
            F.inline("facts")
        )

    # Scan text columns separately: a string in the aggregation buffer forces the whole aggregate onto Spark's slow path.
    text_cols = set(text_columns(df))
    column_groups = (
        [name for name in columns if (name in text_cols) == is_text]
        for is_text in (False, True)
    )
    flags_df = reduce(
        DataFrame.union, (compute_flags(names) for names in column_groups if names)
    )
    return flags_df.withColumn(
        "is_constant", F.col("single_valued") & ~F.col("has_null")
    )


def class_shares(df: DataFrame, target_col: str = TARGET) -> DataFrame:
    """Compute the row count and proportion of each class. The unpartitioned window sees only one row per class."""
    counts_df = df.groupBy(target_col).agg(F.count("*").alias("n_customers"))
    return counts_df.withColumn(
        "share", F.col("n_customers") / F.sum("n_customers").over(Window.partitionBy())
    )


def histograms(df: DataFrame, columns: Sequence[str], n_bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins. Constant columns get one bin."""
    long_df = unpivot_numeric(df, columns).filter("value IS NOT NULL")
    bounds_df = long_df.groupBy("column_no").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bounds_df = df.sparkSession.createDataFrame(bounds_df.toArrow())
    position = F.try_divide(
        n_bins * (F.col("value") - F.col("low")), F.col("high") - F.col("low")
    )
    bin_no = F.least(F.coalesce(position, F.lit(0.0)), F.lit(n_bins - 1.0)).cast("int")
    counts_df = (
        long_df.join(F.broadcast(bounds_df), "column_no")
        .groupBy("column_no", bin_no.alias("bin_no"))
        .agg(F.count("*").alias("n_customers"))
    )

    def get_bin_edge(bin_index: Column) -> Column:
        return F.col("low") + bin_index * (F.col("high") - F.col("low")) / n_bins

    return (
        bounds_df.withColumn(
            "bin_no", F.explode(F.expr(f"sequence(0, IF(low < high, {n_bins - 1}, 0))"))
        )
        .join(F.broadcast(counts_df), ["column_no", "bin_no"], "left")
        .select(
            column_name(columns),
            "bin_no",
            get_bin_edge(F.col("bin_no")).alias("bin_low"),
            get_bin_edge(F.col("bin_no") + 1).alias("bin_high"),
            F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
        )
    )


def fence_statistics(
    df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float,
    quartiles: Mapping[str, Quartiles] | None = None,
) -> DataFrame:
    """Compute quartiles (exact unless provided), fences, whiskers and outlier counts for each column.

    An ``iqr_multiplier`` of 1.5 gives box plot statistics; 3 gives the bounds used for outlier replacement.
    """
    if quartiles is None:
        quartiles = exact_quartiles(df, columns)
    value = F.col("value")
    inlier_value = F.when(value.between(F.col("fence_low"), F.col("fence_high")), value)
    count_exprs = {
        "n_values": F.count(value),
        "n_null": F.count_if(value.isNull()),
        "n_below": F.count_if(value < F.col("fence_low")),
        "n_above": F.count_if(value > F.col("fence_high")),
    }
    stats_df = (
        cells_with_fences(df, columns, quartiles, iqr_multiplier)
        .groupBy("column_no")
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    return (
        fill_missing_column_stats(stats_df, columns, list(count_exprs))
        .withColumns(quartile_columns(quartiles, columns))
        .withColumns(fence_columns(iqr_multiplier))
        .drop("column_no")
    )


def farthest_outliers(
    df: DataFrame, columns: Sequence[str], top_n: int = 20, key: str = KEY
) -> DataFrame:
    """Return the ``top_n`` values farthest outside each column's box plot fences, breaking ties by lowest key.

    Spark pushes the rank filter down as a per-task limit, so each task shuffles at most ``top_n`` rows per column.
    """
    value = F.col("value")
    low = F.col("fence_low")
    high = F.col("fence_high")
    rank_window = Window.partitionBy("column_no").orderBy(
        F.round("excess", 6).desc(), key
    )
    return (
        cells_with_fences(
            df, columns, exact_quartiles(df, columns), WHISKER_IQR_MULTIPLIER, [key]
        )
        .filter((value < low) | (value > high))
        .withColumns(
            {
                "side": F.when(value < low, "low").otherwise("high"),
                "excess": F.when(value < low, low - value).otherwise(value - high),
            }
        )
        .withColumn("outlier_rank", F.row_number().over(rank_window))
        .filter(F.col("outlier_rank") <= top_n)
        .select(
            column_name(columns),
            "outlier_rank",
            key,
            value.alias("cell_value"),
            "side",
            "excess",
        )
    )


def group_profiles(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    target_col: str = TARGET,
) -> DataFrame:
    """Compute the statistics used for data cleaning, per ``group_col`` value (including null) and numeric column."""
    keys = [group_col, "column_no"]
    long_df = unpivot_numeric(df, columns, [group_col, target_col])
    quartiles_df = grouped_quartiles(long_df.drop(target_col), keys)
    fences_df = quartiles_df.withColumns(fence_columns(iqr_multiplier)).select(
        *keys, "fence_low", "fence_high"
    )
    stats_df = (
        lookup_join(long_df, fences_df, keys, "left")
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n_values"),
            (F.count_if(F.col("value").isNull()) * 100.0 / F.count("*")).alias(
                "null_pct"
            ),
            F.count_if(
                ~F.col("value").between(F.col("fence_low"), F.col("fence_high"))
            ).alias("n_outliers"),
            target_correlation(target_col).alias("r"),
        )
    )
    return null_safe_join(stats_df, quartiles_df, keys, "left").select(
        group_col,
        column_name(columns),
        "n_values",
        "null_pct",
        "q1",
        "median",
        "q3",
        "n_outliers",
        "r",
    )
