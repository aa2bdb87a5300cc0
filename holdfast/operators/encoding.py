"""One-hot encoding and drift checks against fitted categorical levels.

Levels are stored in a DataFrame rather than a fitted object, since a text column's cardinality can be as high as
its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.operators.profile import FENCE_IQR_MULTIPLIER, cells_with_fences
from holdfast.operators.quantiles import exact_quartiles
from holdfast.operators.reshape import column_name, text_cells
from holdfast.operators.running_totals import add_running_totals


def fit_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a ``position`` to each distinct value, ordered by column and then by code point, with nulls last."""
    levels_df = text_cells(df, columns).distinct().withColumn("n", F.lit(1))
    indexed_df = add_running_totals(
        levels_df, [], ["column_no", F.col("value").asc_nulls_last()], ["n"]
    )
    position = F.col("n_before").cast("int").alias("position")
    return indexed_df.select(
        column_name(columns), F.col("value").alias("level_text"), position
    )


def one_hot(
    df: DataFrame, key: str, columns: Sequence[str], levels_df: DataFrame
) -> DataFrame:
    """One-hot encode ``columns`` using the fitted levels. ``key`` must be unique.

    Each row has the vector ``width``, the ascending ``hot_positions`` and ``n_unknown``, its count of unseen values.
    """
    long_df = text_cells(df, columns, [key]).select(
        key, column_name(columns), F.col("value").alias("level_text")
    )
    return (
        lookup_join(long_df, levels_df, ["column_name", "level_text"], "left")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("position")).alias("hot_positions"))
        .select(
            key,
            F.lit(levels_df.count()).cast("int").alias("width"),
            "hot_positions",
            (len(columns) - F.size("hot_positions")).alias("n_unknown"),
        )
    )


def find_out_of_domain_values(
    reference_df: DataFrame,
    current_df: DataFrame,
    group_col: str,
    numeric: Sequence[str],
    text: Sequence[str],
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
) -> DataFrame:
    """Count the values in ``current_df`` outside the IQR fences or levels of ``reference_df``, per group and column.

    If a column has no values in ``reference_df``, all of its non-null values count as out of domain.
    """
    in_range = F.coalesce(
        F.expr("value BETWEEN fence_low AND fence_high"), F.lit(False)
    )
    numeric_counts_df = (
        cells_with_fences(
            current_df,
            numeric,
            exact_quartiles(reference_df, numeric),
            iqr_multiplier,
            [group_col],
        )
        .groupBy(group_col, "column_no")
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value").isNotNull() & ~in_range).alias("n_foreign"),
        )
        .select(group_col, column_name(numeric), "n_values", "n_foreign")
    )
    levels_df = (
        text_cells(reference_df, text)
        .filter("value IS NOT NULL")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    # Aggregate before the join so that even a frequent level has only one row per group.
    text_counts_df = (
        text_cells(current_df, text, [group_col])
        .groupBy(group_col, "column_no", "value")
        .agg(F.count("value").alias("n"))
        .join(levels_df, ["column_no", "value"], "left")
        .groupBy(group_col, "column_no")
        .agg(
            F.sum("n").alias("n_values"),
            F.expr("sum(IF(known, 0, n))").alias("n_foreign"),
        )
        .select(group_col, column_name(text), "n_values", "n_foreign")
    )
    return numeric_counts_df.union(text_counts_df).withColumn(
        "foreign_share", F.try_divide("n_foreign", "n_values")
    )
