"""Aggregations for the column browser: select a chart type for each column and compute its data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import capitalise
from holdfast.operators.profile import (
    WHISKER_IQR_MULTIPLIER,
    class_shares,
    fence_statistics,
    cells_with_fences,
    histograms,
)
from holdfast.operators.quantiles import exact_quartiles
from holdfast.operators.reshape import (
    column_name,
    get_type_category,
    create_local_df,
    unpivot_numeric,
    numeric_columns,
    text_cells,
    text_columns,
)
from holdfast.operators.sketches import estimate_distinct_counts
from holdfast.schema import TARGET

# Numeric columns with at most LOW_CARDINALITY_LIMIT distinct values are drawn as bar charts. Histograms with at most
# MEDIUM_CARDINALITY_LIMIT distinct values use the box plot fences as axis limits; the rest use the full range.
LOW_CARDINALITY_LIMIT = 5
MEDIUM_CARDINALITY_LIMIT = 50

BOX_PLOT_STATS = ("q1", "median", "q3", "whisker_low", "whisker_high")


def _cells_by_kind(
    df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Unpivot numeric and text columns separately. An empty column list uses ``limit(0)`` so Spark skips its scan."""
    return (
        unpivot_numeric(
            df if numeric_cols else df.limit(0), numeric_cols, passthrough_cols
        ),
        text_cells(df if text_cols else df.limit(0), text_cols, passthrough_cols),
    )


def _compute_column_stats(df: DataFrame) -> dict[str, dict]:
    """Compute each column's exact distinct count and null flag, plus min and max for numeric columns."""
    stats = {
        name: {"n_distinct": 0, "has_null": False, "low": None, "high": None}
        for name in df.columns
    }
    numeric_cols = numeric_columns(df)
    text_cols = text_columns(df)
    common_aggs = [
        F.count("value").alias("n_distinct"),
        F.bool_or(F.col("value").isNull()).alias("has_null"),
    ]
    range_aggs = [F.min("value").alias("low"), F.max("value").alias("high")]
    numeric_long_df, text_long_df = _cells_by_kind(df, numeric_cols, text_cols)
    numeric_stats_df = (
        numeric_long_df.distinct()
        .groupBy(column_name(numeric_cols))
        .agg(*common_aggs, *range_aggs)
    )
    text_stats_df = (
        text_long_df.distinct().groupBy(column_name(text_cols)).agg(*common_aggs)
    )
    for row in numeric_stats_df.unionByName(
        text_stats_df, allowMissingColumns=True
    ).collect():
        stats[row.column_name] = row.asDict()
    return stats


def select_chart_types(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Return ``label``, ``n_distinct``, ``chart`` and, for histograms, the axis range for each column of ``df``.

    Integer columns containing nulls are treated as floating point, matching how dataframe libraries read them.
    """
    stats = _compute_column_stats(df)
    charts = {}
    for field in df.schema:
        type_category = get_type_category(field.dataType)
        column_stats = stats[field.name]
        if field.name == target:
            charts[field.name] = "pie"
        elif (
            type_category == "text"
            or column_stats["n_distinct"] <= LOW_CARDINALITY_LIMIT
        ):
            charts[field.name] = "grouped_bars"
        else:
            charts[field.name] = (
                "box"
                if type_category == "double" or column_stats["has_null"]
                else "histogram"
            )
    axes = {
        name: (stats[name]["low"], stats[name]["high"])
        for name, chart in charts.items()
        if chart == "histogram"
    }
    medium_cardinality_cols = [
        name for name in axes if stats[name]["n_distinct"] <= MEDIUM_CARDINALITY_LIMIT
    ]
    axes.update(
        {
            name: quartiles.fences(WHISKER_IQR_MULTIPLIER)
            for name, quartiles in exact_quartiles(df, medium_cardinality_cols).items()
        }
    )
    rows = [
        (name, stats[name]["n_distinct"], chart, *axes.get(name, (None, None)))
        for name, chart in charts.items()
    ]
    schema = "column_name string, n_distinct bigint, chart string, axis_low double, axis_high double"
    return create_local_df(df.sparkSession, rows, schema).select(
        "column_name",
        capitalise("column_name").alias("label"),
        "n_distinct",
        "chart",
        "axis_low",
        "axis_high",
    )


def with_descriptions(
    columns_df: DataFrame, dictionary_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Add ``description`` from each column's last data dictionary entry, or a single space if it has no entry."""
    last_entries_df = (
        dictionary_df.filter(F.col("variable_name").isin(list(column_names)))
        .groupBy(F.col("variable_name").alias("column_name"))
        .agg(F.max(F.struct("line_no", "meaning")).alias("entry"))
    )
    description = F.when(F.col("entry").isNull(), " ").otherwise(F.col("entry.meaning"))
    return (
        columns_df.join(last_entries_df, "column_name", "left")
        .withColumn("description", description)
        .drop("entry")
    )


def low_cardinality_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return columns with at most ``LOW_CARDINALITY_LIMIT`` distinct values. The sketch is exact in that range."""
    distinct_counts = dict(
        estimate_distinct_counts(df, columns, log2_entries=6).collect()
    )
    return [name for name in columns if distinct_counts[name] <= LOW_CARDINALITY_LIMIT]


def bar_counts(
    df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    target: str = TARGET,
) -> DataFrame:
    """Count rows per column, non-null value and class. Values are returned in ``level_text`` or ``level_number``."""

    def count_by_level(
        long_df: DataFrame, columns: Sequence[str], level_col: str
    ) -> DataFrame:
        counts_df = (
            long_df.filter("value IS NOT NULL")
            .groupBy("column_no", F.col("value").alias(level_col), target)
            .count()
        )
        return counts_df.select(
            column_name(columns), level_col, target, F.col("count").alias("n_customers")
        )

    numeric_long_df, text_long_df = _cells_by_kind(
        df, numeric_cols, text_cols, [target]
    )
    text_counts_df = count_by_level(text_long_df, text_cols, "level_text")
    numeric_counts_df = count_by_level(numeric_long_df, numeric_cols, "level_number")
    return text_counts_df.unionByName(
        numeric_counts_df, allowMissingColumns=True
    ).select("column_name", "level_text", "level_number", target, "n_customers")


def chart_marks(
    df: DataFrame, chart_types_df: DataFrame, target: str = TARGET
) -> DataFrame:
    """Compute the data for each chart in ``chart_types_df`` as rows of ``mark`` and ``amount``.

    Pie charts get class shares and bar charts get counts. Box plots get quartiles, whiskers and a count for each
    distinct outlier. Histograms get the box plot marks plus axis limits and bin counts.
    """
    charts = dict(chart_types_df.select("column_name", "chart").collect())
    text_cols = text_columns(df)
    bar_cols, box_cols, histogram_cols = (
        [
            name
            for name, chart in charts.items()
            if chart in chart_types and name not in text_cols
        ]
        for chart_types in (["grouped_bars"], ["box", "histogram"], ["histogram"])
    )
    quartiles = exact_quartiles(df, box_cols)
    outliers_df = cells_with_fences(
        df, box_cols, quartiles, WHISKER_IQR_MULTIPLIER
    ).filter("value < fence_low OR value > fence_high")
    outlier_counts_df = (
        outliers_df.groupBy("column_no", "value")
        .count()
        .withColumn("column_name", column_name(box_cols))
    )
    shares_df = class_shares(df.filter(F.col(target).isNotNull()), target).withColumn(
        "column_name", F.lit(target)
    )

    def select_marks(
        source_df: DataFrame, mark: str, amount_col: str, *dimensions: str
    ) -> DataFrame:
        return source_df.selectExpr(
            "column_name",
            f"'{mark}' AS mark",
            f"CAST({amount_col} AS DOUBLE) AS amount",
            *dimensions,
        )

    mark_dfs = (
        select_marks(shares_df, "share", "share", target),
        select_marks(
            bar_counts(df, bar_cols, text_cols, target),
            "count",
            "n_customers",
            "level_text",
            "level_number",
            target,
        ).filter(F.col(target).isNotNull()),
        select_marks(outlier_counts_df, "outlier", "count", "value AS level_number"),
        select_marks(
            histograms(df, histogram_cols),
            "bin",
            "n_customers",
            "CAST(bin_no AS DOUBLE) AS level_number",
        ),
        fence_statistics(df, box_cols, WHISKER_IQR_MULTIPLIER, quartiles).unpivot(
            "column_name", BOX_PLOT_STATS, "mark", "amount"
        ),
        chart_types_df.filter("chart = 'histogram'").unpivot(
            "column_name", ["axis_low", "axis_high"], "mark", "amount"
        ),
    )
    combined_df = reduce(
        lambda acc, mark_df: acc.unionByName(mark_df, allowMissingColumns=True),
        mark_dfs,
    )
    return combined_df.join(
        F.broadcast(chart_types_df.select("column_name", "chart")), "column_name"
    ).select(
        "column_name",
        "chart",
        "mark",
        "level_text",
        "level_number",
        F.col(target).cast("int"),
        "amount",
    )
