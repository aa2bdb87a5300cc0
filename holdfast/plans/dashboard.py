"""Data for a dashboard that shows one column at a time. Only aggregates are produced, never raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import name_sql
from holdfast.operators import charts, profile
from holdfast.operators.reshape import create_local_df, numeric_columns
from holdfast.plans.cleaning import clean_and_write, get_cleaned_csv_table
from holdfast.schema import (
    KEY,
    TABLE_SCHEMAS,
    TARGET,
    all_attributes,
    numeric_attributes,
    text_attributes,
)
from holdfast.session import cached, map_concurrently, get_job_dir, run_concurrently
from holdfast.sources import files
from holdfast.sources.inputs import (
    read_customer_file,
    read_data_dictionary,
    read_table,
    require_columns,
)
from holdfast.sources.outputs import Table


def _load_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The semicolon-separated ``variable_notes.csv`` if there is one, else the table of that name."""
    path = f"{data_dir}/variable_notes.csv"
    return (
        read_data_dictionary(spark, path)
        if files.exists(spark, path)
        else read_table(spark, data_dir, "variable_notes")
    )


def _select_chart_columns(customers: DataFrame) -> DataFrame:
    return customers.select(TARGET, *map(name_sql, all_attributes(customers)))


def column_chart_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, chart type, axis range and description of each uncleaned column, sorted by name for the menu.

    Churn uses a pie chart. Text and low-cardinality numeric columns use grouped bars, floating-point columns and
    integer columns with nulls use box plots, and other integer columns use histograms.
    """
    df = _select_chart_columns(read_table(spark, data_dir, "subscribers"))
    column_metadata = charts.with_descriptions(
        charts.select_chart_types(df),
        _load_data_dictionary(spark, data_dir),
        df.columns,
    )
    return column_metadata.orderBy("column_name")


def level_counts_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by level and churn class for each attribute plotted as grouped bars.

    This covers all text attributes, plus numeric attributes with at most five distinct values.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    low_cardinality_cols = charts.low_cardinality_columns(
        subscribers, numeric_attributes(subscribers)
    )
    return charts.bar_counts(
        subscribers, low_cardinality_cols, text_attributes(subscribers)
    )


def write_dashboard(
    cleaned_df: DataFrame, notes: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``columns``, ``class_shares`` and ``level_counts`` for a cleaned table, and return ``columns``."""
    spark = cleaned_df.sparkSession
    with cached(_select_chart_columns(cleaned_df)) as df:
        chart_types = charts.select_chart_types(df).drop("axis_low", "axis_high")
        chart_by_column = dict(chart_types.select("column_name", "chart").collect())
        box_cols, bar_cols = (
            [name for name in chart_by_column if chart_by_column[name] == chart]
            for chart in ("box", "grouped_bars")
        )
        box_stats = profile.fence_statistics(
            df, box_cols, profile.WHISKER_IQR_MULTIPLIER
        ).select("column_name", *charts.BOX_PLOT_STATS)
        bar_df = df.select(TARGET, *map(name_sql, bar_cols))
        outputs = {
            "columns": charts.with_descriptions(
                chart_types.join(box_stats, "column_name", "left"), notes, df.columns
            ),
            "class_shares": profile.class_shares(df),
            "level_counts": charts.bar_counts(
                bar_df, numeric_attributes(bar_df), text_attributes(bar_df)
            ),
        }
        map_concurrently(
            spark,
            lambda name: Table(spark, f"{output_dir}/{name}").replace(outputs[name]),
            outputs,
        )
    return Table(spark, f"{output_dir}/columns").read()


def cleaned_table_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the label, description, chart type and box plot statistics for churn and each cleaned attribute.

    The dashboard is built from the cleaned table and the data dictionary, both saved alongside it for download.
    """
    job_dir = get_job_dir(spark, "cleaned_table_dashboard", work_dir)
    cleaned_df, data_dictionary = run_concurrently(
        spark,
        lambda: clean_and_write(
            read_table(spark, data_dir, "subscribers"),
            get_cleaned_csv_table(spark, job_dir),
        ),
        lambda: Table(spark, f"{job_dir}/dictionary", "csv", ";")
        .replace(_load_data_dictionary(spark, data_dir))
        .read(),
    )
    return write_dashboard(cleaned_df, data_dictionary, job_dir)


def column_profile(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    column: str = TARGET,
) -> DataFrame:
    """Return the dashboard data for one cleaned column: box plot statistics, or one row per pie slice or bar.

    Reads the dashboard tables in ``work_dir``, building them first if any are missing.
    """
    job_dir = get_job_dir(spark, "column_profile", work_dir)
    tables = [
        Table(spark, f"{job_dir}/{name}")
        for name in ("columns", "class_shares", "level_counts")
    ]
    if not all(table.exists() for table in tables):
        cleaned_table_dashboard(spark, data_dir, job_dir)
    column_metadata, class_distribution, level_counts = (
        table.read() for table in tables
    )
    selected_df = column_metadata.filter(F.col("column_name") == column)
    if selected_df.isEmpty():
        raise ValueError(f"the cleaned table has no column {column!r}")
    marks = class_distribution.withColumn("column_name", F.lit(TARGET)).unionByName(
        level_counts, allowMissingColumns=True
    )
    return selected_df.join(
        marks.filter(F.col("column_name") == column), "column_name", "left"
    ).drop("level_text")


def write_charts(customers: DataFrame, notes: DataFrame, output_dir: str) -> DataFrame:
    """Write ``chart_columns`` and ``chart_marks`` for any table with a churn column, and return ``chart_marks``.

    Every column except the customer ID gets a chart. Non-numeric attributes are cast to string.
    """
    require_columns(customers, [TARGET])
    spark = customers.sparkSession
    numeric_cols = numeric_columns(customers)
    string_casts = {
        name: F.col(name_sql(name)).cast("string")
        for name in customers.columns
        if name not in numeric_cols
    }
    df = customers.withColumns(
        string_casts | {TARGET: F.col(TARGET).try_cast("int")}
    ).drop(KEY)
    chart_types = charts.select_chart_types(df)
    Table(spark, f"{output_dir}/chart_columns").replace(
        charts.with_descriptions(chart_types, notes, df.columns)
    )
    return (
        Table(spark, f"{output_dir}/chart_marks")
        .replace(charts.chart_marks(df, chart_types))
        .read()
    )


def any_table_dashboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Compute all chart data for the uncleaned customer table, or for the file at ``csv_path``.

    Only the ID and label column names are assumed. A data dictionary in ``data_dir``, if present, adds descriptions.
    """
    if csv_path:
        customers = read_customer_file(spark, csv_path, labelled=False)
    else:
        customers = read_table(spark, data_dir, "subscribers")
    has_dictionary = any(
        name.startswith("variable_notes") for name in files.list_names(spark, data_dir)
    )
    notes = (
        _load_data_dictionary(spark, data_dir)
        if has_dictionary
        else create_local_df(spark, [], TABLE_SCHEMAS["variable_notes"])
    )
    return write_charts(
        customers, notes, get_job_dir(spark, "any_table_dashboard", work_dir)
    )


def column_chart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    column: str = TARGET,
) -> DataFrame:
    """Return one column's chart marks (pie, bar, box plot or histogram), joined with its label and description.

    Reads the output of ``any_table_dashboard`` in ``work_dir``, running that job first if the output is missing.
    """
    job_dir = get_job_dir(spark, "column_chart", work_dir)
    columns_table = Table(spark, f"{job_dir}/chart_columns")
    marks_table = Table(spark, f"{job_dir}/chart_marks")
    if not marks_table.exists():
        any_table_dashboard(spark, data_dir, job_dir)
    selected_df = (
        columns_table.read()
        .filter(F.col("column_name") == column)
        .select("column_name", "label", "description")
    )
    if selected_df.isEmpty():
        raise ValueError(f"the table has no column {column!r}")
    return selected_df.join(marks_table.read(), "column_name", "left")
