"""Jobs that clean the raw, wide customer table into the numeric training table, end to end or one stage at a time."""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import double_sql, name_sql, text_sql
from holdfast.functions.statistics import Quartiles
from holdfast.operators import cleaning
from holdfast.operators.cleaning import (
    STRICT_THRESHOLDS,
    CleaningThresholds,
    CleaningModel,
)
from holdfast.operators.profile import FENCE_IQR_MULTIPLIER, fence_statistics
from holdfast.operators.quantiles import QUARTILES
from holdfast.operators.reshape import create_local_df, to_long_format, explode_entries
from holdfast.operators.sketches import sketch_quantiles
from holdfast.plans.intake import store_customers
from holdfast.schema import (
    KEY,
    NUMERIC_ATTRIBUTES,
    TARGET,
    categorical_attributes,
    numeric_attributes,
    text_attributes,
)
from holdfast.session import get_job_dir
from holdfast.sources.export import read_export
from holdfast.sources.inputs import read_table
from holdfast.sources.outputs import PublishedTable, Table

logger = logging.getLogger(__name__)

SWEPT_NULL_LIMITS = (0.33, 5.0, 20.0, 33.0, 50.0)
SWEPT_CORR_LIMITS = (0.7, 0.8, 0.9)


def get_cleaned_table(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Table:
    """Return the cleaned table that training reads: key, target and retained columns, with the rules in its notes."""
    return PublishedTable(spark, f"{folder}/cleaned", file_format)


def get_cleaned_csv_table(spark: SparkSession, folder: str) -> Table:
    return get_cleaned_table(spark, folder, "csv")


def write_cleaned(
    customers_df: DataFrame, model: CleaningModel, table: Table, tag: str = ""
) -> DataFrame:
    """Overwrite ``table`` with the cleaned customers and the cleaning rules, then read it back."""
    for line in model.describe():
        logger.info(line)
    return table.replace(
        model.transform(customers_df, [KEY, TARGET]), tag, notes=model.to_json()
    ).read()


def clean_and_write(
    customers_df: DataFrame,
    table: Table,
    limits: CleaningThresholds = CleaningThresholds(),
    tag: str = "",
    keep_text: bool = False,
) -> DataFrame:
    """Fit all three stages on the numeric attributes (plus categorical ones if ``keep_text``) and write the result."""
    text_columns = categorical_attributes(customers_df) if keep_text else ()
    model = cleaning.fit_cleaning(
        customers_df, numeric_attributes(customers_df), limits, text=text_columns
    )
    return write_cleaned(customers_df, model, table, tag)


def clean_and_write_lines(
    lines_df: DataFrame, folder: str, limits: CleaningThresholds, tag: str = ""
) -> DataFrame:
    """Load raw export lines, quarantine invalid ones, and write the cleaned CSV directory."""
    customers_df = store_customers(lines_df, f"{folder}/loaded", NUMERIC_ATTRIBUTES)
    return clean_and_write(
        customers_df, get_cleaned_csv_table(lines_df.sparkSession, folder), limits, tag
    )


def clean_subscribers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limits: CleaningThresholds = CleaningThresholds(),
    keep_text: bool = False,
) -> DataFrame:
    """Handle missing values, replace outliers, drop constant and collinear columns; return the result in long format.

    The wide training table is written to ``cleaned`` together with the fitted rules, so that new rows can be
    cleaned the same way. The churn label is never modified. Text attributes are excluded, unless
    ``keep_text`` adds the categorical ones to the stored table.
    """
    table = get_cleaned_table(spark, get_job_dir(spark, "clean_subscribers", work_dir))
    cleaned_df = clean_and_write(
        read_table(spark, data_dir, "subscribers"), table, limits, keep_text=keep_text
    )
    return to_long_format(cleaned_df.drop(*text_attributes(cleaned_df)), [KEY, TARGET])


def clean_subscribers_strict(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limits: CleaningThresholds = STRICT_THRESHOLDS,
) -> DataFrame:
    """Clean the subscribers with a 0.33% null threshold and write the result as a CSV directory.

    Almost nothing is imputed: an attribute is either nearly complete or dropped.
    """
    table = get_cleaned_csv_table(
        spark, get_job_dir(spark, "clean_subscribers_strict", work_dir)
    )
    return to_long_format(
        clean_and_write(read_table(spark, data_dir, "subscribers"), table, limits),
        [KEY, TARGET],
    )


def clean_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limits: CleaningThresholds = CleaningThresholds(),
) -> DataFrame:
    """Clean the raw semicolon-delimited export, write it as CSV for training, and return it in long format.

    Rejected lines go to ``loaded/quarantine``. The previous output is replaced only after the write completes.
    """
    cleaned_df = clean_and_write_lines(
        read_export(spark, data_dir),
        get_job_dir(spark, "clean_export", work_dir),
        limits,
    )
    return to_long_format(cleaned_df, [KEY, TARGET])


def fit_missing_value_model(
    customers_df: DataFrame, limits: CleaningThresholds
) -> CleaningModel:
    return cleaning.fit_missing_values(
        customers_df,
        numeric_attributes(customers_df),
        text_attributes(customers_df),
        limits,
    )


def missing_value_decisions(
    spark: SparkSession,
    data_dir: str,
    limits: CleaningThresholds = CleaningThresholds(),
) -> DataFrame:
    """Report whether each attribute is imputed or dropped, along with its fill value.

    A column above the null threshold is dropped. Below it, nulls are imputed with the median or mode if the column is
    associated with churn; otherwise it is dropped. Exactly at the threshold, or if the association is undefined, nulls remain.
    """
    model = fit_missing_value_model(read_table(spark, data_dir, "subscribers"), limits)
    return model.report(spark).select(
        "column_name", "null_pct", "decision", "fill_number", "fill_text"
    )


def fill_missing_values(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limits: CleaningThresholds = CleaningThresholds(),
) -> DataFrame:
    """Run only the missing-value stage, including text attributes, and return the result in long format.

    Intended for analyses that need the text columns and unmodified outliers. The wide table is written to ``filled``.
    """
    subscribers_df = read_table(spark, data_dir, "subscribers")
    job_dir = get_job_dir(spark, "fill_missing_values", work_dir)
    model = fit_missing_value_model(subscribers_df, limits)
    imputed_df = write_cleaned(subscribers_df, model, Table(spark, f"{job_dir}/filled"))
    entries = [
        (
            text_sql(rule.column_name),
            *((double_sql(None), value) if rule.is_text else (value, "NULL")),
        )
        for rule, value in zip(model.kept_rules, map(name_sql, model.kept))
    ]
    return explode_entries(
        imputed_df,
        [KEY],
        entries,
        "column_name string, number_value double, text_value string",
    )


def outlier_fences(
    spark: SparkSession, data_dir: str, rate: float = FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Report each numeric attribute's outlier fences, its outlier counts, and whether cleaning would apply the fences.

    The fences lie ``rate`` interquartile ranges beyond the quartiles and apply only to attributes without nulls.
    """
    subscribers_df = read_table(spark, data_dir, "subscribers")
    is_complete = (F.col("n_values") > 0) & (F.col("n_null") == 0)
    return fence_statistics(
        subscribers_df, numeric_attributes(subscribers_df), rate
    ).select(
        "column_name",
        "q1",
        "median",
        "q3",
        "fence_low",
        "fence_high",
        "n_below",
        "n_above",
        is_complete.alias("applies"),
    )


def replace_outliers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rate: float = FENCE_IQR_MULTIPLIER,
) -> DataFrame:
    """Run only the outlier stage and return the result in long format, flagging values replaced with the median.

    Attributes with nulls are left unchanged, and those that end up constant are dropped. The wide table is written to
    ``fenced``.
    """
    subscribers_df = read_table(spark, data_dir, "subscribers")
    model, _ = cleaning.fit_outliers(
        subscribers_df, numeric_attributes(subscribers_df), rate
    )
    write_cleaned(
        subscribers_df,
        model,
        Table(spark, f"{get_job_dir(spark, 'replace_outliers', work_dir)}/fenced"),
    )
    entries = [
        (text_sql(rule.column_name), rule.cleaned_sql, rule.outlier_sql)
        for rule in model.kept_rules
    ]
    return explode_entries(
        subscribers_df,
        [KEY, TARGET],
        entries,
        "column_name string, cell_value double, replaced boolean",
    )


def approx_replace_outliers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rate: float = FENCE_IQR_MULTIPLIER,
    rank_error: float = 0.001,
) -> DataFrame:
    """Run the outlier stage with quartiles from a single-pass sketch, and report on each attribute without nulls.

    Only the quartiles are approximate: counts and replacements are exact for the reported fences.
    """
    subscribers_df = read_table(spark, data_dir, "subscribers")
    columns = numeric_attributes(subscribers_df)
    sketches_df = sketch_quantiles(
        subscribers_df, columns, QUARTILES, rank_error
    ).filter("n_values = n_rows")
    quartiles = {
        columns[row.column_no]: Quartiles(*row.estimates)
        for row in sketches_df.collect()
    }
    model, stats_df = cleaning.fit_outliers(subscribers_df, columns, rate, quartiles)
    write_cleaned(
        subscribers_df,
        model,
        Table(
            spark, f"{get_job_dir(spark, 'approx_replace_outliers', work_dir)}/fenced"
        ),
    )
    return stats_df.filter(F.col("median").isNotNull()).select(
        "column_name",
        "n_values",
        "q1",
        "median",
        "q3",
        "fence_low",
        "fence_high",
        (F.col("n_below") + F.col("n_above")).alias("n_replaced"),
        (~F.col("column_name").isin(model.kept)).alias("dropped"),
    )


def collinear_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limit: float = CleaningThresholds.collinearity,
) -> DataFrame:
    """Run only the collinearity stage; report which numeric attributes correlate with an earlier one, and how strongly.

    ``first_match`` is the earliest attribute above the correlation threshold, even if it is itself dropped. The
    table without the collinear columns is written to ``reduced``.
    """
    subscribers_df = read_table(spark, data_dir, "subscribers")
    model = cleaning.fit_collinearity(
        subscribers_df, numeric_attributes(subscribers_df), limit
    )
    write_cleaned(
        subscribers_df,
        model,
        Table(spark, f"{get_job_dir(spark, 'collinear_columns', work_dir)}/reduced"),
    )
    is_collinear = F.col("outcome") == "collinear"
    abs_r_text = F.when(
        is_collinear, F.col("abs_r").cast("decimal(3, 2)").cast("string")
    )
    return model.report(spark).select(
        "column_name",
        is_collinear.alias("dropped"),
        "first_match",
        "abs_r",
        abs_r_text.alias("abs_r_text"),
    )


def cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    limits: CleaningThresholds = CleaningThresholds(),
) -> DataFrame:
    """Report, for each numeric attribute, which cleaning stage drops it (if any) and how many values change.

    The means before and after show how much imputation and outlier replacement shift the retained attributes.
    """
    subscribers_df = read_table(spark, data_dir, "subscribers")
    model = cleaning.fit_cleaning(
        subscribers_df, numeric_attributes(subscribers_df), limits
    )
    return cleaning.audit(subscribers_df, model).select(
        "column_name",
        "outcome",
        "n_filled",
        "n_replaced",
        "first_match",
        "mean_before",
        "mean_after",
    )


def cleaning_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    null_limits: tuple[float, ...] = SWEPT_NULL_LIMITS,
    corr_limits: tuple[float, ...] = SWEPT_CORR_LIMITS,
) -> DataFrame:
    """Report the retained attributes for each pair of null and collinearity thresholds, at the cost of a single fit.

    The thresholds are a judgement call, so this shows how sensitive the training table is to them.
    """
    subscribers_df = read_table(spark, data_dir, "subscribers")
    threshold_grid = [
        CleaningThresholds(null_pct=null_limit, collinearity=corr_limit)
        for null_limit, corr_limit in product(null_limits, corr_limits)
    ]
    models = cleaning.fit_cleaning_variants(
        subscribers_df, numeric_attributes(subscribers_df), threshold_grid
    )
    rows = [
        (
            limits.null_pct,
            limits.collinearity,
            len(model.kept),
            ",".join(model.kept),
            sum(rule.n_null - rule.n_filled for rule in model.kept_rules),
        )
        for limits, model in zip(threshold_grid, models)
    ]
    schema = "null_limit double, corr_limit double, n_columns int, kept_columns string, n_null_cells bigint"
    return create_local_df(spark, rows, schema)
