"""Data profiling of the raw customer table, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import utc_day
from holdfast.operators import charts, profile, sketches
from holdfast.operators.encoding import find_out_of_domain_values
from holdfast.operators.latest import deduplicate_updates
from holdfast.schema import (
    all_attributes,
    categorical_attributes,
    numeric_attributes,
    text_attributes,
)
from holdfast.sources.inputs import read_table

REPORTED_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def preview_subscribers(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return all columns for the customers with the smallest IDs."""
    return profile.first_rows(read_table(spark, data_dir, "subscribers"), rows)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, non-null count and percentage of missing values.

    Cleaning decisions use these percentages. NaN and infinities count as missing; empty strings do not.
    """
    return profile.null_counts(read_table(spark, data_dir, "subscribers"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric attribute.

    Uses the sample standard deviation. Quartiles are interpolated linearly between adjacent values.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return profile.numeric_summary(subscribers, numeric_attributes(subscribers))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, min, max and mode of each text attribute.

    Values that differ in case, whitespace or Unicode form are counted separately to expose inconsistencies.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return profile.text_summary(subscribers, text_attributes(subscribers))


def churn_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of retained and churned customers.

    The proportion of the majority class is the baseline accuracy for a model.
    """
    return profile.class_shares(read_table(spark, data_dir, "subscribers"))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attributes that carry no information because every customer has the same value.

    A column with one distinct value plus nulls still distinguishes customers, so it is ``single_valued`` but not
    constant.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return profile.detect_constant_columns(subscribers, all_attributes(subscribers))


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute equal-width histograms of all numeric attributes for plotting.

    Empty bins are included, the maximum falls in the last bin, and a constant attribute has a single bin.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return profile.histograms(subscribers, numeric_attributes(subscribers), bins)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each numeric attribute that has values.

    A whisker ends at the farthest value within 1.5 interquartile ranges (IQR) of the box.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    statistics = profile.fence_statistics(
        subscribers, numeric_attributes(subscribers), profile.WHISKER_IQR_MULTIPLIER
    )
    return statistics.filter("n_values > 0").select(
        "column_name",
        "n_values",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    )


def extreme_values(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most extreme box plot outliers of each numeric attribute, with their customer IDs.

    Inspect these records to decide whether a long tail is real or caused by sentinel values.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return profile.farthest_outliers(subscribers, numeric_attributes(subscribers), top)


def area_column_profiles(
    spark: SparkSession, data_dir: str, group: str = "service_area"
) -> DataFrame:
    """Compute each numeric attribute's null rate, quartiles, outlier count and churn correlation per service area.

    Cleaning uses global thresholds; this report shows the areas where they fit poorly. Customers with a null
    area form a separate group.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return profile.group_profiles(subscribers, group, numeric_attributes(subscribers))


def approx_quantiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: tuple[float, ...] = REPORTED_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of each numeric attribute to within ``rank_error`` in a single scan.

    Exact quantiles take two to four scans, so prefer this for quick profiling of a very large table.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return sketches.estimate_quantiles(
        subscribers, numeric_attributes(subscribers), probabilities, rank_error
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality in a single scan; counts are exact near the chart selection thresholds."""
    subscribers = read_table(spark, data_dir, "subscribers")
    n = F.col("n_distinct")
    size_class = (
        F.when(n <= charts.LOW_CARDINALITY_LIMIT, "few")
        .when(n <= charts.MEDIUM_CARDINALITY_LIMIT, "some")
        .otherwise("many")
    )
    return sketches.estimate_distinct_counts(
        subscribers, subscribers.columns
    ).withColumn("size_class", size_class)


def update_fit_check(
    spark: SparkSession, data_dir: str, rate: float = profile.FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Count snapshots outside the customer table's IQR fences or known categories, per day and attribute.

    These indicate data drift and a need to refit. Snapshots are deduplicated and grouped by the UTC date of
    ``snapshot_at``.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    numeric_cols = numeric_attributes(subscribers)
    categorical_cols = categorical_attributes(subscribers)
    raw_updates = read_table(spark, data_dir, "subscriber_updates").withColumn(
        "snapshot_day", utc_day("snapshot_at")
    )
    updates = deduplicate_updates(
        raw_updates.filter("snapshot_at IS NOT NULL"),
        ["snapshot_day", *numeric_cols, *categorical_cols],
    )
    return find_out_of_domain_values(
        subscribers, updates, "snapshot_day", numeric_cols, categorical_cols, rate
    )
