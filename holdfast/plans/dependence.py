"""Measures of association between attributes and churn, and between pairs of attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import association
from holdfast.operators.correlation import correlation_table
from holdfast.schema import numeric_attributes, text_attributes
from holdfast.sources.inputs import read_table


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric attribute's Pearson correlation with churn, or null if either is constant.

    Missing values are excluded per attribute. Cleaning retains an attribute with missing values only if its
    correlation is strong enough.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    correlations = association.target_correlations(
        subscribers, numeric_attributes(subscribers)
    )
    return correlations.select("column_name", "n_pairs", "r")


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric attribute's ANOVA F-score against churn.

    F is the ratio of between-class to within-class variance. Feature selection ranks by it.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return association.anova_scores(subscribers, numeric_attributes(subscribers))


def churn_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each text attribute against churn, including the expected counts under independence.

    When ``chi_square_tests`` finds an attribute significant, this shows which levels drive the result.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return association.crosstabs(subscribers, text_attributes(subscribers))


def chi_square_tests(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Test each text attribute for independence from churn and rank the results by p-value.

    Cleaning retains a text attribute with missing values only if its result is significant. Yates's correction is
    applied to 2x2 tables.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return association.ranked_independence_tests(
        subscribers, text_attributes(subscribers), alpha=alpha
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric attributes over pairwise-complete rows.

    This identifies highly correlated columns, of which cleaning retains the first.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return correlation_table(subscribers, numeric_attributes(subscribers))
