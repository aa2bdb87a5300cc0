"""Backtest scheduled retraining on historical run dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import utc_day
from holdfast.operators.classifiers import RandomForest
from holdfast.operators.cleaning import CleaningThresholds, CleaningModel
from holdfast.operators.latest import deduplicate_updates
from holdfast.operators.merging import to_customer_versions, merge_customers
from holdfast.operators.recipes import ChurnModel
from holdfast.operators.reshape import create_local_df
from holdfast.plans.training import fit_cleaned_forest, holdout_metrics
from holdfast.schema import KEY, TARGET, metric_fields, numeric_attributes
from holdfast.session import checkpoint_df, map_concurrently
from holdfast.sources.inputs import read_table

RUN_DATES = ("2025-03-01", "2025-03-16", "2025-03-31", "2025-04-15")

_SCHEMA = (
    f"run_date date, n_train bigint, n_test bigint, feature_columns string, {metric_fields('test')}, "
    "first_model_roc_auc double"
)


@dataclass(frozen=True)
class _FittedPipeline:
    rules: CleaningModel
    model: ChurnModel

    def measure(self, updates_df: DataFrame) -> dict[str, float | None]:
        cleaned_df = self.rules.transform(updates_df, [KEY, TARGET])
        return holdout_metrics(
            self.model, cleaned_df.withColumn("data_split", F.lit("test"))
        )


def backtest_retraining(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[str, ...] = RUN_DATES,
    limits: CleaningThresholds = CleaningThresholds(),
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Measure the benefit of retraining by comparing each run date's model with the first one on subsequent snapshots.

    Run dates start at midnight UTC. The cleaning rules and forest are fitted on the labelled customers as of the
    run date, and evaluated on the labelled snapshots between that date and the next.
    """
    cutoff_dates = sorted(set(map(date.fromisoformat, run_dates)))
    subscribers_df = read_table(spark, data_dir, "subscribers")
    attributes = numeric_attributes(subscribers_df)
    snapshot_date = utc_day("snapshot_at")
    raw_updates_df = read_table(spark, data_dir, "subscriber_updates").dropna(
        subset=["snapshot_at", KEY]
    )
    updates_df = checkpoint_df(
        deduplicate_updates(raw_updates_df, ["snapshot_at", KEY, TARGET, *attributes])
    )

    def fit_as_of(cutoff: date) -> _FittedPipeline:
        versions_df = to_customer_versions(subscribers_df, attributes).union(
            to_customer_versions(updates_df.filter(snapshot_date < cutoff), attributes)
        )
        customers_df = checkpoint_df(merge_customers(versions_df).dropna(subset=TARGET))
        return _FittedPipeline(*fit_cleaned_forest(customers_df, limits, forest))

    def evaluate_run(index: int) -> tuple:
        test_df = updates_df.dropna(subset=TARGET).filter(
            snapshot_date >= cutoff_dates[index]
        )
        if index + 1 < len(cutoff_dates):
            test_df = test_df.filter(snapshot_date < cutoff_dates[index + 1])
        pipeline = pipelines[index]
        metrics = pipeline.measure(test_df)
        baseline_metrics = pipelines[0].measure(test_df) if index else metrics
        row_counts = pipeline.model.n_fit_rows, test_df.count()
        return (
            cutoff_dates[index],
            *row_counts,
            ",".join(pipeline.rules.kept),
            *metrics.values(),
            baseline_metrics["test_roc_auc"],
        )

    pipelines = map_concurrently(spark, fit_as_of, cutoff_dates, forest.concurrent_fits)
    return create_local_df(
        spark,
        map_concurrently(
            spark, evaluate_run, range(len(cutoff_dates)), forest.concurrent_fits
        ),
        _SCHEMA,
    )
