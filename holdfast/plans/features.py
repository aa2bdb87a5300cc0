"""Standalone jobs for data splitting, scaling, encoding and feature selection."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import text_at
from holdfast.operators import encoding
from holdfast.operators.features import (
    Feature,
    FeatureChain,
    fit_feature_chains,
    fit_scalers,
    interaction_terms,
    interactions,
)
from holdfast.operators.latest import deduplicate_updates
from holdfast.operators.recipes import training_fold_filters
from holdfast.operators.reshape import create_local_df, to_long_format
from holdfast.operators.splitting import (
    FOLDS,
    SEED,
    TEST_SIZE,
    assign_folds,
    assign_holdout,
)
from holdfast.schema import KEY, TARGET, categorical_attributes, numeric_attributes
from holdfast.session import map_concurrently, get_job_dir
from holdfast.sources.inputs import read_table
from holdfast.sources.outputs import JsonDocument, Table

_RANKING_SCHEMA = "feature_rank int, feature_name string, f_score double"


def _feature_ranking_rows(chain: FeatureChain) -> list[tuple]:
    return [
        (rank, feature.name, feature.f_score)
        for rank, feature in enumerate(chain.features, 1)
    ]


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write train and test tables exactly stratified by churn, and return each customer's split assignment.

    The assignment is pseudo-random but depends only on the IDs, labels and seed, so it is reproducible across
    runs.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    job_dir = get_job_dir(spark, "stratified_split", work_dir)
    split_df = assign_holdout(subscribers, test_size, seed)

    def write_split(split_name: str) -> None:
        Table(spark, f"{job_dir}/{split_name}").replace(
            split_df.filter(F.col("data_split") == split_name).drop(
                "data_split", "fold_no"
            )
        )

    map_concurrently(spark, write_split, ("train", "test"))
    return split_df.select(KEY, TARGET, "data_split")


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Assign each customer to a stratified cross-validation fold, without random shuffling.

    Each class is sorted by ID and split into folds whose sizes differ by at most one.
    """
    return assign_folds(
        read_table(spark, data_dir, "subscribers").select(KEY, TARGET), folds
    )


def robust_scale_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Scale subscriber updates by the customer table's median and IQR, and return them in long format.

    The scaler is not fitted on the updates and does not clip values, so drift stays visible. Missing values stay null.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    columns = numeric_attributes(subscribers)
    [scaler] = fit_scalers(subscribers, columns)
    JsonDocument(
        spark, f"{get_job_dir(spark, 'robust_scale_updates', work_dir)}/scaler"
    ).write(asdict(scaler))
    updates = deduplicate_updates(
        read_table(spark, data_dir, "subscriber_updates"), columns
    )
    return to_long_format(
        scaler.transform(updates, columns, ["update_id"]), ["update_id"], "scaled_value"
    )


def interaction_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each customer's numeric attributes followed by their pairwise products, and save the names in order.

    The products let a model capture interaction effects. A product is null if either factor is missing.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    columns = numeric_attributes(subscribers)
    feature_names = [Feature(term).name for term in interaction_terms(columns)]
    JsonDocument(
        spark, f"{get_job_dir(spark, 'interaction_features', work_dir)}/feature_names"
    ).write(feature_names)
    return interactions(subscribers, columns, [KEY])


def one_hot_encode_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """One-hot encode subscriber updates in sparse form using the customer table's levels; unseen values set no indicator.

    Null is its own level if it occurs in the customer table. The levels and their indices are saved as ``levels``.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    columns = categorical_attributes(subscribers)
    levels_table = Table(
        spark, f"{get_job_dir(spark, 'one_hot_encode_updates', work_dir)}/levels"
    )
    levels_table.replace(encoding.fit_levels(subscribers, columns))
    updates = deduplicate_updates(
        read_table(spark, data_dir, "subscriber_updates"), columns
    )
    return encoding.one_hot(updates, "update_id", columns, levels_table.read())


def select_top_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Select the top ``k`` scaled attributes and pairwise products by ANOVA F-score against churn.

    The grid search trains on these features. Constant candidates rank last, and ties are broken in favor of the
    later candidate.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    [chain] = fit_feature_chains(subscribers, numeric_attributes(subscribers), k)
    return create_local_df(spark, _feature_ranking_rows(chain), _RANKING_SCHEMA)


def selected_feature_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Build each customer's model input from the top ``k`` one-hot, scaled and interaction features.

    The fitted feature chain is saved as ``chain`` so the same transformations can be applied to new rows.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    numeric_cols = numeric_attributes(subscribers)
    categorical_cols = categorical_attributes(subscribers)
    [chain] = fit_feature_chains(subscribers, numeric_cols, k, text=categorical_cols)
    JsonDocument(
        spark, f"{get_job_dir(spark, 'selected_feature_matrix', work_dir)}/chain"
    ).write(chain.to_json())
    return (
        chain.transform(subscribers, [KEY])
        .select(KEY, F.posexplode("features").alias("position", "feature_value"))
        .select(
            KEY, text_at(chain.names, "position").alias("feature_name"), "feature_value"
        )
    )


def fold_feature_selection(
    spark: SparkSession, data_dir: str, k: int = 10, folds: int = FOLDS
) -> DataFrame:
    """Select the top ``k`` features with each fold held out in turn, to assess feature selection stability.

    As in cross-validation, scaling and F-scores are computed from the training folds only.
    """
    folds_df = assign_folds(read_table(spark, data_dir, "subscribers"), folds)
    chains = fit_feature_chains(
        folds_df, numeric_attributes(folds_df), k, training_fold_filters(folds)
    )
    rows = [
        (fold, *ranking_row)
        for fold, chain in enumerate(chains)
        for ranking_row in _feature_ranking_rows(chain)
    ]
    return create_local_df(spark, rows, f"fold_no int, {_RANKING_SCHEMA}")
