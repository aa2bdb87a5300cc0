"""K-nearest neighbours (k-NN) classification on a small set of scaled features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.features import fit_feature_chains
from holdfast.operators.latest import deduplicate_updates
from holdfast.operators.metrics import all_metrics, predicted_class
from holdfast.operators.models import NeighbourModel, as_points, neighbour_churn_rate
from holdfast.operators.neighbours import (
    nearest_neighbours,
    approximate_nearest_neighbours,
)
from holdfast.operators.recipes import training_fold_filters
from holdfast.operators.splitting import assign_folds
from holdfast.schema import CORE_FEATURES, KEY, TARGET
from holdfast.session import checkpoint_df, map_concurrently
from holdfast.sources.inputs import read_table

COMPARED_SIZES = (5, 7, 9)


def _load_queries_and_points(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    subscribers = read_table(spark, data_dir, "subscribers")
    [chain] = fit_feature_chains(subscribers, features, None)
    updates = deduplicate_updates(
        read_table(spark, data_dir, "subscriber_updates"), features
    )
    queries = chain.transform(updates, ["update_id"]).withColumnRenamed(
        "update_id", "query_id"
    )
    return queries, as_points(chain.transform(subscribers, [KEY, TARGET]))


def knn_classify_updates(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = CORE_FEATURES,
    k: int = 5,
) -> DataFrame:
    """Classify each new snapshot by majority vote of its ``k`` exact nearest neighbours in the customer table.

    The result includes the neighbour IDs, nearest first, so that each prediction can be explained.
    """
    scores = nearest_neighbours(
        *_load_queries_and_points(spark, data_dir, features), k
    ).select(
        F.col("query_id").alias("update_id"),
        F.col("neighbours.point_id").alias("neighbour_ids"),
        neighbour_churn_rate(F.col("neighbours")).alias("probability"),
    )
    return scores.select("*", predicted_class())


def approx_nearest_customers(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = CORE_FEATURES,
    k: int = 5,
    reach: float = 0.7,
    true_share: float = 0.9,
) -> DataFrame:
    """Find each snapshot's approximate ``k`` nearest customers, pruning cells that are unlikely to contain one.

    Reported distances are exact. A lower ``reach`` trades recall for speed; at 1 the search is exact. ``reach`` is
    increased until at least ``true_share`` of the neighbours in a sample are within the exact k-th nearest distance.
    """
    return (
        approximate_nearest_neighbours(
            *_load_queries_and_points(spark, data_dir, features), k, reach, true_share
        )
        .select(
            F.col("query_id").alias("update_id"),
            F.posexplode("neighbours").alias("position", "neighbour"),
        )
        .select(
            "update_id",
            (F.col("position") + 1).alias("neighbour_rank"),
            F.col("neighbour.point_id").alias("neighbour_id"),
            "neighbour.distance",
        )
    )


def knn_choose_k(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = CORE_FEATURES,
    sizes: tuple[int, ...] = COMPARED_SIZES,
    folds: int = 2,
) -> DataFrame:
    """Cross-validate k-NN for each k in ``sizes``, using one neighbour search per fold.

    A small k overfits and a large k underfits; the holdout metrics show the trade-off.
    """
    subscribers = assign_folds(read_table(spark, data_dir, "subscribers"), folds)
    train_filters = training_fold_filters(folds)
    chains = fit_feature_chains(subscribers, features, None, train_filters)

    def score_fold(fold: int) -> DataFrame:
        features_df = chains[fold].transform(subscribers, [KEY, TARGET, "fold_no"])
        model = NeighbourModel(
            as_points(features_df.filter(train_filters[fold])), max(sizes)
        )
        return checkpoint_df(
            model.score_sizes(features_df.filter(~train_filters[fold]), sizes)
        )

    scores = (
        reduce(DataFrame.union, map_concurrently(spark, score_fold, range(folds)))
        .select(
            "fold_no", TARGET, F.posexplode("probabilities").alias("size_no", "score")
        )
        .withColumn("k", F.lit(list(sizes))[F.col("size_no")])
    )
    fold_metrics = all_metrics(scores, ["k", "fold_no"])
    return fold_metrics.select(
        "k", "fold_no", "accuracy", "precision", "recall", "f1", "roc_auc"
    )
