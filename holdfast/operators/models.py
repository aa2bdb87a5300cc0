"""Fitted classifiers.

Input DataFrames have a unique key and a ``features`` array column. Scoring replaces ``features`` with
``probability`` (of class 1), or with ``probabilities``, an array with one entry per requested model size.
``save`` writes any large artifacts under a directory and returns the JSON metadata that ``load`` needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import double_sql
from holdfast.operators.ensembles import TreeGroup, TreeSequence
from holdfast.operators.forests import predict_forest_probabilities
from holdfast.operators.joins import fits_broadcast
from holdfast.operators.neighbours import nearest_neighbours, predict_knn_probabilities
from holdfast.operators.vectors import (
    VECTOR_COL,
    positive_part,
    replace_features_with_score,
    with_vector,
)
from holdfast.operators.voting import average_tree_votes
from holdfast.schema import KEY, TARGET
from holdfast.session import map_concurrently


@dataclass(frozen=True)
class ConstantModel:
    """Fallback that predicts a constant probability when the training data has a single class or no features."""

    share: float

    def score(self, df: DataFrame, key: str = KEY) -> DataFrame:
        return replace_features_with_score(df, F.lit(self.share).alias("probability"))

    def save(self, model_dir: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, metadata: dict) -> ConstantModel:
        return cls(**metadata)


@dataclass(frozen=True)
class LinearModel:
    weights: Sequence[float]
    intercept: float
    iterations: int = 0
    converged: bool = False

    def margin(self) -> Column:
        terms = (
            f"{double_sql(weight)} * features[{i}]"
            for i, weight in enumerate(self.weights)
        )
        return F.expr(" + ".join([double_sql(self.intercept), *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.margin()))

    def score(self, df: DataFrame, key: str = KEY) -> DataFrame:
        return replace_features_with_score(df, self.probability().alias("probability"))

    def save(self, model_dir: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, metadata: dict) -> LinearModel:
        return cls(**metadata)


def _extract_single_probability(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("probability", F.col("probabilities")[0]).drop(
        "probabilities"
    )


@dataclass(frozen=True)
class ForestModel:
    """Random forest of independently trained tree groups. Predicts the mean probability over all trees."""

    groups: Sequence[TreeGroup]

    def score(self, df: DataFrame, key: str = KEY) -> DataFrame:
        return _extract_single_probability(
            average_tree_votes(
                self.groups, df, [sum(group.getNumTrees for group in self.groups)]
            )
        )

    def importances(self) -> list[float]:
        """Return each feature's impurity decrease, normalised per tree and averaged over all trees."""
        weighted_sum = sum(
            group.featureImportances.toArray() * group.getNumTrees
            for group in self.groups
        )
        return (weighted_sum / (weighted_sum.sum() or 1.0)).tolist()

    def save(self, model_dir: str) -> dict:
        indices = range(len(self.groups))
        map_concurrently(
            SparkSession.active(),
            lambda i: self.groups[i].save(f"{model_dir}/trees-{i}"),
            indices,
        )
        return {"groups": len(self.groups)}

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, metadata: dict) -> ForestModel:
        paths = [f"{model_dir}/trees-{i}" for i in range(metadata["groups"])]
        return cls(map_concurrently(spark, TreeGroup.load, paths))


@dataclass(frozen=True)
class _TreeTable:
    """Base class for ensembles stored as a DataFrame of trees over binned features, with bin edges in ``borders``."""

    trees: DataFrame
    borders: Sequence[Sequence[float]]
    n_trees: int

    def score_sizes(self, df: DataFrame, sizes: Sequence[int]) -> DataFrame:
        return predict_forest_probabilities(
            self.trees, self.borders, df.drop(VECTOR_COL), sizes
        )

    def score(self, df: DataFrame, key: str = KEY) -> DataFrame:
        return _extract_single_probability(self.score_sizes(df, [self.n_trees]))

    def save(self, model_dir: str) -> dict:
        self.trees.write.parquet(f"{model_dir}/trees")
        return {"borders": self.borders, "n_trees": self.n_trees}

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, metadata: dict) -> Self:
        return cls(spark.read.parquet(f"{model_dir}/trees"), **metadata)


@dataclass(frozen=True)
class BinnedForestModel(_TreeTable):
    """Random forest over binned features. Predicts the mean probability over all trees."""

    def importances(self) -> list[float]:
        """Return each feature's impurity decrease, normalised per tree and averaged over all trees."""
        gains_by_tree = (
            np.array(row.gains)
            for row in sorted(self.trees.select("tree_no", "gains").collect())
        )
        total_importances = sum(gains / (gains.sum() or 1.0) for gains in gains_by_tree)
        return (total_importances / (total_importances.sum() or 1.0)).tolist()


@dataclass(frozen=True)
class BoostedModel:
    ensemble: TreeSequence

    def score_sizes(self, df: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Compute staged ``probabilities`` from the first n trees, for each n in ``sizes``."""
        scored_df = with_vector(df)
        stage_cols = [f"_after_{size}" for size in sizes]
        for size, stage_col in zip(sizes, stage_cols):
            model = (
                self.ensemble.first(size)
                .setFeaturesCol(VECTOR_COL)
                .setProbabilityCol(stage_col)
            )
            scored_df = (
                model.setRawPredictionCol("").setPredictionCol("").transform(scored_df)
            )
        return replace_features_with_score(
            scored_df, F.array(*map(positive_part, stage_cols)).alias("probabilities")
        ).drop(*stage_cols)

    def score(self, df: DataFrame, key: str = KEY) -> DataFrame:
        return _extract_single_probability(
            self.score_sizes(df, [self.ensemble.getNumTrees])
        )

    def save(self, model_dir: str) -> dict:
        self.ensemble.save(f"{model_dir}/trees")
        return {}

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, metadata: dict) -> BoostedModel:
        return cls(TreeSequence.load(f"{model_dir}/trees"))


@dataclass(frozen=True)
class BinnedBoostedModel(_TreeTable):
    """Gradient-boosted trees over binned features. The tree outputs sum to half the log odds."""

    def score_sizes(self, df: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Compute staged ``probabilities`` from the first n trees, for each n in ``sizes``."""
        margins = (F.col("probabilities")[i] * size for i, size in enumerate(sizes))
        means_df = super().score_sizes(df, sizes)
        return means_df.withColumn(
            "probabilities",
            F.array(*(1 / (1 + F.exp(-2 * margin)) for margin in margins)),
        )


def neighbour_churn_rate(neighbours: Column) -> Column:
    return F.aggregate(
        neighbours, F.lit(0), lambda acc, neighbour: acc + neighbour["label"]
    ) / F.size(neighbours)


@dataclass(frozen=True)
class NeighbourModel:
    """k-nearest neighbours classifier. Predicts the churn rate among the ``k`` nearest training points."""

    points: DataFrame
    k: int

    def score_sizes(
        self, df: DataFrame, sizes: Sequence[int], key: str = KEY
    ) -> DataFrame:
        """Score in one pass if the points are small enough to broadcast; otherwise use a partitioned search."""
        if fits_broadcast(self.points):
            return predict_knn_probabilities(df, self.points, sizes)
        neighbours_df = nearest_neighbours(
            df.select(F.col(key).alias("query_id"), "features"), self.points, max(sizes)
        )
        churn_rates = F.array(
            *(neighbour_churn_rate(F.slice("neighbours", 1, size)) for size in sizes)
        )
        scores_df = neighbours_df.select(
            F.col("query_id").alias(key), churn_rates.alias("probabilities")
        )
        return df.drop("features").join(scores_df, key)

    def score(self, df: DataFrame, key: str = KEY) -> DataFrame:
        return _extract_single_probability(self.score_sizes(df, [self.k], key))

    def save(self, model_dir: str) -> dict:
        self.points.write.parquet(f"{model_dir}/points")
        return {"k": self.k}

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, metadata: dict
    ) -> NeighbourModel:
        return cls(spark.read.parquet(f"{model_dir}/points"), metadata["k"])


def as_points(df: DataFrame) -> DataFrame:
    return df.select(
        F.col(KEY).alias("point_id"), "features", F.col(TARGET).alias("label")
    )


Model = (
    ConstantModel
    | LinearModel
    | ForestModel
    | BinnedForestModel
    | BoostedModel
    | BinnedBoostedModel
    | NeighbourModel
)
MODEL_KINDS = {model_cls.__name__: model_cls for model_cls in Model.__args__}
