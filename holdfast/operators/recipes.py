"""Combine a feature chain and a classifier into one model, with fitting, cross-validation and persistence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.classifiers import Classifier, build_training_set
from holdfast.operators.features import FeatureChain, fit_feature_chains
from holdfast.operators.models import MODEL_KINDS, Model
from holdfast.operators.splitting import FOLDS
from holdfast.schema import KEY, TARGET
from holdfast.session import checkpoint_df, map_concurrently
from holdfast.sources import files
from holdfast.sources.outputs import VersionStore


@dataclass(frozen=True)
class ChurnModel:
    """A fitted feature chain and classifier.

    ``notes`` is JSON metadata saved in the same commit, such as the cleaning rules the model expects.
    """

    chain: FeatureChain
    model: Model
    n_fit_rows: int
    notes: Any = None

    def with_notes(self, notes: Any) -> ChurnModel:
        return replace(self, notes=notes)

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the churn ``probability``. ``keep[0]`` must be a unique bigint column."""
        return self.model.score(self.chain.transform(df, keep), keep[0]).select(
            *keep, "probability"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        def write_model(version_dir: str) -> None:
            metadata = {
                "kind": type(self.model).__name__,
                "model": self.model.save(version_dir),
                "chain": self.chain.to_json(),
                "n_fit_rows": self.n_fit_rows,
                "notes": self.notes,
            }
            files.write_json(spark, f"{version_dir}/model.json", metadata)

        VersionStore(spark, path).publish(write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        version_dir = VersionStore(spark, path).folders()[-1]
        metadata = files.read_json(spark, f"{version_dir}/model.json")
        model = MODEL_KINDS[metadata["kind"]].load(
            spark, version_dir, metadata["model"]
        )
        return cls(
            FeatureChain.from_json(metadata["chain"]),
            model,
            metadata.get("n_fit_rows", 0),
            metadata["notes"],
        )


@dataclass(frozen=True)
class Recipe:
    """Configuration for training a classifier on the ``k_best`` features derived from ``numeric`` and ``text``.

    If ``k_best`` is None, the scaled numeric columns are used. ``max_fit_rows`` caps the training rows of an
    instance-based classifier. Features are always fitted on all rows.
    """

    classifier: Classifier
    numeric: Sequence[str]
    k_best: int | None = None
    text: Sequence[str] = ()
    max_fit_rows: int | None = None

    def fit_chains(
        self, df: DataFrame, subsets: Sequence[Column] = ()
    ) -> list[FeatureChain]:
        return fit_feature_chains(df, self.numeric, self.k_best, subsets, self.text)

    def fit_on_chain(self, df: DataFrame, chain: FeatureChain) -> ChurnModel:
        train_set = build_training_set(
            chain.transform(df, [KEY, TARGET]), len(chain.features)
        )
        train_set = self.classifier.learns_from(train_set, self.max_fit_rows)
        return ChurnModel(chain, self.classifier.fit(train_set), train_set.n_rows)

    def fit(self, df: DataFrame) -> ChurnModel:
        return self.fit_on_chain(df, self.fit_chains(df)[0])


def training_fold_filters(folds: int) -> list[Column]:
    """Return one filter per fold that selects the other folds. Rows with a null ``fold_no`` match no filter."""
    return [F.col("fold_no") != fold for fold in range(folds)]


def _score_fold(
    df: DataFrame, recipe: Recipe, chain: FeatureChain, fold: int
) -> DataFrame:
    features_df = checkpoint_df(
        chain.transform(
            df.filter(F.col("fold_no").isNotNull()), [KEY, TARGET, "fold_no"]
        )
    )
    is_holdout = F.col("fold_no") == fold
    classifier = recipe.classifier
    train_set = classifier.learns_from(
        build_training_set(features_df.filter(~is_holdout), len(chain.features)),
        recipe.max_fit_rows,
    )
    return checkpoint_df(
        classifier.score_variants(train_set, features_df, [classifier]).select(
            KEY,
            TARGET,
            F.when(is_holdout, "holdout").otherwise("train").alias("data_split"),
            F.lit(fold).alias("fold_no"),
            F.col("probabilities")[0].alias("score"),
        )
    )


def cross_validate(
    df: DataFrame, recipe: Recipe, chains: Sequence[FeatureChain]
) -> DataFrame:
    """For each fold, fit a model on the training split only, then score both the training and holdout splits.

    ``chains`` are the recipe's feature chains fitted on ``training_fold_filters``. Returns the key, target,
    ``data_split`` ('train' or 'holdout'), ``fold_no`` and ``score``. Folds are fitted concurrently.
    """

    def run_fold(fold: int) -> DataFrame:
        return _score_fold(df, recipe, chains[fold], fold)

    parallelism = (
        recipe.classifier.concurrent_fits if recipe.classifier.memorises else FOLDS
    )
    return reduce(
        DataFrame.union,
        map_concurrently(df.sparkSession, run_fold, range(len(chains)), parallelism),
    )
