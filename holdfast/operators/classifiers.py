"""Four classifier families with conventional hyperparameter names, built on MLlib, ``forests`` and ``boosting``.

Some hyperparameters only extend a fit with more trees, iterations or neighbours. To search over them,
``score_variants`` fits once at the largest values and derives the smaller variants from that model.

Deep trees and KNN memorise their training data, so their model size grows with the table. Callers can cap
the training rows for these two with ``max_fit_rows``. All other models are trained on every row.
"""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.association import class_sizes
from holdfast.operators.boosting import DEEPEST_BOOSTED_TREE, boost_trees
from holdfast.operators.ensembles import (
    TreeGroup,
    TreeGroupEstimator,
    TreeSequenceEstimator,
)
from holdfast.operators.forests import compute_bin_edges, grow_trees
from holdfast.operators.models import (
    BinnedBoostedModel,
    BinnedForestModel,
    BoostedModel,
    ConstantModel,
    ForestModel,
    LinearModel,
    Model,
    NeighbourModel,
    as_points,
)
from holdfast.operators.newton import converge
from holdfast.operators.splitting import SEED, stratified_sample
from holdfast.operators.trees import TreeSettings
from holdfast.operators.vectors import (
    VECTOR_COL,
    replace_features_with_score,
    with_vector,
)
from holdfast.operators.voting import average_tree_votes
from holdfast.schema import KEY, TARGET
from holdfast.session import checkpoint_df, map_concurrently

# Each tree-fitting task builds and shuffles histograms for all active nodes, so fewer, larger tasks are faster.
# The shuffle uses one reducer per task, so the task count is capped at MAX_TASKS and partitions grow instead.
ROWS_PER_TASK = 100_000
MAX_TASKS = 16_384
# MLlib stores a few values per row and tree during training. Fitting a forest in groups bounds that memory
# and lets groups run concurrently when a single group has too few tasks to saturate the cluster.
TREES_PER_GROUP = 64
DEEPEST_TREE = 30
# Up to this depth, tree size is bounded by depth; beyond it, only by the number of training rows.
BOUNDED_DEPTH = 12
MAX_FIT_ROWS = 100_000
# MLlib fits trees up to this row count. Above it MLlib is too slow, so ``forests`` and ``boosting`` are used.
SMALL_FOREST_ROWS = 10_000

_LEVELS_PER_CHECKPOINT = 12
_ROWS_PER_VOTING_TASK = 12_000
_MLLIB_COLUMNS = {"featuresCol": VECTOR_COL, "labelCol": TARGET}


@dataclass(frozen=True)
class TrainingSet:
    """Training data. ``rows`` holds the key, target and features, and may be scanned multiple times."""

    rows: DataFrame
    n_stayed: int
    n_churned: int
    width: int
    n_tasks: int
    _lock: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    @cached_property
    def _laid_out(self) -> DataFrame:
        return checkpoint_df(
            with_vector(
                self.rows.repartition(self.n_tasks, KEY).sortWithinPartitions(KEY)
            )
        )

    @property
    def frame(self) -> DataFrame:
        """The training rows, partitioned and sorted by key on first access.

        MLlib samples per partition, so deterministic partitioning makes fits reproducible. The result is also
        checkpointed: a fit can run thousands of small jobs, each of which would otherwise carry the full lineage.
        """
        with self._lock:
            return self._laid_out

    @property
    def n_rows(self) -> int:
        return self.n_stayed + self.n_churned

    @property
    def learnable(self) -> bool:
        return bool(self.n_stayed and self.n_churned and self.width)

    def at_most(self, max_rows: int | None) -> TrainingSet:
        """Return this training set if it is within ``max_rows``, otherwise a seeded stratified sample."""
        if max_rows is None or self.n_rows <= max_rows:
            return self
        return build_training_set(
            stratified_sample(self.frame, max_rows / self.n_rows), self.width
        )

    def prior(self) -> ConstantModel:
        return ConstantModel(self.n_churned / self.n_rows if self.n_rows else 0.5)


def build_training_set(df: DataFrame, n_features: int) -> TrainingSet:
    n_stayed, n_churned = class_sizes(df)
    n_tasks = min(max(1, math.ceil((n_stayed + n_churned) / ROWS_PER_TASK)), MAX_TASKS)
    return TrainingSet(
        df.select(KEY, TARGET, "features"), n_stayed, n_churned, n_features, n_tasks
    )


class Classifier(ABC):
    """Hyperparameters for one classifier family. Subclasses are frozen dataclasses, so they compare by value."""

    family: ClassVar[str]
    parsers: ClassVar[Mapping]
    concurrent_fits: ClassVar[int] = 8

    @property
    def memorises(self) -> bool:
        """Whether the fitted model's size grows with the number of training rows."""
        return False

    def learns_from(
        self, training: TrainingSet, max_fit_rows: int | None
    ) -> TrainingSet:
        return training.at_most(max_fit_rows) if self.memorises else training

    def canonical(self, n_features: int) -> Self:
        """Normalise the hyperparameters so that equivalent configurations for ``n_features`` compare equal."""
        return self

    @abstractmethod
    def shared_fit(self, n_features: int) -> Self:
        """Return a grouping key for the variants that can share one fit on ``n_features`` features."""

    def fit(self, training: TrainingSet) -> Model:
        return self._fit(training) if training.learnable else training.prior()

    def score_variants(
        self, training: TrainingSet, df: DataFrame, variants: Sequence[Self]
    ) -> DataFrame:
        """Fit once and score ``df`` with one ``probabilities`` entry per variant. May scan ``df`` multiple times."""
        if training.learnable:
            return self._score_variants(
                training,
                df,
                [variant.canonical(training.width) for variant in variants],
            )
        return replace_features_with_score(
            df, F.lit([training.prior().share] * len(variants)).alias("probabilities")
        )

    @abstractmethod
    def _fit(self, training: TrainingSet) -> Model: ...

    @abstractmethod
    def _score_variants(
        self, training: TrainingSet, df: DataFrame, variants: Sequence[Self]
    ) -> DataFrame: ...


@dataclass(frozen=True)
class Logistic(Classifier):
    """L2-regularised logistic regression. Minimises ``||w||^2 / 2 + C * sum(log loss)``; the intercept is unpenalised.

    Set ``exact`` when the weights will be reported or reused; the fit is then refined to the optimum.
    """

    family: ClassVar = "Logistic Regression"
    parsers: ClassVar = {"C": float, "max_iter": int}

    C: float = 1.0
    max_iter: int = 1024
    exact: bool = False

    def shared_fit(self, n_features: int) -> Self:
        return replace(self, max_iter=1)

    def _fit(self, training: TrainingSet) -> LinearModel:
        # MLlib averages the loss, so dividing the objective by C * n gives the equivalent regParam.
        mllib_model = LogisticRegression(
            regParam=1 / (self.C * training.n_rows),
            standardization=False,
            maxIter=self.max_iter,
            family="binomial",
            **_MLLIB_COLUMNS,
        ).fit(training.frame)
        weights = mllib_model.coefficients.toArray().tolist()
        iterations = mllib_model.summary.totalIterations
        model = LinearModel(
            weights, mllib_model.intercept, iterations, iterations < self.max_iter
        )
        return (
            converge(training.frame, model, self.C, self.max_iter)
            if self.exact
            else model
        )

    def _score_variants(
        self, training: TrainingSet, df: DataFrame, variants: Sequence[Self]
    ) -> DataFrame:
        full_model = max(variants, key=lambda variant: variant.max_iter)._fit(training)
        models = [
            (
                full_model
                if full_model.iterations <= variant.max_iter
                else variant._fit(training)
            )
            for variant in variants
        ]
        return replace_features_with_score(
            df,
            F.array(*(model.probability() for model in models)).alias("probabilities"),
        )


@dataclass(frozen=True)
class RandomForest(Classifier):
    """A random forest. ``max_features`` is 'sqrt', 'log2' or a count; ``max_depth=None`` uses MLlib's maximum."""

    family: ClassVar = "Random Forest"
    parsers: ClassVar = {
        "criterion": str,
        "max_depth": lambda value: None if value == "None" else int(value),
        "max_features": lambda value: (
            value if value in ("sqrt", "log2") else int(value)
        ),
        "n_estimators": int,
    }
    concurrent_fits: ClassVar = 3

    criterion: str = "gini"
    max_depth: int | None = 10
    max_features: str | int = "sqrt"
    n_estimators: int = 512
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.criterion not in ("gini", "entropy", "log_loss"):
            raise ValueError(f"unknown criterion {self.criterion!r}")
        if self.max_depth is not None and not 1 <= self.max_depth <= DEEPEST_TREE:
            raise ValueError(
                f"max_depth must be from 1 to {DEEPEST_TREE}, or None for {DEEPEST_TREE}"
            )

    @property
    def memorises(self) -> bool:
        return (self.max_depth or DEEPEST_TREE) > BOUNDED_DEPTH

    def canonical(self, n_features: int) -> Self:
        """Map 'log_loss' to the equivalent 'entropy' and round the feature count down (MLlib would round up)."""
        subset_sizes = {
            "sqrt": math.isqrt(n_features),
            "log2": n_features.bit_length() - 1,
        }
        return replace(
            self,
            criterion="gini" if self.criterion == "gini" else "entropy",
            max_depth=self.max_depth or DEEPEST_TREE,
            max_features=max(1, subset_sizes.get(self.max_features, self.max_features)),
        )

    def shared_fit(self, n_features: int) -> Self:
        return replace(self.canonical(n_features), n_estimators=1)

    def _grow(
        self, training: TrainingSet, tree_counts: Sequence[int]
    ) -> list[TreeGroup]:
        """Fit ``max(tree_counts)`` trees in groups, with a group boundary at each requested count."""
        params = self.canonical(training.width)
        spark = training.frame.sparkSession

        def fit_group(tree_range: tuple[int, int]) -> TreeGroup:
            estimator = TreeGroupEstimator(
                numTrees=tree_range[1] - tree_range[0],
                impurity=params.criterion,
                maxDepth=params.max_depth,
                featureSubsetStrategy=str(params.max_features),
                # Each partition adds its index to the seed, so space group seeds far apart to avoid overlap.
                seed=self.seed + (tree_range[0] << 32),
                cacheNodeIds=True,
                checkpointInterval=_LEVELS_PER_CHECKPOINT,
                **_MLLIB_COLUMNS,
            )
            return estimator.fit(training.frame)

        group_boundaries = sorted(
            {*range(0, max(tree_counts), TREES_PER_GROUP), *tree_counts}
        )
        max_workers = math.ceil(
            spark.sparkContext.defaultParallelism / training.n_tasks
        )
        return map_concurrently(
            spark, fit_group, pairwise(group_boundaries), max_workers
        )

    def _grows_from_counts(self, training: TrainingSet) -> bool:
        """Whether to use ``forests``. It aggregates a whole level at once, so depth or rows must bound the nodes."""
        return training.n_rows > SMALL_FOREST_ROWS and (
            not self.memorises or training.n_rows <= MAX_FIT_ROWS
        )

    def _grow_binned(self, training: TrainingSet, n_trees: int) -> BinnedForestModel:
        params = self.canonical(training.width)
        df = training.rows
        settings = TreeSettings(
            params.criterion,
            params.max_depth,
            params.max_features,
            training.width,
            self.seed,
        )
        bin_edges = compute_bin_edges(df, training.n_rows, self.seed)
        return BinnedForestModel(
            grow_trees(df, training.n_rows, bin_edges, settings, n_trees),
            bin_edges,
            n_trees,
        )

    def _fit(self, training: TrainingSet) -> ForestModel | BinnedForestModel:
        if self._grows_from_counts(training):
            return self._grow_binned(training, self.n_estimators)
        return ForestModel(self._grow(training, [self.n_estimators]))

    def _score_variants(
        self, training: TrainingSet, df: DataFrame, variants: Sequence[Self]
    ) -> DataFrame:
        tree_counts = [variant.n_estimators for variant in variants]
        # Scoring costs far more than scanning, so repartition input with few partitions to increase parallelism.
        n_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism,
            training.n_rows // _ROWS_PER_VOTING_TASK,
        )
        if n_tasks > training.n_tasks:
            df = df.repartition(n_tasks, KEY)
        if self._grows_from_counts(training):
            return self._grow_binned(training, max(tree_counts)).score_sizes(
                df, tree_counts
            )
        return average_tree_votes(self._grow(training, tree_counts), df, tree_counts)


@dataclass(frozen=True)
class GradientBoosting(Classifier):
    """Gradient-boosted trees with log loss. MLlib applies ``learning_rate`` from the second tree on."""

    family: ClassVar = "Gradient Boosting"
    parsers: ClassVar = {"learning_rate": float, "n_estimators": int, "max_depth": int}

    learning_rate: float = 0.1
    n_estimators: int = 128
    max_depth: int = 3
    seed: int = SEED

    def shared_fit(self, n_features: int) -> Self:
        return replace(self, n_estimators=1)

    def _grows_from_sums(self, training: TrainingSet) -> bool:
        """Whether to use ``boosting``. MLlib is the fallback for fitting deep trees and reporting invalid settings."""
        is_valid = 0 < self.learning_rate <= 1 and self.n_estimators > 0
        return (
            is_valid
            and training.n_rows > SMALL_FOREST_ROWS
            and 1 <= self.max_depth <= DEEPEST_BOOSTED_TREE
        )

    def _fit(self, training: TrainingSet) -> BoostedModel | BinnedBoostedModel:
        if self._grows_from_sums(training):
            df, n_rows = training.rows, training.n_rows
            bin_edges = compute_bin_edges(df, n_rows, self.seed)
            trees = boost_trees(
                df,
                n_rows,
                bin_edges,
                self.max_depth,
                self.learning_rate,
                self.n_estimators,
            )
            return BinnedBoostedModel(trees, bin_edges, self.n_estimators)
        estimator = TreeSequenceEstimator(
            maxIter=self.n_estimators,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            seed=self.seed,
            **_MLLIB_COLUMNS,
        )
        return BoostedModel(estimator.fit(training.frame))

    def _score_variants(
        self, training: TrainingSet, df: DataFrame, variants: Sequence[Self]
    ) -> DataFrame:
        tree_counts = [variant.n_estimators for variant in variants]
        return (
            replace(self, n_estimators=max(tree_counts))
            ._fit(training)
            .score_sizes(df, tree_counts)
        )


@dataclass(frozen=True)
class KNearestNeighbours(Classifier):
    """A k-nearest neighbours classifier with uniform weights."""

    family: ClassVar = "KNN"
    parsers: ClassVar = {"n_neighbors": int}

    n_neighbors: int = 5

    @property
    def memorises(self) -> bool:
        return True

    def shared_fit(self, n_features: int) -> Self:
        return replace(self, n_neighbors=1)

    def _fit(self, training: TrainingSet) -> NeighbourModel:
        return NeighbourModel(as_points(training.frame), self.n_neighbors)

    def _score_variants(
        self, training: TrainingSet, df: DataFrame, variants: Sequence[Self]
    ) -> DataFrame:
        k_values = [variant.n_neighbors for variant in variants]
        return NeighbourModel(as_points(training.frame), max(k_values)).score_sizes(
            df, k_values
        )


FAMILIES = {
    cls.family: cls
    for cls in (Logistic, RandomForest, GradientBoosting, KNearestNeighbours)
}


def parse_classifier(family: str, params: Mapping[str, str]) -> Classifier:
    """Build a classifier from a trial's parameters. Raise ``ValueError`` for an unknown family, parameter or value."""
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}")
    classifier_cls = FAMILIES[family]
    unknown_params = [
        str(name) for name in params if name not in classifier_cls.parsers
    ]
    if unknown_params:
        raise ValueError(
            f"unknown parameters for {family}: {', '.join(unknown_params)}"
        )
    return classifier_cls(
        **{
            name: classifier_cls.parsers[name](str(value))
            for name, value in params.items()
        }
    )
