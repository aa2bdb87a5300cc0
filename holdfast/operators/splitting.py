"""Stratified holdout splits and folds with exact per-class counts.

Numbering the rows of a class would sort half the table in a single task. Instead, each class's split
boundaries are computed as exact order statistics, and rows are assigned by comparing their keys with those
boundaries. The table is neither shuffled nor joined, and the result depends only on keys and labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.association import class_sizes
from holdfast.operators.quantiles import RankSelector, order_statistics
from holdfast.schema import KEY, TARGET

SEED = 77
TEST_SIZE = 0.2
FOLDS = 5


def _segment_index(
    df: DataFrame, sort_key: Column, rank_selector: RankSelector, target: str
) -> Column:
    """Return each row's segment index: the number of boundaries in its class at or below its ``sort_key``.

    ``rank_selector`` gives the boundary ranks. ``sort_key`` must be a unique bigint.
    """
    boundaries = order_statistics(
        df.select(target, sort_key.cast("bigint").alias("value")),
        [target],
        rank_selector,
    ).collect()
    indicators = [
        ((F.col(target) == boundary[target]) & (sort_key >= boundary.value)).cast("int")
        for boundary in boundaries
    ]
    return sum(indicators, F.lit(0))


def _fold_boundaries(n: Column, folds: int) -> list[Column]:
    """Return the start ranks of folds 1 and up for ``n`` rows. Sizes differ by at most one, larger folds first."""
    fold_size = ((n - n % folds) / folds).cast("bigint")
    return [
        fold_size * fold + F.least(F.lit(fold), n % folds) for fold in range(1, folds)
    ]


def assign_folds(
    df: DataFrame, folds: int = FOLDS, key: str = KEY, target: str = TARGET
) -> DataFrame:
    """Add ``fold_no`` by splitting each class into consecutive folds, ordered by the unique integer key."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.withColumn(
        "fold_no",
        _segment_index(
            df, F.col(key), lambda n: F.array(*_fold_boundaries(n, folds)), target
        ),
    )


def assign_holdout(
    df: DataFrame,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    folds: int = 1,
    key: str = KEY,
    target: str = TARGET,
) -> DataFrame:
    """Add ``data_split``, marking a pseudo-random ``floor(test_size * n + 0.5)`` of each class's ``n`` rows as 'test'.

    The 'train' rows are also assigned a ``fold_no`` from ``folds`` stratified folds; it is null for test rows.
    Rows are ordered by a seeded hash of the key, which is collision-free for bigints.
    Raises an error if the target has values other than 0 or 1.
    """
    if not 0 <= test_size < 1:
        raise ValueError("test_size must be at least 0 and below 1")
    class_sizes(df, target)

    def get_boundary_ranks(n: Column) -> Column:
        n_test = F.floor(n * test_size + 0.5)
        return F.array(
            n_test, *(n_test + start for start in _fold_boundaries(n - n_test, folds))
        )

    segment = _segment_index(
        df,
        F.xxhash64(F.lit(seed), F.col(key).cast("bigint")),
        get_boundary_ranks,
        target,
    )
    return df.withColumn("fold_no", F.nullif(segment - 1, F.lit(-1))).withColumn(
        "data_split", F.when(F.col("fold_no").isNull(), "test").otherwise("train")
    )


def stratified_sample(
    df: DataFrame,
    fraction: float,
    seed: int = SEED,
    key: str = KEY,
    target: str = TARGET,
) -> DataFrame:
    """Sample a pseudo-random ``floor(fraction * n)`` of each class's ``n`` rows, with at least one per class.

    The sample is independent of the holdout split.
    """
    sort_key = F.xxhash64(F.lit("sample"), F.lit(seed), F.col(key).cast("bigint"))
    return df.filter(
        _segment_index(
            df,
            sort_key,
            lambda n: F.array(F.greatest(F.floor(n * fraction), F.lit(1))),
            target,
        )
        == 0
    )
