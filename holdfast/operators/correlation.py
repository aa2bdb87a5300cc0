"""Pairwise-complete Pearson correlation of many columns in one scan.

MLlib's ``Correlation`` does not support pairwise deletion of missing values, and one SQL aggregate per pair
means thousands of expressions on a wide table. Instead, each task accumulates its Arrow batches into centred
co-moment matrices with a few matrix products, and Spark merges the partial results per column pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import finite_or_null_sql, text_at
from holdfast.operators.reshape import create_local_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIDE_FIELDS = ("mean", "squares", "low", "high")
_PARTIAL_SCHEMA = "a int, b int, n double, products double, " + ", ".join(
    f"{field}_{side} double" for side in "ab" for field in _SIDE_FIELDS
)


class _Moments:
    """Running moment matrices. Entry ``[a, b]`` describes column ``a`` over rows where ``a`` and ``b`` are non-null."""

    def __init__(self, n_cols: int):
        self.n, self.mean, self.squares, self.products = np.zeros((4, n_cols, n_cols))
        self.low = np.full((n_cols, n_cols), np.inf)
        self.high = np.full((n_cols, n_cols), -np.inf)

    def add(self, columns: np.ndarray) -> None:
        """Accumulate a batch of shape (columns, rows). Columns with the same null mask are processed as one block."""
        not_null = ~np.isnan(columns)
        columns_by_mask: dict[bytes, list[int]] = {}
        for index, mask in enumerate(not_null):
            columns_by_mask.setdefault(mask.tobytes(), []).append(index)
        for left, right in combinations_with_replacement(columns_by_mask.values(), 2):
            row_mask = not_null[left[0]] & not_null[right[0]]
            if row_mask.any():
                indices = left if left is right else left + right
                update_mask = np.zeros(self.n.shape, bool)
                update_mask[np.ix_(left, right)] = update_mask[np.ix_(right, left)] = (
                    True
                )
                self._merge(
                    columns[indices].compress(row_mask, axis=1),
                    np.ix_(indices, indices),
                    update_mask,
                )

    def _merge(
        self, values: np.ndarray, block_idx: tuple, update_mask: np.ndarray
    ) -> None:
        """Apply the pairwise update of Chan, Golub and LeVeque, which avoids catastrophic cancellation."""
        mean = values.mean(axis=1, keepdims=True)
        centred = values - mean
        products = centred @ centred.T
        n = self.n[block_idx] + values.shape[1]
        delta = mean - self.mean[block_idx]
        weight = self.n[block_idx] * values.shape[1] / n
        for matrix, merged in (
            (
                self.products,
                self.products[block_idx] + products + delta * delta.T * weight,
            ),
            (
                self.squares,
                self.squares[block_idx]
                + products.diagonal()[:, None]
                + delta * delta * weight,
            ),
            (self.mean, self.mean[block_idx] + delta * values.shape[1] / n),
            (
                self.low,
                np.minimum(self.low[block_idx], values.min(axis=1, keepdims=True)),
            ),
            (
                self.high,
                np.maximum(self.high[block_idx], values.max(axis=1, keepdims=True)),
            ),
            (self.n, n),
        ):
            matrix[block_idx] = np.where(
                update_mask[block_idx], merged, matrix[block_idx]
            )

    def to_batch(self) -> pa.RecordBatch:
        a, b = np.nonzero(np.triu(self.n))
        arrays = {
            "a": a.astype("int32"),
            "b": b.astype("int32"),
            "n": self.n[a, b],
            "products": self.products[a, b],
        }
        for side, index in (("a", (a, b)), ("b", (b, a))):
            arrays.update(
                {
                    f"{field}_{side}": getattr(self, field)[index]
                    for field in _SIDE_FIELDS
                }
            )
        return pa.RecordBatch.from_pydict(arrays)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in batches:
        moments = moments or _Moments(batch.num_columns)
        moments.add(
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
    if moments:
        yield moments.to_batch()


def pair_correlations(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs``, ``r`` and ``varies`` for each index pair ``a <= b`` of the SQL expressions.

    The expressions must evaluate to finite doubles or null. ``varies`` is true if neither side is constant
    over the rows where both are non-null; otherwise ``r`` is null. Pairs with no such rows are omitted.
    """
    values_df = df.selectExpr(
        *(f"{expression} AS c{i}" for i, expression in enumerate(expressions))
    )
    pair_window = Window.partitionBy("a", "b")
    moments_df = values_df.mapInArrow(_partial_moments, _PARTIAL_SCHEMA)
    for side in "ab":
        mean = F.col(f"mean_{side}")
        pooled_mean = F.sum(mean * F.col("n")).over(pair_window) / F.sum("n").over(
            pair_window
        )
        moments_df = moments_df.withColumn(f"shift_{side}", mean - pooled_mean)
    pearson_sql = (
        "try_divide(sum(products + n * shift_a * shift_b), "
        "sqrt(sum(squares_a + n * shift_a * shift_a)) * sqrt(sum(squares_b + n * shift_b * shift_b)))"
    )
    return (
        moments_df.groupBy("a", "b")
        .agg(
            F.sum("n").cast("bigint").alias("n_pairs"),
            F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)").alias(
                "varies"
            ),
            F.expr(pearson_sql).alias("r"),
        )
        .withColumn(
            "r",
            F.expr(
                "IF(varies AND r IS NOT NULL AND NOT isnan(r), greatest(-1D, least(1D, r)), NULL)"
            ),
        )
    )


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one correlation row per pair of distinct columns, with the earlier column as ``column_a``."""
    pairs = [(a, b) for a in range(len(columns)) for b in range(a + 1, len(columns))]
    correlations_df = pair_correlations(
        df, [finite_or_null_sql(name) for name in columns]
    )
    return (
        create_local_df(df.sparkSession, pairs, "a int, b int")
        .join(F.broadcast(correlations_df), ["a", "b"], "left")
        .select(
            text_at(columns, "a").alias("column_a"),
            text_at(columns, "b").alias("column_b"),
            F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
            "r",
            F.abs("r").alias("abs_r"),
        )
    )
