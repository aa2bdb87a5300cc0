"""Compute ANOVA F-scores for scaled columns and their pairwise products without materializing the products.

The F-score requires each term's sum and sum of squares per class. If Z holds the scaled columns with a
leading column of ones, these are the entries of Z'Z and of the Gram matrix of Z squared element-wise.
Each task accumulates both matrices over its Arrow batches, and Spark aggregates the partial sums by term.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import finite

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this ratio of within-class to raw sum of squares, the subtraction loses precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-3

_PARTIAL_SCHEMA = "subset bigint, label bigint, term_no bigint, n double, total double, squares double"


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], scaling_params: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Accumulate the count, sum and sum of squares per subset, label and term.

    Each batch contains the feature columns, then one flag per subset, then the label.
    """
    n_subsets, n_columns, _ = scaling_params.shape
    sums, sums_of_squares = np.zeros((2, n_subsets, 2, n_columns + 1, n_columns + 1))
    for batch in batches:
        *arrays, labels = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        values = np.column_stack(arrays[:n_columns])
        for subset, label in product(range(n_subsets), (0, 1)):
            centre, scale = scaling_params[subset].T
            scaled = np.insert(
                (values[arrays[n_columns + subset] & (labels == label)] - centre)
                / scale,
                0,
                1.0,
                axis=1,
            )
            scaled[np.isnan(scaled)] = 0.0
            sums[subset, label] += scaled.T @ scaled
            scaled *= scaled
            sums_of_squares[subset, label] += scaled.T @ scaled
    row_idx, col_idx = np.triu_indices(n_columns + 1, 1)
    subset, label, term = np.indices((n_subsets, 2, len(row_idx))).reshape(3, -1)
    indices = (subset, label, row_idx[term], col_idx[term])
    stats = {
        "n": sums[subset, label, 0, 0],
        "total": sums[indices],
        "squares": sums_of_squares[indices],
    }
    yield pa.RecordBatch.from_pydict(
        {"subset": subset, "label": label, "term_no": term, **stats}
    )


def compute_term_f_scores(
    df: DataFrame,
    columns: Sequence[str],
    scaling_params: Sequence[Sequence[tuple[float, float]]],
    subsets: Sequence[Column],
    target: str,
) -> DataFrame:
    """Compute ``f_score`` per ``subset`` and ``term_no``, which indexes the columns followed by their pairs.

    ``scaling_params`` holds the centre and scale for each subset and column; missing values scale to 0. A term
    is omitted if it is always 0, or if its subset lacks a class or has fewer than three rows. Terms with near-zero
    within-class variance are flagged as ``doubtful``, and their F-scores must be recomputed from their values.
    """
    scaling_array = np.array(scaling_params, float)
    input_cols = [
        *map(finite, columns),
        *(subset.eqNullSafe(True) for subset in subsets),
        F.col(target),
    ]
    ss_between = "min(n) * max(n) / sum(n) * pow(max(total / n) - min(total / n), 2)"
    ss_within = "sum(squares - total * total / n)"
    return (
        df.select(*(column.alias(f"c{i}") for i, column in enumerate(input_cols)))
        .mapInArrow(
            lambda batches: _compute_partial_sums(batches, scaling_array),
            _PARTIAL_SCHEMA,
        )
        .filter("n > 0")
        .groupBy("subset", "term_no", "label")
        .agg(*(F.sum(name).alias(name) for name in ("n", "total", "squares")))
        .groupBy("subset", "term_no")
        .agg(
            F.expr("count(*) = 2 AND sum(n) >= 3 AND sum(squares) > 0").alias(
                "defined"
            ),
            F.expr(f"try_divide({ss_between} * (sum(n) - 2), {ss_within})").alias(
                "f_score"
            ),
            F.expr(
                f"isnan({ss_within}) OR {ss_within} <= {_CANCELLATION_THRESHOLD}D * sum(squares)"
            ).alias("doubtful"),
        )
        .filter("defined")
        .drop("defined")
    )
