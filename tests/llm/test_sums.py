from __future__ import annotations

import numpy as np
import pytest

from holdfast.llm.sums import summed_matrices

SHAPE = (67, 3)


def run_distributed_sum(spark, matrices: np.ndarray, **kwargs) -> np.ndarray:
    """Sum ``matrices`` using one partition per matrix, plus two empty partitions."""

    def iter_matrices(batches):
        for batch in batches:
            yield from matrices[batch["id"].to_numpy()]

    return summed_matrices(
        spark.range(len(matrices), numPartitions=len(matrices) + 2),
        iter_matrices,
        SHAPE,
        **kwargs,
    )


def test_sum_preserves_float64_precision_zeros_and_non_finite_values(spark):
    matrices = (
        np.random.default_rng(0).integers(1 << 50, size=(3, *SHAPE)).astype(float)
    )
    matrices[:, 10:50] = 0
    matrices[0, 0, 0], matrices[1, -1, -1] = np.nan, np.inf
    np.testing.assert_array_equal(
        run_distributed_sum(spark, matrices), matrices.sum(axis=0)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_empty_or_all_zero_input_sums_to_zero(spark, count):
    np.testing.assert_array_equal(
        run_distributed_sum(spark, np.zeros((count, *SHAPE))),
        np.zeros(SHAPE),
        strict=True,
    )


def test_float32_partials_are_accumulated_as_float64(spark):
    matrices = np.stack(
        [np.full(SHAPE, value, np.float32) for value in (2**30, 1, 0.25)]
    )
    np.testing.assert_array_equal(
        run_distributed_sum(spark, matrices, dtype=np.float32),
        np.full(SHAPE, 2**30 + 1.25),
        strict=True,
    )
