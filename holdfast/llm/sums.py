"""Element-wise summation of fixed-shape matrices across partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_batches, matrix_to_lists
from holdfast.llm.scratch import freeing_shuffles

_ROW_CELLS = 16
# A shuffled float takes eight bytes as a column but four in an array, which must be long enough to amortise its header.
_ARRAY_CELLS = 64


def summed_matrices(
    df: DataFrame,
    matrix_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type[np.floating] = np.float64,
) -> np.ndarray:
    """Sum the matrices that ``matrix_fn`` yields for each partition's batches. Return zeros if it yields none.

    Each task computes a partial sum in ``dtype``. Spark aggregates these in narrow rows, always as doubles, so only
    the total is collected. ``np.float32`` reduces shuffle size and is lossless if each task yields one float32 matrix.
    """
    use_arrays = dtype == np.float32
    n_cells = int(np.prod(shape))
    width = _ARRAY_CELLS if use_arrays else _ROW_CELLS
    n_rows = -(-n_cells // width)
    cell_cols = [f"c{i}" for i in range(width)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        acc = np.zeros((n_rows, width), dtype)
        for matrix in matrix_fn(batches):
            acc.ravel()[:n_cells] += matrix.ravel()
        nonzero_rows = np.flatnonzero(acc.any(axis=1))
        yield (
            (nonzero_rows, matrix_to_lists(acc[nonzero_rows]))
            if use_arrays
            else (nonzero_rows, *acc[nonzero_rows].T)
        )

    if use_arrays:
        # A task emits each row at most once, so map-side aggregation would only widen the cells to doubles.
        arrays = map_batches(
            df, sum_partition, "row int, cells array<float>"
        ).repartition("row")
        partial_sums = arrays.selectExpr(
            "row", *(f"cells[{i}] AS {name}" for i, name in enumerate(cell_cols))
        )
    else:
        partial_sums = map_batches(
            df,
            sum_partition,
            ", ".join(["row int", *(f"{name} double" for name in cell_cols)]),
        )
    with freeing_shuffles(df.sparkSession):
        sums = (
            partial_sums.groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in cell_cols))
            .toArrow()
        )
    total = np.zeros((n_rows, width))
    total[sums["row"].to_numpy()] = np.stack(
        [sums[name].to_numpy() for name in cell_cols], axis=1
    )
    return total.ravel()[:n_cells].reshape(shape)
