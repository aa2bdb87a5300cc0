"""Helpers for running vectorised code over a column in size-bounded Arrow slices."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 21

Kernel = Callable[[pa.Array], Sequence]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]]


def sanitise_text(col_name: str = "text") -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's concatenated bytes and its offsets (each start, then the final end)."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of ``buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Inverse of ``build_list_array``."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        list_lengths(lists)
    )


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a list array. Inverse of ``lists_to_matrix``."""
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def slice_by_total_length(lengths: np.ndarray, max_length: int) -> Iterator[slice]:
    """Yield consecutive slices with total length at most ``max_length``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(lengths)
    start = 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_column_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of a string or list column, each with about ``size`` bytes or elements.

    Oversized rows are not split. Structs are measured by their first field.
    """
    if pa.types.is_struct(column.type):
        column = column.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return slice_by_total_length(length_fn(column).fill_null(0).to_numpy(), size)


def split_batches(
    batches: Iterator[pa.RecordBatch], col_name: str = "text", size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``size`` bytes or elements in column ``col_name``."""
    for batch in batches:
        for row_slice in iter_column_slices(batch[col_name], size):
            yield batch[row_slice]


def split_text(text: str, delimiter: re.Pattern, size: int) -> Iterator[str]:
    """Split text into chunks, ending each just before the first ``delimiter`` match after ``size`` characters."""
    start = 0
    while match := delimiter.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting them to match ``schema``."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise hold while later JVM stages need it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(df: DataFrame, batch_fn: BatchFunction, ddl: str) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain sequences of columns."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            build_record_batch(columns, schema) for columns in batch_fn(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, ddl)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    kernel_factory: Callable[[], Kernel],
    ddl: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns defined by ``ddl``. Only ``input_col`` is sent to the Python workers.

    Each task calls ``kernel_factory`` once to create a kernel, which maps slices of ``input_col`` to the new columns.
    """
    schema = arrow_schema(ddl)

    def apply_kernel(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for column in columns:
            kernel = kernel or kernel_factory()
            for row_slice in iter_column_slices(column, size):
                yield build_record_batch(
                    kernel(column[row_slice]), schema
                ).to_struct_array()

    @F.arrow_udf(StructType.fromDDL(ddl))
    def compute_columns(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from apply_kernel(columns)
        _release_memory()

    # The explode blocks predicate pushdown. A filter on the new columns pushed through a plain projection would
    # duplicate the UDF, so each task would evaluate it twice, in two Python workers.
    temp_col = f"_{uuid.uuid4().hex}"
    computed = df.withColumn(temp_col, F.explode(F.array(compute_columns(input_col))))
    return computed.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)
