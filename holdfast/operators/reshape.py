"""Reshape the wide customer table into long format, with one row per cell.

Per-column statistics are defined once on the long format and grouped by ``column_no``. This keeps the query
plan small regardless of table width, and partial aggregation still runs in the scan stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from holdfast.functions.columns import finite, finite_or_null_sql, name_sql, text_at


def numeric_columns(frame: DataFrame) -> list[str]:
    return [f.name for f in frame.schema if isinstance(f.dataType, NumericType)]


def text_columns(frame: DataFrame) -> list[str]:
    return [f.name for f in frame.schema if isinstance(f.dataType, StringType)]


def get_type_category(data_type: DataType) -> str:
    for base_type, category in (
        (IntegralType, "integer"),
        (FractionalType, "double"),
        (StringType, "text"),
    ):
        if isinstance(data_type, base_type):
            return category
    return data_type.simpleString()


def normalize_columns_sql(frame: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return a SQL expression per column, mapping NaN and infinities to null and -0.0 to 0.0.

    Non-fractional columns are left unchanged.
    """
    categories = {
        field.name: get_type_category(field.dataType) for field in frame.schema
    }
    return [
        (
            f"({finite_or_null_sql(name)} + 0D)"
            if categories[name] == "double"
            else name_sql(name)
        )
        for name in columns
    ]


def unpivot_expressions(
    frame: DataFrame,
    expressions: Iterable[str],
    data_type: str,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Return one row per input row and SQL expression, with the ``keep`` columns, ``column_no`` and ``value``."""
    values_sql = ", ".join(
        f"CAST({expression} AS {data_type})" for expression in expressions
    )
    array_col = F.expr(
        f"array({values_sql})" if values_sql else f"CAST(array() AS ARRAY<{data_type}>)"
    )
    return frame.select(*keep, F.posexplode(array_col).alias("column_no", "value"))


def unpivot_numeric(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, replacing NaN and infinities with null."""
    return unpivot_expressions(
        frame, map(name_sql, columns), "DOUBLE", keep
    ).withColumn("value", finite("value"))


def text_cells(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    return unpivot_expressions(frame, map(name_sql, columns), "STRING", keep)


def column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps ``column_no`` to its column name."""
    return text_at(columns, "column_no").alias("column_name")


def to_long_format(
    frame: DataFrame, id_columns: Sequence[str], value_name: str = "cell_value"
) -> DataFrame:
    """Unpivot all non-ID columns into ``column_name`` and ``value_name``. The unpivoted columns must be numeric."""
    columns = [name for name in frame.columns if name not in id_columns]
    long_df = unpivot_expressions(frame, map(name_sql, columns), "DOUBLE", id_columns)
    return long_df.select(
        *id_columns, column_name(columns), F.col("value").alias(value_name)
    )


def explode_entries(
    frame: DataFrame, keep: Sequence[str], entries: Iterable[Sequence[str]], schema: str
) -> DataFrame:
    """Explode each row into one row per entry, retaining the ``keep`` columns.

    Each entry provides one SQL expression per field in ``schema``.
    """
    structs_sql = ", ".join(
        f"CAST(struct({', '.join(entry)}) AS STRUCT<{schema}>)" for entry in entries
    )
    return frame.select(
        *keep,
        F.inline(F.expr(f"CAST(array({structs_sql}) AS ARRAY<STRUCT<{schema}>>)")),
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without tasks or Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Join column names to per-``column_no`` statistics. Missing columns get a row with ``count_columns`` set to 0."""
    names_df = create_local_df(
        stats_df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    joined_df = names_df.join(F.broadcast(stats_df), "column_no", "left")
    return joined_df.fillna(0, list(count_columns)) if count_columns else joined_df
