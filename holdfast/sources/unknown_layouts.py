"""Profile semicolon-delimited files with no declared schema, taking column names from each file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import finite, percent
from holdfast.operators.joins import lookup_join
from holdfast.operators.quantiles import grouped_quartiles
from holdfast.session import checkpoint_df
from holdfast.sources.delimited import null_if_missing_sql, parse_number_sql
from holdfast.sources.export import EMPTY_LINES, with_fields

_COLUMN_KEYS = ["file_name", "column_no"]
_NUMERIC_STATS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


def _parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    return with_fields(lines_df.filter(~F.col("line_text").isin(*EMPTY_LINES))).filter(
        "fields IS NOT NULL"
    )


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``header_id`` and the column ``names`` for each file whose first line can be parsed."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min(F.struct("line_id", "line_text")).alias("first")
    )
    headers_df = _parse_valid_lines(first_lines_df.select("file_name", "first.*"))
    return checkpoint_df(
        headers_df.selectExpr("file_name", "line_id AS header_id", "fields AS names")
    )


def parse_file_cells(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return each cell's ``text`` and, if numeric, its ``value``, for lines whose field count matches the header."""
    widths_df = headers_df.selectExpr("file_name", "header_id", "size(names) AS width")
    records_df = lookup_join(
        _parse_valid_lines(lines_df), widths_df, ["file_name"]
    ).filter("line_id > header_id AND size(fields) = width")
    cells_df = records_df.select(
        "file_name", F.posexplode("fields").alias("column_no", "cell")
    )
    return cells_df.selectExpr(
        *_COLUMN_KEYS,
        f"{null_if_missing_sql('cell')} AS text",
        f"{parse_number_sql('cell', ',')} AS value",
    )


def profile_columns(headers_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Compute null counts and type-specific statistics per file and column.

    Each column's ``kind`` is inferred from the majority of its non-null values.
    """
    value = finite("value")
    is_constant = (F.min(value) == F.max(value)) & (F.count(value) > 1)
    n_non_null = F.count("text")
    n_numeric = F.count("value")
    kind = (
        F.when(n_non_null == 0, "empty")
        .when(2 * n_numeric > n_non_null, "number")
        .otherwise("text")
    )
    stats_df = checkpoint_df(
        cells_df.groupBy(*_COLUMN_KEYS).agg(
            kind.alias("kind"),
            F.count("*").alias("n_rows"),
            (
                F.count("*")
                - F.when(kind == "number", F.count(value)).otherwise(n_non_null)
            ).alias("n_null"),
            F.when(kind == "number", n_non_null - n_numeric)
            .otherwise(0)
            .alias("n_unparsed"),
            F.avg(value).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_samp(value)).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    text_df = lookup_join(
        cells_df,
        stats_df.filter("kind = 'text'").select(*_COLUMN_KEYS),
        _COLUMN_KEYS,
        "semi",
    )
    text_stats_df = text_df.groupBy(*_COLUMN_KEYS).agg(
        F.min("text").alias("min_text"), F.max("text").alias("max_text")
    )
    return (
        headers_df.select(
            "file_name", F.posexplode("names").alias("column_no", "column_name")
        )
        .join(stats_df, _COLUMN_KEYS, "left")
        .join(
            grouped_quartiles(
                cells_df.select(*_COLUMN_KEYS, value.alias("value")), _COLUMN_KEYS
            ),
            _COLUMN_KEYS,
            "left",
        )
        .join(text_stats_df, _COLUMN_KEYS, "left")
        .fillna({"kind": "empty", "n_rows": 0, "n_null": 0, "n_unparsed": 0})
        .select(
            "file_name",
            (F.col("column_no") + 1).alias("column_no"),
            "column_name",
            "kind",
            "n_rows",
            "n_null",
            "n_unparsed",
            percent("n_null", "n_rows").alias("null_pct"),
            *(
                F.when(F.col("kind") == "number", F.col(name)).alias(name)
                for name in _NUMERIC_STATS
            ),
            "min_text",
            "max_text",
        )
    )
