"""Read delimited files with arbitrary schemas, taking column names from the header and inferring types from all cells.

Spark's schema inference does not support decimal commas: it reads them as strings, or as nulls with a numeric schema.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import name_sql, text_sql
from holdfast.operators.reshape import text_cells

MISSING_MARKERS = ("", "NA")
CELL_KINDS = ("missing", "integer", "decimal", "other")

_INTEGER = r"\A-?[0-9]++\z"
_MAX_BIGINT_DIGITS = 18


def number_pattern(decimal: str, exponent: bool = False) -> str:
    """Return a regex matching an optional minus sign, digits and an optional fractional part.

    With ``exponent``, also accept a plus sign, scientific notation and digits on only one side of the decimal mark.
    """
    decimal_mark = re.escape(decimal)
    if exponent:
        return rf"\A[-+]?(?:[0-9]++(?:{decimal_mark}[0-9]*+)?|{decimal_mark}[0-9]++)(?:[eE][-+]?[0-9]++)?\z"
    return rf"\A-?[0-9]++(?:{decimal_mark}[0-9]++)?\z"


def classify_cell(
    cell: Column, pattern: str, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return the index of the cell's kind in ``CELL_KINDS``, using ``pattern`` to match numbers."""
    is_missing = cell.isNull() | cell.isin(*markers)
    return (
        F.when(is_missing, 0)
        .when(cell.rlike(_INTEGER), 1)
        .when(cell.rlike(pattern), 2)
        .otherwise(3)
    )


def parse_number_sql(cell: str, decimal: str, exponent: bool = False) -> str:
    """Return a SQL expression that parses the cell as a double, or yields null if it is not a valid number."""
    cast_sql = f"CAST(replace({cell}, {text_sql(decimal)}, '.') AS DOUBLE)"
    return f"IF({cell} RLIKE {text_sql(number_pattern(decimal, exponent))}, {cast_sql}, NULL)"


def null_if_missing_sql(cell: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Return a SQL expression that replaces missing-value markers with null."""
    return f"IF({cell} IN ({', '.join(map(text_sql, markers))}), NULL, {cell})"


def is_semicolon_delimited(spark: SparkSession, path: str) -> bool:
    """Return whether the header has more semicolons than commas outside quoted fields."""
    header = spark.read.text(path).first()
    unquoted_text = re.sub('"[^"]*"', "", header.value if header else "")
    return unquoted_text.count(";") > unquoted_text.count(",")


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ";",
    decimal: str = ",",
    tolerant: bool = False,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read UTF-8 files with a header into bigint, double and string columns, treating ``markers`` as null.

    An integer column is inferred as bigint only if it has no missing values. A single non-numeric value makes
    a column a string, unless ``tolerant`` is set: then the majority of non-null values determines the type and
    unparseable values become null. Large files are split across tasks unless a quoted field contains a line break.
    """
    multi_line = _has_quoted_line_breaks(spark, path)
    raw_df = spark.read.csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=multi_line,
    )
    kind = classify_cell(
        F.col("value"), number_pattern(decimal, exponent=True), markers
    )
    stats_df = (
        text_cells(raw_df, raw_df.columns)
        .groupBy("column_no", kind)
        .agg(F.count("*"), F.max(F.length("value")))
    )
    kind_counts = [Counter() for _ in raw_df.columns]
    for column_no, kind_index, count, max_length in stats_df.collect():
        may_overflow = (
            CELL_KINDS[kind_index] == "integer" and max_length > _MAX_BIGINT_DIGITS
        )
        kind_counts[column_no][
            "decimal" if may_overflow else CELL_KINDS[kind_index]
        ] += count

    def build_cast_sql(cell: str, counts: Counter) -> str:
        if counts["other"] > (counts["integer"] + counts["decimal"] if tolerant else 0):
            return null_if_missing_sql(cell, markers)
        return (
            f"CAST({cell} AS BIGINT)"
            if set(counts) == {"integer"}
            else parse_number_sql(cell, decimal, exponent=True)
        )

    names = map(name_sql, raw_df.columns)
    return raw_df.selectExpr(
        *(
            f"{build_cast_sql(name, counts)} AS {name}"
            for name, counts in zip(names, kind_counts)
        )
    )
