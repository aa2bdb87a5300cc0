"""Column expression helpers.

Helpers ending in ``_sql`` return SQL strings. They are used for expressions repeated across every column
of a wide table, because parsing one string takes a single JVM call instead of dozens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def name_sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Return a SQL double literal that parses back to exactly ``value``."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def text_sql(value: str) -> str:
    """Return a SQL string literal, hex-encoded so that no character needs escaping."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def is_finite_sql(name: str) -> str:
    """Return a SQL finiteness check (null for null input). Spark orders NaN above infinity, so one comparison suffices."""
    return f"abs(CAST({name_sql(name)} AS DOUBLE)) < {double_sql(math.inf)}"


def finite_or_null_sql(name: str) -> str:
    """Return SQL that casts the column to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite_sql(name)}, CAST({name_sql(name)} AS DOUBLE), NULL)"


def finite(name: str) -> Column:
    return F.expr(finite_or_null_sql(name))


def double_at(values: Iterable[float | None], index_col: str) -> Column:
    """Return the element of ``values`` at the position given by ``index_col``."""
    return F.expr(
        f"CAST(array({', '.join(map(double_sql, values))}) AS ARRAY<DOUBLE>)[{name_sql(index_col)}]"
    )


def text_at(values: Iterable[str], index_col: str) -> Column:
    """Return the element of ``values`` at the position given by ``index_col``."""
    return F.expr(
        f"CAST(array({', '.join(map(text_sql, values))}) AS ARRAY<STRING>)[{name_sql(index_col)}]"
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage (0 to 100), or null if ``denominator`` is 0."""
    return F.try_divide(F.col(numerator) * 100.0, F.col(denominator))


def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = f"unix_micros({name_sql(name)})"
    days = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(CAST({days} AS INT))")


def seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds with microsecond precision, or null if either input is null or ``end`` precedes ``start``."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, micros / 1e6)


def decode_uri(name: str) -> Column:
    """Percent-decode a file URI. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def capitalise(name: str) -> Column:
    """Uppercase the first letter and lowercase the rest, unlike ``initcap``, which capitalises every word."""
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substr(name, F.lit(2))))
