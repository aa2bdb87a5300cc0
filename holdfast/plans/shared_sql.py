"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence

from holdfast.schema import NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES


def finite(name: str) -> str:
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def column_names_sql(columns: Sequence[str]) -> str:
    """Build SELECT expressions that produce one row of ``column_no`` and ``column_name`` per column."""
    return f"unnest(range({len(columns)})) AS column_no, unnest({list(columns)}) AS column_name"


def unpivot_numeric_sql(
    table: str, id_cols: str, columns: Sequence[str] = NUMERIC_ATTRIBUTES
) -> str:
    return f"SELECT {id_cols}, {column_names_sql(columns)}, unnest([{', '.join(map(finite, columns))}]) AS x FROM {table}"


def text_cells(
    table: str, id_cols: str, columns: Sequence[str] = TEXT_ATTRIBUTES
) -> str:
    return f"SELECT {id_cols}, {column_names_sql(columns)}, unnest([{', '.join(columns)}]) AS x FROM {table}"


def pearson_sql(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; it is null if either column is constant in them."""
    not_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN min({x}) {not_null} < max({x}) {not_null} AND min({y}) {not_null} < max({y}) {not_null} THEN corr({x}, {y}) END"


def fences(multiplier: float) -> str:
    return f"q1 - {multiplier}::DOUBLE * (q3 - q1) AS fence_low, q3 + {multiplier}::DOUBLE * (q3 - q1) AS fence_high"


def utc_date_sql(name: str) -> str:
    return f"make_timestamp(epoch_us({name}))::DATE"


QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"

SUMMARY_STATS = f"avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, {QUARTILES}, max(x) AS max_value"

NUMBERS_CTE = f"numbers AS ({unpivot_numeric_sql('subscribers', 'customer_id, churn, service_area')})"

TEXTS_CTE = f"texts AS ({text_cells('subscribers', 'customer_id, churn')})"

UPDATES_CTE = "updates AS (SELECT DISTINCT ON (update_id) * FROM subscriber_updates)"

NUMBER_QUARTILES_CTE = f"{NUMBERS_CTE}, quartiles AS (SELECT column_name, {QUARTILES} FROM numbers GROUP BY ALL)"

# Aggregate expression for the ANOVA F-statistic of x across the two churn classes.
F_SCORE = """
CASE
    WHEN count(x) FILTER (churn = 0) = 0 OR count(x) FILTER (churn = 1) = 0 OR count(x) < 3 OR min(x) = max(x) THEN NULL
    WHEN min(x) FILTER (churn = 0) = max(x) FILTER (churn = 0)
        AND min(x) FILTER (churn = 1) = max(x) FILTER (churn = 1) THEN 'infinity'::DOUBLE
    ELSE pow(avg(x) FILTER (churn = 0) - avg(x) FILTER (churn = 1), 2)
        * count(x) FILTER (churn = 0) * count(x) FILTER (churn = 1) / count(x) * (count(x) - 2)
        / (var_pop(x) FILTER (churn = 0) * count(x) FILTER (churn = 0)
            + var_pop(x) FILTER (churn = 1) * count(x) FILTER (churn = 1))
END"""
