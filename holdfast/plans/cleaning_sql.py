"""DuckDB reference queries for the ``cleaning`` jobs."""

from holdfast.plans.dependence_sql import INDEPENDENCE
from holdfast.plans.intake_sql import LOADED
from holdfast.plans.shared_sql import (
    NUMBERS_CTE,
    QUARTILES,
    fences,
    unpivot_numeric_sql,
    pearson_sql,
)


def _missing_decision_sql(
    null_limit: float, association_sql: str, impute_decision: str
) -> str:
    return f"""
        CASE
            WHEN n_null = 0 THEN 'keep'
            WHEN 100 * n_null > {null_limit} * n_rows THEN 'drop_sparse'
            WHEN 100 * n_null = {null_limit} * n_rows OR ({association_sql}) IS NULL THEN 'untouched'
            ELSE if({association_sql}, '{impute_decision}', 'drop_weak')
        END AS decision"""


def _missing_stage_sql(null_limit: float) -> str:
    """Build the missing-value CTEs from ``numbers``: ``decided`` (per-column decisions) and ``filled`` (imputed values)."""
    return f"""
facts AS (
    SELECT column_no, column_name, count(*) AS n_rows, count(*) - count(x) AS n_null, avg(x) AS mean_before,
        quantile_cont(x, 0.5) AS middle, {pearson_sql("x", "churn")} AS r
    FROM numbers GROUP BY ALL),
decided AS (
    SELECT *, {_missing_decision_sql(null_limit, "abs(r) >= 0.05", "impute_median")},
        if(decision = 'impute_median', middle, NULL) AS fill_number
    FROM facts),
filled AS (
    SELECT customer_id, churn, column_no, column_name, coalesce(x, fill_number) AS x
    FROM numbers JOIN decided USING (column_no, column_name) WHERE decision NOT LIKE 'drop%')"""


def _outlier_stage_sql(source: str) -> str:
    """Build the outlier CTEs from the long-format ``source``: ``limits``, ``fenced`` and ``varied`` (non-constant columns)."""
    return f"""
limits AS (
    SELECT column_name, {QUARTILES}, {fences(3)}, count(x) = count(*) AS applies FROM {source} GROUP BY column_name),
fenced AS (
    SELECT customer_id, churn, column_no, column_name,
        applies AND (c.x < fence_low OR c.x > fence_high) AS replaced, if(replaced, median, c.x) AS x
    FROM {source} c JOIN limits USING (column_name)),
varied AS (
    SELECT * FROM fenced WINDOW whole AS (PARTITION BY column_name)
    QUALIFY bool_or(x IS NULL) OVER whole OR min(x) OVER whole < max(x) OVER whole)"""


def _collinear_stage_sql(source: str, corr_limit: float) -> str:
    """Build the collinearity CTEs from ``source``; ``matches`` lists the columns collinear with an earlier one."""
    return f"""
pairs AS (
    SELECT b.column_name, a.column_no AS earlier_no, a.column_name AS earlier, abs({pearson_sql("a.x", "b.x")}) AS strength
    FROM {source} a JOIN {source} b ON a.customer_id = b.customer_id AND a.column_no < b.column_no GROUP BY ALL),
matches AS (
    SELECT column_name, arg_min(earlier, earlier_no) AS first_match, arg_min(strength, earlier_no) AS abs_r
    FROM pairs WHERE strength > {corr_limit} GROUP BY ALL)"""


def cleaning_stages_sql(null_limit: float = 33, corr_limit: float = 0.8) -> str:
    """Build the CTEs for all three cleaning stages, from ``numbers`` to ``cleaned``, both in long format."""
    return f"""{_missing_stage_sql(null_limit)}, {_outlier_stage_sql("filled")}, {_collinear_stage_sql("varied", corr_limit)},
cleaned AS (SELECT * FROM varied ANTI JOIN matches USING (column_name))"""


_CLEANED_CELLS = "SELECT customer_id, churn, column_name, x AS cell_value FROM cleaned"

CLEAN_SUBSCRIBERS = f"WITH {NUMBERS_CTE}, {cleaning_stages_sql()} {_CLEANED_CELLS}"

CLEAN_SUBSCRIBERS_STRICT = (
    f"WITH {NUMBERS_CTE}, {cleaning_stages_sql(0.33)} {_CLEANED_CELLS}"
)

CLEAN_EXPORT = f"""
WITH {LOADED}, numbers AS ({unpivot_numeric_sql("loaded", "customer_id, churn")}), {cleaning_stages_sql()} {_CLEANED_CELLS}"""

_DECISIONS = f"""{NUMBERS_CTE}, {_missing_stage_sql(33)}, {INDEPENDENCE},
text_facts AS (SELECT column_name, count(*) AS n_rows, count(*) - count(x) AS n_null FROM texts GROUP BY ALL),
modes AS (
    SELECT column_name, first(level_text ORDER BY n_stayed + n_churned DESC, level_text) AS commonest
    FROM levels GROUP BY ALL),
text_decided AS (
    SELECT *, {_missing_decision_sql(33, "p_value <= 0.05", "impute_mode")},
        if(decision = 'impute_mode', commonest, NULL) AS fill_text
    FROM text_facts JOIN independence USING (column_name) LEFT JOIN modes USING (column_name))"""

MISSING_VALUE_DECISIONS = f"""
WITH {_DECISIONS}
SELECT column_name, 100 * n_null / n_rows AS null_pct, decision, fill_number, fill_text
FROM (SELECT * FROM decided UNION ALL BY NAME SELECT * FROM text_decided)"""

FILL_MISSING_VALUES = f"""
WITH {_DECISIONS}
SELECT customer_id, column_name, x AS number_value, NULL::VARCHAR AS text_value FROM filled
UNION ALL
SELECT customer_id, column_name, NULL, coalesce(x, fill_text)
FROM texts JOIN text_decided USING (column_name) WHERE decision NOT LIKE 'drop%'"""

OUTLIER_FENCES = f"""
WITH {NUMBERS_CTE}, {_outlier_stage_sql("numbers")}
SELECT column_name, q1, median, q3, fence_low, fence_high,
    count(*) FILTER (x < fence_low) AS n_below, count(*) FILTER (x > fence_high) AS n_above, applies
FROM numbers JOIN limits USING (column_name) GROUP BY ALL"""

REPLACE_OUTLIERS = f"""
WITH {NUMBERS_CTE}, {_outlier_stage_sql("numbers")}
SELECT customer_id, churn, column_name, x AS cell_value, replaced FROM varied"""

COLLINEAR_COLUMNS = f"""
WITH {NUMBERS_CTE}, {_collinear_stage_sql("numbers", 0.8)}
SELECT column_name, first_match IS NOT NULL AS dropped, first_match, abs_r, printf('%.2f', abs_r) AS abs_r_text
FROM (SELECT DISTINCT column_name FROM numbers) LEFT JOIN matches USING (column_name)"""

CLEANING_AUDIT = f"""
WITH {NUMBERS_CTE}, {cleaning_stages_sql()},
replacements AS (SELECT column_name, count(*) AS n FROM fenced WHERE replaced GROUP BY ALL),
survivors AS (SELECT column_name, true AS kept, avg(x) AS mean_after FROM cleaned GROUP BY ALL)
SELECT column_name,
    CASE
        WHEN decision = 'drop_sparse' THEN 'sparse'
        WHEN decision = 'drop_weak' THEN 'weak'
        WHEN first_match IS NOT NULL THEN 'collinear'
        ELSE if(kept, 'kept', 'constant')
    END AS outcome,
    if(decision = 'impute_median', n_null, 0) AS n_filled, coalesce(n, 0) AS n_replaced,
    first_match, mean_before, mean_after
FROM decided
LEFT JOIN replacements USING (column_name)
LEFT JOIN matches USING (column_name)
LEFT JOIN survivors USING (column_name)"""


def _retained_columns_sql(null_limit: float, corr_limit: float) -> str:
    return f"""(
WITH {NUMBERS_CTE}, {cleaning_stages_sql(null_limit, corr_limit)},
survivors AS (SELECT column_no, column_name, count(*) - count(x) AS n_null FROM cleaned GROUP BY ALL)
SELECT {null_limit}::DOUBLE AS null_limit, {corr_limit}::DOUBLE AS corr_limit, count(*)::INT AS n_columns,
    coalesce(string_agg(column_name, ',' ORDER BY column_no), '') AS kept_columns,
    coalesce(sum(n_null), 0)::BIGINT AS n_null_cells
FROM survivors)"""


CLEANING_LIMIT_SWEEP = " UNION ALL ".join(
    _retained_columns_sql(null_limit, corr_limit)
    for null_limit in (0.33, 5, 20, 33, 50)
    for corr_limit in (0.7, 0.8, 0.9)
)
