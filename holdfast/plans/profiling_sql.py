"""DuckDB SQL equivalents of the ``profiling`` queries."""

from holdfast.plans.shared_sql import (
    SUMMARY_STATS,
    NUMBER_QUARTILES_CTE,
    NUMBERS_CTE,
    QUARTILES,
    TEXTS_CTE,
    UPDATES_CTE,
    fences,
    unpivot_numeric_sql,
    pearson_sql,
    text_cells,
    utc_date_sql,
)
from holdfast.schema import CATEGORICAL_ATTRIBUTES, KEY, NUMERIC_ATTRIBUTES, TARGET

PREVIEW_SUBSCRIBERS = """
SELECT (row_number() OVER (ORDER BY customer_id))::INT AS row_no, * FROM subscribers ORDER BY customer_id LIMIT 5"""

NULL_PROFILE = f"""
WITH numbers AS ({unpivot_numeric_sql("subscribers", KEY, (KEY, TARGET, *NUMERIC_ATTRIBUTES))}), {TEXTS_CTE},
cells AS (
    SELECT column_name, x IS NULL AS gap FROM numbers UNION ALL SELECT column_name, x IS NULL FROM texts),
declared AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no,
        CASE column_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'text' ELSE 'integer' END AS kind
    FROM (DESCRIBE subscribers))
SELECT column_name, column_no, kind, count(*) AS n_rows, count(*) FILTER (NOT gap) AS n_filled,
    count(*) FILTER (gap) AS n_null, 100 * n_null / n_rows AS null_pct
FROM declared JOIN cells USING (column_name)
GROUP BY column_name, column_no, kind"""

DESCRIBE_NUMERIC = f"""
WITH {NUMBERS_CTE}
SELECT column_name, count(x) AS n_filled, count(*) - count(x) AS n_null, {SUMMARY_STATS} FROM numbers GROUP BY ALL"""

DESCRIBE_TEXT = f"""
WITH {TEXTS_CTE}, counted AS (SELECT *, count(x) OVER (PARTITION BY column_name, x) AS n FROM texts)
SELECT column_name, count(x) AS n_filled, count(*) - count(x) AS n_null, count(DISTINCT x) AS n_distinct,
    min(x) AS min_text, max(x) AS max_text, first(x ORDER BY n DESC, x) AS mode_text, max(n) AS n_mode
FROM counted GROUP BY ALL"""

CHURN_SHARE = """
SELECT churn, count(*) AS n_customers, count(*) / (SELECT count(*) FROM subscribers) AS share
FROM subscribers GROUP BY churn"""

CONSTANT_COLUMNS = f"""
WITH {NUMBERS_CTE}, {TEXTS_CTE},
facts AS (
    SELECT column_name, count(x) < count(*) AS has_null, count(DISTINCT x) = 1 AS single_valued
    FROM numbers GROUP BY ALL
    UNION ALL
    SELECT column_name, count(x) < count(*), count(DISTINCT x) = 1 FROM texts GROUP BY ALL)
SELECT *, single_valued AND NOT has_null AS is_constant FROM facts"""

NUMERIC_HISTOGRAMS = f"""
WITH {NUMBERS_CTE},
ranges AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM numbers WHERE x IS NOT NULL GROUP BY ALL),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, 20)))::INT AS bin_no FROM ranges),
binned AS (
    SELECT column_name, x, if(lo = hi, 0, least(floor(20 * (x - lo) / (hi - lo)), 19))::INT AS bin_no
    FROM numbers JOIN ranges USING (column_name) WHERE x IS NOT NULL)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 20 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 20 AS bin_high,
    count(x) AS n_customers
FROM bins LEFT JOIN binned USING (column_name, bin_no) GROUP BY ALL"""

_BOXED = f"{NUMBER_QUARTILES_CTE}, boxed AS (SELECT *, {fences(1.5)} FROM numbers JOIN quartiles USING (column_name))"

BOX_STATISTICS = f"""
WITH {_BOXED}
SELECT column_name, count(x) AS n_values, q1, median, q3,
    min(x) FILTER (x >= fence_low) AS whisker_low, max(x) FILTER (x <= fence_high) AS whisker_high,
    count(*) FILTER (x < fence_low) AS n_below, count(*) FILTER (x > fence_high) AS n_above
FROM boxed WHERE x IS NOT NULL GROUP BY ALL"""

EXTREME_VALUES = f"""
WITH {_BOXED},
beyond AS (SELECT *, greatest(fence_low - x, x - fence_high) AS excess FROM boxed WHERE x < fence_low OR x > fence_high)
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY round(excess, 6) DESC, customer_id))::INT AS outlier_rank,
    customer_id, x AS cell_value, if(x < fence_low, 'low', 'high') AS side, excess
FROM beyond QUALIFY outlier_rank <= 20"""

AREA_COLUMN_PROFILES = f"""
WITH {NUMBERS_CTE},
areas AS (
    SELECT service_area, column_name, count(x) AS n_values, 100 * (count(*) - count(x)) / count(*) AS null_pct,
        {QUARTILES}, {fences(3)}, {pearson_sql("x", TARGET)} AS r
    FROM numbers GROUP BY service_area, column_name)
SELECT a.service_area, a.column_name, n_values, null_pct, q1, median, q3,
    count(*) FILTER (x < fence_low OR x > fence_high) AS n_outliers, r
FROM areas a JOIN numbers n ON a.column_name = n.column_name AND a.service_area IS NOT DISTINCT FROM n.service_area
GROUP BY ALL"""

UPDATE_FIT_CHECK = f"""
WITH {NUMBER_QUARTILES_CTE}, {TEXTS_CTE}, {UPDATES_CTE},
dated AS (SELECT *, {utc_date_sql("snapshot_at")} AS snapshot_day FROM updates WHERE snapshot_at IS NOT NULL),
classified AS (
    SELECT snapshot_day, column_name, x IS NOT NULL AS filled, x BETWEEN fence_low AND fence_high AS fits
    FROM ({unpivot_numeric_sql("dated", "snapshot_day")}) JOIN (SELECT *, {fences(3)} FROM quartiles) USING (column_name)
    UNION ALL
    SELECT snapshot_day, column_name, x IS NOT NULL, known
    FROM ({text_cells("dated", "snapshot_day", CATEGORICAL_ATTRIBUTES)})
    LEFT JOIN (SELECT DISTINCT column_name, x, true AS known FROM texts) USING (column_name, x))
SELECT snapshot_day, column_name, count(*) FILTER (filled) AS n_values,
    count(*) FILTER (filled AND fits IS NOT TRUE) AS n_foreign, n_foreign / nullif(n_values, 0) AS foreign_share
FROM classified GROUP BY snapshot_day, column_name"""
