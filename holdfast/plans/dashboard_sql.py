"""DuckDB SQL equivalents of the ``dashboard`` jobs."""

from holdfast.plans.cleaning_sql import cleaning_stages_sql
from holdfast.plans.profiling_sql import BOX_STATISTICS, CHURN_SHARE, NUMERIC_HISTOGRAMS
from holdfast.plans.shared_sql import (
    NUMBERS_CTE,
    QUARTILES,
    TEXTS_CTE,
    fences,
    unpivot_numeric_sql,
)
from holdfast.schema import KEY, NUMERIC_ATTRIBUTES, TARGET

_LABEL = "upper(column_name[1]) || lower(column_name[2:]) AS label"

_NOTES = """
notes AS (
    SELECT DISTINCT ON (variable_name) variable_name AS column_name, line_no, meaning
    FROM variable_notes ORDER BY line_no DESC)"""

_DESCRIPTION = "if(line_no IS NULL, ' ', meaning) AS description"

COLUMN_CHART_ROUTES = f"""
WITH numbers AS ({unpivot_numeric_sql("subscribers", KEY, (TARGET, *NUMERIC_ATTRIBUTES))}), {TEXTS_CTE}, {_NOTES},
facts AS (
    SELECT column_name, count(DISTINCT x) AS n_distinct, count(x) < count(*) AS has_null, min(x) AS lo, max(x) AS hi,
        {QUARTILES}, {fences(1.5)}
    FROM numbers GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(DISTINCT x) AS n_distinct FROM texts GROUP BY ALL)
SELECT column_name, {_LABEL}, n_distinct,
    CASE
        WHEN column_name = 'churn' THEN 'pie'
        WHEN column_type = 'VARCHAR' OR n_distinct <= 5 THEN 'grouped_bars'
        WHEN column_type = 'DOUBLE' OR has_null THEN 'box'
        ELSE 'histogram'
    END AS chart,
    CASE WHEN chart = 'histogram' THEN if(n_distinct > 50, lo, fence_low) END AS axis_low,
    CASE WHEN chart = 'histogram' THEN if(n_distinct > 50, hi, fence_high) END AS axis_high,
    {_DESCRIPTION}
FROM facts JOIN (DESCRIBE subscribers) USING (column_name) LEFT JOIN notes USING (column_name)"""

LEVEL_COUNTS_BY_CHURN = f"""
WITH {NUMBERS_CTE}, {TEXTS_CTE}
SELECT column_name, x AS level_text, NULL::DOUBLE AS level_number, churn, count(*) AS n_customers
FROM texts WHERE x IS NOT NULL GROUP BY ALL
UNION ALL
SELECT column_name, NULL, x, churn, count(*)
FROM numbers SEMI JOIN (SELECT column_name FROM numbers GROUP BY ALL HAVING count(DISTINCT x) <= 5) USING (column_name)
WHERE x IS NOT NULL GROUP BY ALL"""

CLEANED_TABLE_DASHBOARD = f"""
WITH {NUMBERS_CTE}, {cleaning_stages_sql()}, {_NOTES},
shown AS (SELECT column_name, x FROM cleaned UNION ALL SELECT 'churn', churn FROM subscribers),
charts AS (
    SELECT column_name, count(DISTINCT x) AS n_distinct,
        CASE WHEN column_name = 'churn' THEN 'pie' WHEN n_distinct <= 5 THEN 'grouped_bars' ELSE 'box' END AS chart
    FROM shown GROUP BY column_name),
box_limits AS (
    SELECT column_name, {QUARTILES}, {fences(1.5)}
    FROM shown JOIN charts USING (column_name) WHERE chart = 'box' GROUP BY column_name),
boxes AS (
    SELECT column_name, q1, median, q3, min(x) AS whisker_low, max(x) AS whisker_high
    FROM shown JOIN box_limits USING (column_name) WHERE x BETWEEN fence_low AND fence_high GROUP BY ALL)
SELECT column_name, {_LABEL}, n_distinct, chart, q1, median, q3, whisker_low, whisker_high, {_DESCRIPTION}
FROM charts LEFT JOIN boxes USING (column_name) LEFT JOIN notes USING (column_name)"""

ANY_TABLE_DASHBOARD = f"""
WITH {NUMBERS_CTE}, routes AS ({COLUMN_CHART_ROUTES}),
boxes AS (FROM ({BOX_STATISTICS}) JOIN routes USING (column_name) WHERE chart IN ('box', 'histogram')),
marks AS (
    SELECT 'churn' AS column_name, 'share' AS mark, churn, share AS amount FROM ({CHURN_SHARE})
    UNION ALL BY NAME
    SELECT * EXCLUDE n_customers, 'count' AS mark, n_customers AS amount FROM ({LEVEL_COUNTS_BY_CHURN})
    UNION ALL BY NAME
    SELECT column_name, mark, amount
    FROM (UNPIVOT boxes ON q1, median, q3, whisker_low, whisker_high, axis_low, axis_high INTO NAME mark VALUE amount)
    UNION ALL BY NAME
    SELECT column_name, 'outlier' AS mark, x AS level_number, count(*) AS amount
    FROM numbers JOIN boxes USING (column_name) WHERE x NOT BETWEEN whisker_low AND whisker_high GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, 'bin' AS mark, bin_no AS level_number, n_customers AS amount
    FROM ({NUMERIC_HISTOGRAMS}) JOIN routes USING (column_name) WHERE chart = 'histogram')
SELECT column_name, chart, mark, level_text, level_number, churn, amount FROM marks JOIN routes USING (column_name)"""
