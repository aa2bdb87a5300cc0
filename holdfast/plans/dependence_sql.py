"""DuckDB SQL equivalents of the ``dependence`` jobs."""

from holdfast.plans.shared_sql import F_SCORE, NUMBERS_CTE, TEXTS_CTE, pearson_sql

CHURN_CORRELATIONS = f"""
WITH {NUMBERS_CTE} SELECT column_name, count(x) AS n_pairs, {pearson_sql("x", "churn")} AS r FROM numbers GROUP BY ALL"""

ANOVA_F_SCORES = f"""
WITH {NUMBERS_CTE}
SELECT column_name, count(x) AS n_values, avg(x) FILTER (churn = 0) AS mean_stayed,
    avg(x) FILTER (churn = 1) AS mean_churned, {F_SCORE} AS f_score
FROM numbers GROUP BY ALL"""

_CROSSTABS = f"""{TEXTS_CTE},
levels AS (
    SELECT column_name, x AS level_text,
        count(*) FILTER (churn = 0) AS n_stayed, count(*) FILTER (churn = 1) AS n_churned
    FROM texts WHERE x IS NOT NULL GROUP BY ALL),
crosstabs AS (
    SELECT *,
        (n_stayed + n_churned) * sum(n_stayed) OVER whole / sum(n_stayed + n_churned) OVER whole AS expected_stayed,
        (n_stayed + n_churned) * sum(n_churned) OVER whole / sum(n_stayed + n_churned) OVER whole AS expected_churned
    FROM levels WINDOW whole AS (PARTITION BY column_name))"""

CHURN_CROSSTABS = f"WITH {_CROSSTABS} SELECT * FROM crosstabs"

# With h = statistic / 2, the chi-square upper tail is the sum of exp(-h) h^a / a! over a = dof/2 - 1, dof/2 - 2, ... >= 0.
# An odd dof adds erfc(sqrt(h)). DuckDB has no erfc, so approximate it with Craig's integral and the midpoint rule.
INDEPENDENCE = f"""{_CROSSTABS},
shapes AS (
    SELECT column_no, column_name, count(DISTINCT x) AS n_levels,
        if(count(x) = 0, 0, (n_levels - 1) * (count(DISTINCT churn) FILTER (x IS NOT NULL) - 1)) AS dof,
        if(dof = 1, 0.5, 0) AS correction
    FROM texts GROUP BY column_no, column_name),
statistics AS (
    SELECT column_no, column_name, n_levels, dof,
        sum(if(dof = 0, 0, pow(greatest(abs(n_stayed - expected_stayed) - correction, 0), 2) / expected_stayed
            + pow(greatest(abs(n_churned - expected_churned) - correction, 0), 2) / expected_churned)) AS statistic
    FROM shapes LEFT JOIN crosstabs USING (column_name) GROUP BY ALL),
tails AS (
    SELECT *, statistic / 2 AS h,
        CASE WHEN h = 0 THEN 1 ELSE
            coalesce(list_sum([exp((dof / 2 - i) * ln(h) - h - lgamma(dof / 2 - i + 1))
                FOR i IN range(1, dof // 2 + 1)]), 0)
            + (dof % 2) * list_avg([exp(-h / pow(sin((i + 0.5) * pi() / 40000), 2)) FOR i IN range(20000)])
        END AS tail
    FROM statistics),
independence AS (SELECT *, if(tail < 1e-200, 0, least(tail, 1)) AS p_value FROM tails)"""

CHI_SQUARE_TESTS = f"""
WITH {INDEPENDENCE}
SELECT column_name, n_levels, dof, statistic, p_value, p_value <= 0.05 AS significant,
    (row_number() OVER (ORDER BY p_value, column_no))::INT AS p_rank
FROM independence"""

CORRELATION_MATRIX = f"""
WITH {NUMBERS_CTE}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
    {pearson_sql("a.x", "b.x")} AS r, abs(r) AS abs_r
FROM numbers a JOIN numbers b ON a.customer_id = b.customer_id AND a.column_no < b.column_no
GROUP BY column_a, column_b"""
