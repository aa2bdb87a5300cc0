"""DuckDB SQL equivalents of the ``features`` jobs."""

from itertools import combinations

from holdfast.plans.shared_sql import (
    F_SCORE,
    NUMBER_QUARTILES_CTE,
    QUARTILES,
    UPDATES_CTE,
    finite,
    unpivot_numeric_sql,
    text_cells,
)
from holdfast.schema import CATEGORICAL_ATTRIBUTES, NUMERIC_ATTRIBUTES

_SCALED = "(x - median) / if(q3 = q1, 1, q3 - q1)"

STRATIFIED_FOLDS = """
SELECT customer_id, churn, (ntile(5) OVER (PARTITION BY churn ORDER BY customer_id) - 1)::INT AS fold_no
FROM subscribers"""

ROBUST_SCALE_UPDATES = f"""
WITH {NUMBER_QUARTILES_CTE}, {UPDATES_CTE}
SELECT update_id, column_name, {_SCALED} AS scaled_value
FROM ({unpivot_numeric_sql("updates", "update_id")}) LEFT JOIN quartiles USING (column_name)"""

INTERACTION_FEATURES = f"""
SELECT customer_id, [{", ".join([*NUMERIC_ATTRIBUTES, *map(" * ".join, combinations(NUMERIC_ATTRIBUTES, 2))])}] AS features
FROM (SELECT customer_id, {", ".join(f"{finite(name)} AS {name}" for name in NUMERIC_ATTRIBUTES)} FROM subscribers)"""

ONE_HOT_ENCODE_UPDATES = f"""
WITH {UPDATES_CTE},
levels AS (
    SELECT column_no, x, (row_number() OVER (ORDER BY column_no, x NULLS LAST) - 1)::INT AS place
    FROM ({text_cells("subscribers", "customer_id", CATEGORICAL_ATTRIBUTES)}) GROUP BY column_no, x)
SELECT update_id, (SELECT count(*) FROM levels)::INT AS width,
    coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_positions,
    (count(*) - count(place))::INT AS n_unknown
FROM ({text_cells("updates", "update_id", CATEGORICAL_ATTRIBUTES)}) c
LEFT JOIN levels l ON c.column_no = l.column_no AND c.x IS NOT DISTINCT FROM l.x
GROUP BY update_id"""

_INDICATORS = f"""
    UNION ALL
    SELECT customer_id, churn, column_name || '=' || level, (x IS NOT DISTINCT FROM level)::DOUBLE,
        -2, column_no, level
    FROM ({text_cells("subscribers", "customer_id, churn", CATEGORICAL_ATTRIBUTES)})
    JOIN (SELECT DISTINCT column_no, x AS level FROM ({text_cells("subscribers", "churn", CATEGORICAL_ATTRIBUTES)}))
    USING (column_no) WHERE level IS NOT NULL"""


def _ranked_features_sql(source: str, extra_candidates_sql: str = "") -> str:
    """Build the long-format ``candidates`` CTE and its ``ranking``; ``major``, ``minor`` and ``level`` break ties."""
    return f"""
numbers AS ({unpivot_numeric_sql(source, "customer_id, churn")}),
scaled AS (
    SELECT customer_id, churn, column_no, column_name, coalesce({_SCALED}, 0) AS x
    FROM numbers JOIN (SELECT column_name, {QUARTILES} FROM numbers GROUP BY ALL) USING (column_name)),
candidates AS (
    SELECT customer_id, churn, column_name AS feature_name, x, -1 AS major, column_no AS minor, '' AS level FROM scaled
    UNION ALL
    SELECT a.customer_id, a.churn, a.column_name || '*' || b.column_name, a.x * b.x, a.column_no, b.column_no, ''
    FROM scaled a JOIN scaled b ON a.customer_id = b.customer_id AND a.column_no < b.column_no {extra_candidates_sql}),
ranking AS (
    SELECT (row_number() OVER (
            ORDER BY printf('%.10e', f_score)::DOUBLE DESC NULLS LAST, major DESC, minor DESC, level DESC
        ))::INT AS feature_rank, feature_name, f_score
    FROM (SELECT feature_name, major, minor, level, {F_SCORE} AS f_score FROM candidates GROUP BY ALL))"""


SELECT_TOP_FEATURES = f"WITH {_ranked_features_sql('subscribers')} SELECT * FROM ranking WHERE feature_rank <= 20"

SELECTED_FEATURE_MATRIX = f"""
WITH {_ranked_features_sql("subscribers", _INDICATORS)}
SELECT customer_id, feature_name, x AS feature_value
FROM candidates JOIN ranking USING (feature_name) WHERE feature_rank <= 10"""

FOLD_FEATURE_SELECTION = " UNION ALL ".join(
    f"""(
WITH others AS (SELECT * FROM subscribers JOIN ({STRATIFIED_FOLDS}) USING (customer_id, churn) WHERE fold_no <> {fold}),
{_ranked_features_sql("others")}
SELECT {fold} AS fold_no, * FROM ranking WHERE feature_rank <= 10)"""
    for fold in range(5)
)
