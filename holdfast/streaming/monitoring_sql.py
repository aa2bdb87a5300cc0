"""DuckDB SQL equivalents of the final results of the ``monitoring`` jobs."""

from holdfast.plans.evaluation_sql import SCORES, THRESHOLD_METRICS
from holdfast.plans.runs_sql import LATEST_METRICS
from holdfast.plans.shared_sql import (
    UPDATES_CTE,
    unpivot_numeric_sql,
    text_cells,
    utc_date_sql,
)

STREAM_DAILY_NULL_RATES = f"""
WITH {UPDATES_CTE},
cells AS (
    SELECT snapshot_at, column_name, x IS NULL AS gap FROM ({unpivot_numeric_sql("updates", "snapshot_at")})
    UNION ALL
    SELECT snapshot_at, column_name, x IS NULL FROM ({text_cells("updates", "snapshot_at")}))
SELECT {utc_date_sql("snapshot_at")} AS snapshot_day, column_name, count(*) AS n_rows, count(*) FILTER (gap) AS n_null,
    100 * n_null / n_rows AS null_pct, 100 * n_null > 33 * n_rows AS too_sparse
FROM cells WHERE snapshot_at IS NOT NULL GROUP BY snapshot_day, column_name"""

STREAM_DAILY_MODEL_QUALITY = f"""
WITH {SCORES}
SELECT run_id, {utc_date_sql("scored_at")} AS scored_day, {THRESHOLD_METRICS}
FROM scores WHERE data_split IN ('holdout', 'test') GROUP BY run_id, scored_day"""

STREAM_LATEST_METRICS = f"WITH {LATEST_METRICS} SELECT * FROM latest"
