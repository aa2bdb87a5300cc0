"""DuckDB SQL equivalents of the final results of the ``arrivals`` jobs."""

from holdfast.plans.cleaning_sql import cleaning_stages_sql
from holdfast.plans.intake_sql import CLASSIFIED_LINES, NUMBER_PATTERN
from holdfast.plans.shared_sql import NUMBERS_CTE, UPDATES_CTE, unpivot_numeric_sql

STREAM_EXPORT_INTAKE = f"""
WITH {CLASSIFIED_LINES}
SELECT file_name, count(*) FILTER (reason IN ('empty', 'header')) AS n_skipped,
    count(*) FILTER (reason IS NULL) AS n_accepted, count(*) - n_skipped - n_accepted AS n_rejected,
    coalesce(sum(len([
        cell FOR cell IN fields[3:28] IF cell NOT IN ('', 'NA') AND NOT regexp_full_match(cell, {NUMBER_PATTERN})
    ])) FILTER (reason IS NULL), 0)::BIGINT AS n_bad_cells
FROM classified GROUP BY file_name"""

STREAM_CLEAN_UPDATES = f"""
WITH {NUMBERS_CTE}, {cleaning_stages_sql()}, {UPDATES_CTE}
SELECT update_id, column_name, customer_id,
    if(applies AND (x < fence_low OR x > fence_high), median, coalesce(x, fill_number)) AS cell_value
FROM ({unpivot_numeric_sql("updates", "update_id, customer_id")})
JOIN decided USING (column_name)
JOIN limits USING (column_name)
SEMI JOIN cleaned USING (column_name)"""
