"""DuckDB SQL equivalents of the ``intake`` jobs."""

from holdfast.plans.shared_sql import SUMMARY_STATS, finite, column_names_sql
from holdfast.schema import ATTRIBUTES, KEY, NUMERIC_ATTRIBUTES, TARGET

_FIELD = '"(?:[^"]|"")*"|[^;"]*'

NUMBER_PATTERN = "'-?[0-9]+(,[0-9]+)?'"


def _parse_number_sql(cell: str) -> str:
    return f"CASE WHEN regexp_full_match({cell}, {NUMBER_PATTERN}) THEN replace({cell}, ',', '.')::DOUBLE END"


def _parse_text_sql(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ('', 'NA') THEN {cell} END"


_TYPED_ATTRIBUTES = ", ".join(
    f"{(_parse_number_sql if name in NUMERIC_ATTRIBUTES else _parse_text_sql)(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(ATTRIBUTES, 3)
)

CLASSIFIED_LINES = f"""
lines AS (SELECT *, regexp_replace(line_text, '\\r$', '') AS line FROM export_lines),
parsed AS (
    SELECT *, regexp_full_match(line || ';', '(?:(?:{_FIELD});){{38}}') AS well_formed,
        [if(field LIKE '"%', replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), field)
            FOR field IN regexp_extract_all(line || ';', '({_FIELD});', 1)] AS fields
    FROM lines),
classified AS (
    SELECT *,
        CASE
            WHEN line = '' THEN 'empty'
            WHEN starts_with(line, 'Customer_ID;') THEN 'header'
            WHEN NOT well_formed THEN 'malformed'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id'
            WHEN fields[2] NOT IN ('0', '1') THEN 'bad_churn'
        END AS reason
    FROM parsed)"""

LOADED = f"""{CLASSIFIED_LINES},
accepted AS (
    SELECT fields[1]::BIGINT AS customer_id, line_id, fields[2]::INT AS churn, {_TYPED_ATTRIBUTES}
    FROM classified WHERE reason IS NULL),
loaded AS (SELECT * FROM accepted QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id))"""

_CELLS = f"""{CLASSIFIED_LINES},
cells AS (
    SELECT {column_names_sql((KEY, TARGET, *ATTRIBUTES))}, unnest(fields) AS cell
    FROM classified WHERE well_formed AND reason IS DISTINCT FROM 'header')"""

LOAD_EXPORT = f"WITH {LOADED} SELECT * FROM loaded"

EXPORT_REJECTS = f"""
WITH {LOADED}
SELECT line_id, file_name, coalesce(reason, 'superseded') AS reason FROM classified ANTI JOIN loaded USING (line_id)"""

INFER_EXPORT_SCHEMA = f"""
WITH {_CELLS}
SELECT (column_no + 1)::INT AS column_no, column_name,
    count(*) FILTER (cell IN ('', 'NA')) AS n_missing,
    count(*) FILTER (regexp_full_match(cell, '-?[0-9]+')) AS n_integer,
    count(*) FILTER (regexp_full_match(cell, '-?[0-9]+,[0-9]+')) AS n_decimal,
    count(*) - n_missing - n_integer - n_decimal AS n_other,
    CASE WHEN n_other > 0 THEN 'string' WHEN n_integer = count(*) THEN 'bigint' ELSE 'double' END AS inferred_type
FROM cells GROUP BY cells.column_no, column_name"""

EXPLORE_EXPORT = f"""
WITH {_CELLS},
typed AS (
    SELECT column_name, column_name IN {NUMERIC_ATTRIBUTES} AS is_numeric, {_parse_number_sql("cell")} AS number,
        if(is_numeric, {finite("number")}, NULL) AS x,
        if(is_numeric, x IS NULL, cell IN ('', 'NA')) AS gap
    FROM cells WHERE column_no >= 2)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (gap) AS n_null, 100 * n_null / n_rows AS null_pct, {SUMMARY_STATS}
FROM typed GROUP BY column_name"""

PROFILE_ANY_EXPORT = f"""
WITH {CLASSIFIED_LINES},
readable AS (
    SELECT file_name, fields, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM parsed QUALIFY line != '' AND regexp_full_match(line || ';', '(?:(?:{_FIELD});)+')),
headers AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS column_name
    FROM readable WHERE is_header),
cells AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM readable WHERE NOT is_header),
kinds AS (
    SELECT *, {_parse_text_sql("cell")} AS filled, {_parse_number_sql("cell")} AS number,
        CASE
            WHEN count(filled) OVER own = 0 THEN 'empty'
            WHEN 2 * count(number) OVER own > count(filled) OVER own THEN 'number'
            ELSE 'text'
        END AS kind
    FROM headers LEFT JOIN cells USING (file_name, width, column_no) WINDOW own AS (PARTITION BY file_name, column_no)),
typed AS (SELECT *, if(kind = 'number', {finite("number")}, NULL) AS x, if(kind = 'text', filled, NULL) AS t FROM kinds)
SELECT file_name, column_no, column_name, kind, count(cell) AS n_rows, n_rows - count(x) - count(t) AS n_null,
    count(filled) FILTER (kind = 'number' AND number IS NULL) AS n_unparsed,
    100 * n_null / nullif(n_rows, 0) AS null_pct, {SUMMARY_STATS}, min(t) AS min_text, max(t) AS max_text
FROM typed GROUP BY file_name, column_no, column_name, kind"""

UPSERT_SUBSCRIBERS = f"""
WITH versions AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_at NULLS FIRST, update_id NULLS FIRST) AS age
    FROM (SELECT * FROM subscribers UNION ALL BY NAME SELECT * FROM subscriber_updates)
    WHERE customer_id IS NOT NULL)
SELECT customer_id, update_id, (arg_max(churn, age) FILTER (churn IS NOT NULL) OVER customer) AS churn,
    {", ".join(ATTRIBUTES)}
FROM versions WINDOW customer AS (PARTITION BY customer_id) QUALIFY age = max(age) OVER customer"""
