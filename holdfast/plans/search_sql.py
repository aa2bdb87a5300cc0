"""DuckDB SQL equivalents of the ``search`` reports."""

from holdfast.plans.shared_sql import finite
from holdfast.schema import METRICS

_LATEST = """
latest AS (
    SELECT * REPLACE ([
        CASE WHEN entry IS NOT NULL THEN
            {'param_name': regexp_replace(entry.param_name, '^classifier__', ''), 'param_value': entry.param_value}
        END FOR entry IN params] AS params)
    FROM search_trials
    QUALIFY trial_id = max(trial_id) OVER (PARTITION BY search_id, family, candidate_no, fold_no))"""


def _aggregate_folds_sql(aggregate: str, metric: str) -> str:
    value = f"if(fold_no IN (0, 1), {finite(f'val_{metric}')}, NULL)"
    return f"CASE WHEN count({value}) = 2 THEN {aggregate}({value}) END"


_CANDIDATES = f"""{_LATEST},
candidates AS (
    SELECT search_id, family, candidate_no, any_value(params) FILTER (fold_no = 0) AS params,
        {", ".join(f"{_aggregate_folds_sql('avg', metric)} AS mean_{metric}" for metric in METRICS)},
        {_aggregate_folds_sql("stddev_pop", "roc_auc")} AS std_roc_auc
    FROM latest GROUP BY ALL)"""

SEARCH_CANDIDATE_RANKING = f"""
WITH {_CANDIDATES}
SELECT * EXCLUDE (params), if(mean_roc_auc IS NULL, NULL, rank() OVER merit)::INT AS family_rank
FROM candidates WINDOW merit AS (PARTITION BY search_id, family ORDER BY round(mean_roc_auc, 9) DESC NULLS LAST)"""

SEARCH_WINNERS = f"""
WITH {_CANDIDATES},
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY search_id ORDER BY round(mean_roc_auc, 9) DESC, candidate_no, family) AS place
    FROM candidates WHERE mean_roc_auc IS NOT NULL)
SELECT search_id, family, candidate_no, params, mean_roc_auc, place = 1 AS overall_best
FROM placed QUALIFY place = min(place) OVER (PARTITION BY search_id, family)"""

SEARCH_PARAMETER_EFFECTS = f"""
WITH {_LATEST},
entries AS (
    SELECT DISTINCT trial_id, search_id, family, val_roc_auc, unnest(params, recursive := true)
    FROM latest WHERE isfinite(val_roc_auc))
SELECT family, param_name, param_value, count(*) AS n_trials, count(DISTINCT search_id) AS n_searches,
    avg(val_roc_auc) AS mean_roc_auc, max(val_roc_auc) AS best_roc_auc
FROM entries WHERE param_name IS NOT NULL AND param_value IS NOT NULL GROUP BY ALL"""

SEARCH_PENDING_TRIALS = """
WITH searches AS (SELECT DISTINCT search_id FROM search_trials),
slots AS (
    SELECT *, unnest([0, 1]) AS fold_no
    FROM (SELECT search_id, unnest(range(1, 76))::INT AS candidate_no FROM searches))
SELECT search_id, candidate_no, fold_no, count(trial_id) AS n_attempts,
    if(n_attempts = 0, 'missing', 'failed') AS reason
FROM slots LEFT JOIN search_trials USING (search_id, candidate_no, fold_no)
GROUP BY search_id, candidate_no, fold_no
HAVING isfinite(first(val_roc_auc ORDER BY trial_id DESC)) IS NOT TRUE"""
