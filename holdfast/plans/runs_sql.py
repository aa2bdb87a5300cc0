"""DuckDB SQL equivalents of the ``runs`` queries."""

from holdfast.plans.evaluation_sql import METRIC_ROWS, SCORES, metrics_sql
from holdfast.plans.shared_sql import finite
from holdfast.schema import METRICS

LATEST_METRICS = """
latest AS (
    SELECT DISTINCT ON (run_id, metric_name) run_id, metric_name, step_no, logged_at, metric_value
    FROM run_metrics ORDER BY step_no DESC, logged_at DESC, metric_value DESC)"""

_SETTINGS = ("criterion", "max_depth", "max_features", "n_estimators", "cv_folds")
_TESTED = tuple(f"test_{metric}" for metric in METRICS)


def _pivot_sql(aggregate: str, pivot_col: str, names: tuple[str, ...]) -> str:
    return ", ".join(
        f"{aggregate} FILTER ({pivot_col} = '{name}') AS {name}" for name in names
    )


def _duration_seconds_sql(start: str, end: str) -> str:
    return f"CASE WHEN {end} >= {start} THEN (epoch_us({end}) - epoch_us({start})) / 1e6 END"


def _millis_to_timestamp_sql(millis: str) -> str:
    return f"timezone('UTC', epoch_ms({millis}::BIGINT))"


def _run_files_sql(subdir: str, name: str) -> str:
    return f"""
    SELECT file_path, file_text, parts[2] AS run_id, array_to_string(parts[4:], '/') AS {name}
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM run_files)
    WHERE parts[1] <> '' AND run_id <> '' AND parts[3] = '{subdir}' AND {name} <> ''"""


def _last_yaml_value_sql(key: str, pattern: str) -> str:
    value = (
        f"[line[{len(key) + 3}:] FOR line IN lines IF starts_with(line, '{key}: ')][-1]"
    )
    return f"nullif(regexp_extract({value}, '^{pattern}$'), '')"


_RESULTS = f"""{LATEST_METRICS},
results AS (
    SELECT run_id, {_pivot_sql("max(metric_value)", "metric_name", (*_TESTED, "mean_train_roc_auc"))}
    FROM latest GROUP BY ALL)"""

RUN_COMPARISON = f"""
WITH {_RESULTS},
settings AS (SELECT run_id, {_pivot_sql("max(param_value)", "param_name", _SETTINGS)} FROM run_params GROUP BY ALL)
SELECT run_id, experiment_name, run_status, {", ".join(_SETTINGS + _TESTED)}
FROM tracked_runs
LEFT JOIN experiments USING (experiment_id)
LEFT JOIN settings USING (run_id)
LEFT JOIN results USING (run_id)"""

EXPERIMENT_LEADERBOARD = f"""
WITH {_RESULTS}
SELECT experiment_id,
    (row_number() OVER (PARTITION BY experiment_id ORDER BY test_roc_auc DESC, start_time, run_id))::INT AS run_rank,
    experiment_name, run_id, test_roc_auc, {finite("mean_train_roc_auc")} - test_roc_auc AS train_gap
FROM tracked_runs r JOIN experiments e USING (experiment_id) JOIN results USING (run_id)
WHERE run_status = 3 AND r.lifecycle_stage = 'active' AND e.lifecycle_stage = 'active' AND isfinite(test_roc_auc)
QUALIFY run_rank <= 3"""

RUN_STAGE_DURATIONS = f"""
WITH times AS (
    SELECT run_id, {_pivot_sql("min(logged_at)", "metric_name", ("mean_train_accuracy", "std_train_f1", "test_accuracy"))}
    FROM run_metrics GROUP BY ALL)
SELECT run_id, run_status, {_duration_seconds_sql("start_time", "end_time")} AS total_s,
    {_duration_seconds_sql("start_time", "mean_train_accuracy")} AS cv_s, {_duration_seconds_sql("std_train_f1", "test_accuracy")} AS fit_s
FROM tracked_runs LEFT JOIN times USING (run_id)"""

RUN_REPRODUCIBILITY = f"""
WITH {_RESULTS},
configured AS (
    SELECT run_id, list_sort(list(DISTINCT [param_name, param_value])) AS settings FROM run_params GROUP BY ALL)
SELECT min(run_id) AS first_run_id, source_commit, count(*) AS n_runs, min(test_roc_auc) AS min_roc_auc,
    max(test_roc_auc) AS max_roc_auc, min_roc_auc = max_roc_auc AS reproduced
FROM tracked_runs JOIN configured USING (run_id) JOIN results USING (run_id)
WHERE run_status = 3 AND source_commit IS NOT NULL AND isfinite(test_roc_auc)
GROUP BY source_commit, settings HAVING count(*) > 1"""

LOGGED_METRIC_CHECK = f"""
WITH {SCORES}, {LATEST_METRICS},
tested AS ({metrics_sql("scores WHERE data_split = 'test'", "run_id")}),
entries AS (
    SELECT run_id, 'test_' || metric_name AS metric_name, metric_value AS measured_value
    FROM (SELECT run_id, {METRIC_ROWS} FROM tested) WHERE metric_value IS NOT NULL)
SELECT entries.*, metric_value AS logged_value, abs({finite("metric_value")} - measured_value) <= 0.001 AS agrees
FROM entries LEFT JOIN latest USING (run_id, metric_name)"""

IMPORT_RUN_METRICS = rf"""
WITH files AS ({_run_files_sql("metrics", "metric_name")}),
lines AS (SELECT run_id, metric_name, unnest(string_split_regex(file_text, '\r?\n')) AS line FROM files),
entries AS (
    SELECT run_id, metric_name, {_millis_to_timestamp_sql("split_part(line, ' ', 1)")} AS logged_at,
        split_part(line, ' ', 3)::BIGINT AS step_no, split_part(line, ' ', 2)::DOUBLE AS metric_value
    FROM lines WHERE regexp_full_match(line, '\d{{1,13}} (nan|-?\d+(\.\d+)?([eE][-+]?\d+)?) \d{{1,18}}')),
logged AS (SELECT DISTINCT run_id, metric_name, logged_at, step_no, metric_value FROM run_metrics)
SELECT *, false AS is_new FROM logged
UNION ALL
SELECT *, true FROM (SELECT * FROM entries EXCEPT SELECT * FROM logged)"""

IMPORT_RUN_PARAMS = f"""
WITH files AS ({_run_files_sql("params", "param_name")}),
filed AS (SELECT run_id, param_name, arg_max(file_text, file_path) AS file_value FROM files GROUP BY ALL),
logged AS (SELECT DISTINCT run_id, param_name, param_value AS logged_value FROM run_params)
SELECT run_id, param_name, coalesce(logged_value, file_value) AS param_value,
    CASE
        WHEN logged_value IS NULL THEN 'inserted' WHEN logged_value <> file_value THEN 'conflict' ELSE 'unchanged'
    END AS outcome
FROM logged FULL JOIN filed USING (run_id, param_name)"""

MERGE_STORE_RUNS = rf"""
WITH files AS (
    SELECT file_path, string_split_regex(file_text, '\r?\n') AS lines
    FROM run_files WHERE regexp_full_match(file_path, '\d{{1,18}}/[^/]+/meta\.yaml')),
entries AS (
    SELECT file_path, split_part(file_path, '/', 2) AS run_id, split_part(file_path, '/', 1)::BIGINT AS experiment_id,
        {_last_yaml_value_sql("status", "[0-9]")}::INT AS run_status,
        {_millis_to_timestamp_sql(_last_yaml_value_sql("start_time", "[0-9]{1,13}"))} AS start_time,
        {_millis_to_timestamp_sql(_last_yaml_value_sql("end_time", "[0-9]{1,13}"))} AS end_time
    FROM files),
filed AS (
    SELECT DISTINCT ON (run_id) * FROM entries
    WHERE run_status IS NOT NULL AND start_time IS NOT NULL ORDER BY file_path DESC),
paired AS (
    SELECT run_id, known, filed,
        CASE
            WHEN known.run_id IS NULL THEN 'inserted'
            WHEN known.run_status = 1 AND filed.run_status <> 1 THEN 'updated'
            ELSE 'unchanged'
        END AS outcome
    FROM tracked_runs known FULL JOIN filed USING (run_id))
SELECT run_id, coalesce(known.experiment_id, filed.experiment_id) AS experiment_id,
    if(outcome = 'unchanged', known.run_status, filed.run_status) AS run_status,
    coalesce(known.start_time, filed.start_time) AS start_time,
    if(outcome = 'unchanged', known.end_time, filed.end_time) AS end_time, outcome
FROM paired"""

# Matches the output of log_holdout_metrics except for logged_at, which is set at write time.
UNLOGGED_HOLDOUT_METRICS = f"""
WITH {SCORES},
folds AS ({metrics_sql("scores WHERE data_split = 'holdout' AND fold_no IS NOT NULL", "run_id, fold_no")}),
entries AS (
    SELECT run_id, 'holdout_' || metric_name AS metric_name, fold_no::BIGINT AS step_no, metric_value
    FROM (SELECT run_id, fold_no, {METRIC_ROWS} FROM folds) WHERE metric_value IS NOT NULL)
SELECT * FROM entries ANTI JOIN run_metrics USING (run_id, metric_name, step_no)"""
