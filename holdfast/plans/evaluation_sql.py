"""DuckDB SQL equivalents of the ``evaluation`` jobs."""

from holdfast.schema import METRICS

SCORES = (
    "scores AS (SELECT * FROM model_scores WHERE churn IS NOT NULL AND isfinite(score))"
)

THRESHOLD_METRICS = """
    count(*) FILTER (score > 0.5 AND churn = 1) AS tp, count(*) FILTER (score > 0.5 AND churn = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND churn = 0) AS tn, count(*) FILTER (score <= 0.5 AND churn = 1) AS fn,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

METRIC_ROWS = f"""unnest({list(METRICS)}) AS metric_name, unnest(["{'", "'.join(METRICS)}"]) AS metric_value"""


def metrics_sql(source: str, keys: str) -> str:
    """Build a query for class counts and all five metrics per group. ROC AUC uses the Mann-Whitney sum of mid-ranks."""
    return f"""
SELECT {keys}, {THRESHOLD_METRICS}, tp + fn AS n_positive, fp + tn AS n_negative,
    (sum(mid_rank) FILTER (churn = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
        + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
    FROM {source})
GROUP BY {keys}"""


_FOLD_SIDE = "run_id, data_split, fold_no"

CLASSIFICATION_METRICS = f"WITH {SCORES} SELECT {_FOLD_SIDE}, {THRESHOLD_METRICS} FROM scores GROUP BY {_FOLD_SIDE}"

ROC_AUC_BY_FOLD = f"""
WITH {SCORES} SELECT {_FOLD_SIDE}, n_positive, n_negative, roc_auc FROM ({metrics_sql("scores", _FOLD_SIDE)})"""

ROC_CURVE_POINTS = f"""
WITH {SCORES}
SELECT DISTINCT run_id, score AS threshold,
    (sum(churn) OVER at_least)::BIGINT AS tp, (sum(1 - churn) OVER at_least)::BIGINT AS fp,
    tp / nullif(sum(churn) OVER run, 0) AS tpr, fp / nullif(sum(1 - churn) OVER run, 0) AS fpr
FROM scores WHERE data_split = 'test'
WINDOW run AS (PARTITION BY run_id), at_least AS (PARTITION BY run_id ORDER BY score DESC)"""

BEST_DECISION_THRESHOLDS = f"""
WITH {SCORES},
points AS (
    SELECT run_id, score AS threshold, count(*) OVER at_least AS n_flagged, sum(churn) OVER at_least AS tp,
        sum(churn) OVER (PARTITION BY run_id) AS n_positive
    FROM scores WHERE data_split = 'holdout' WINDOW at_least AS (PARTITION BY run_id ORDER BY score DESC))
SELECT DISTINCT ON (run_id) run_id, threshold, n_flagged, tp / n_flagged AS "precision", tp / n_positive AS recall,
    2 * tp / (n_flagged + n_positive) AS f1
FROM points WHERE n_positive > 0 ORDER BY f1 DESC, threshold DESC"""

RISK_DECILE_LIFT = f"""
WITH {SCORES},
placed AS (
    SELECT run_id, score, avg(churn) OVER (PARTITION BY run_id, score) AS tied_churn,
        row_number() OVER (PARTITION BY run_id ORDER BY score DESC) - 1 AS n_higher,
        count(*) OVER (PARTITION BY run_id) AS n_rows
    FROM scores WHERE data_split = 'test'),
called AS (
    SELECT *, least(greatest(decile * n_rows / 10 - n_higher, 0), 1) AS part
    FROM (SELECT *, unnest(range(1, 11))::INT AS decile FROM placed))
SELECT run_id, decile, min(score) FILTER (part > 0) AS lowest_score,
    sum(part * tied_churn) / nullif(sum(tied_churn), 0) AS gain, gain * 10 / decile AS lift
FROM called GROUP BY run_id, decile"""

CROSS_VALIDATION_SUMMARY = f"""
WITH {SCORES},
folds AS ({metrics_sql("scores WHERE data_split IN ('train', 'holdout') AND fold_no IS NOT NULL", _FOLD_SIDE)})
SELECT run_id, data_split, metric_name, count(metric_value)::INT AS n_folds,
    avg(metric_value) AS mean_value, stddev_pop(metric_value) AS std_value
FROM (SELECT run_id, data_split, {METRIC_ROWS} FROM folds) GROUP BY ALL"""

AREA_MODEL_QUALITY = f"""
WITH {SCORES},
located AS (
    SELECT scores.*, service_area FROM scores LEFT JOIN subscribers USING (customer_id) WHERE data_split = 'test')
SELECT run_id, service_area, n_positive + n_negative AS n_rows, accuracy, roc_auc
FROM ({metrics_sql("located", "run_id, service_area")})"""

TOP_CHURN_RISK = """
WITH newest AS (
    SELECT customer_id, first(score ORDER BY scored_at DESC, score DESC) AS score
    FROM model_scores WHERE isfinite(score) AND data_split IN ('holdout', 'test') GROUP BY ALL)
SELECT service_area, (row_number() OVER (PARTITION BY service_area ORDER BY score DESC, customer_id))::INT AS risk_rank,
    customer_id, score
FROM subscribers JOIN newest USING (customer_id) WHERE churn = 0 QUALIFY risk_rank <= 100"""

_ORDERED = "(sign(leaver.{0} - stayer.{0}) + 1) / 2"

COMPARE_WITH_INCUMBENT = f"""
WITH newest AS (
    SELECT DISTINCT ON (run_id, customer_id) run_id, customer_id, score, subscribers.churn
    FROM model_scores JOIN subscribers USING (customer_id)
    WHERE data_split IN ('holdout', 'test') AND isfinite(score) ORDER BY scored_at DESC, score DESC),
incumbent AS (SELECT run_id FROM newest GROUP BY ALL ORDER BY count(*) DESC, run_id LIMIT 1),
shared AS (
    SELECT own.*, used.run_id AS incumbent_run_id, used.score AS used_score
    FROM newest own JOIN (FROM newest SEMI JOIN incumbent USING (run_id)) used USING (customer_id)
    WHERE own.run_id != used.run_id),
pairs AS (
    SELECT run_id, leaver.customer_id AS leaver_id, stayer.customer_id AS stayer_id,
        {_ORDERED.format("score")} AS own, {_ORDERED.format("used_score")} AS used
    FROM shared leaver JOIN shared stayer USING (run_id) WHERE leaver.churn = 1 AND stayer.churn = 0),
placements AS (
    SELECT run_id, leaver_id IS NULL AS stayed, (sum(own) - sum(used)) / count(*) AS gain
    FROM pairs GROUP BY run_id, GROUPING SETS (leaver_id, stayer_id)),
errors AS (
    SELECT run_id, CASE WHEN count(variance) = 2 THEN sqrt(sum(variance)) END AS std_error
    FROM (SELECT run_id, var_samp(gain) / count(*) AS variance FROM placements GROUP BY run_id, stayed) GROUP BY ALL)
SELECT *,
    CASE
        WHEN roc_auc - incumbent_roc_auc > 1.96 * std_error THEN 'better'
        WHEN roc_auc - incumbent_roc_auc < -1.96 * std_error THEN 'worse'
        ELSE 'undecided'
    END AS verdict
FROM (SELECT run_id, incumbent_run_id, count(*) AS n_shared FROM shared GROUP BY ALL)
LEFT JOIN (SELECT run_id, avg(own) AS roc_auc, avg(used) AS incumbent_roc_auc FROM pairs GROUP BY ALL) USING (run_id)
LEFT JOIN errors USING (run_id)"""
