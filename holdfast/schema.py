"""Customer column definitions and the declared schemas of all tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

KEY = "customer_id"
TARGET = "churn"

# ID, label and split columns. Every other numeric or string column of a customer table is an attribute.
NON_ATTRIBUTES = (KEY, TARGET, "line_id", "update_id", "data_split", "fold_no")
FREE_TEXT_ATTRIBUTES = ("care_note",)

# Customer attributes and their declared types, in column order.
ATTRIBUTE_TYPES = {
    "minutes_mean": "double",
    "calls_mean": "double",
    "peak_calls_mean": "double",
    "revenue_mean": "double",
    "recurring_charge": "double",
    "overage_minutes": "double",
    "minutes_change": "double",
    "roam_minutes": "double",
    "data_gb": "double",
    "dropped_calls": "double",
    "care_calls": "int",
    "tenure_months": "int",
    "activation_epoch": "bigint",
    "actvsubs": "int",
    "uniqsubs": "int",
    "handsets_owned": "int",
    "handset_price": "double",
    "handset_age_days": "int",
    "late_payments": "int",
    "balance_due": "double",
    "income_band": "int",
    "survey_score": "int",
    "cars_owned": "int",
    "paperless_flag": "int",
    "cycle_days": "int",
    "fax_minutes": "double",
    "service_area": "string",
    "plan_code": "string",
    "credit_class": "string",
    "handset_class": "string",
    "refurbished": "string",
    "has_children": "string",
    "marital_code": "string",
    "dwelling_size": "string",
    "mail_consent": "string",
    "care_note": "string",
}

ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
NUMERIC_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if ATTRIBUTE_TYPES[name] != "string"
)
TEXT_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if ATTRIBUTE_TYPES[name] == "string"
)
CATEGORICAL_ATTRIBUTES = tuple(
    name for name in TEXT_ATTRIBUTES if name not in FREE_TEXT_ATTRIBUTES
)

# Feature subset used by the logistic regression and k-NN models.
CORE_FEATURES = (
    "minutes_mean",
    "minutes_change",
    "data_gb",
    "care_calls",
    "tenure_months",
    "handset_price",
    "handset_age_days",
    "late_payments",
)

METRICS = ("accuracy", "roc_auc", "recall", "precision", "f1")


def metric_fields(prefix: str) -> str:
    """Return a DDL schema string with one prefixed column per metric."""
    return ", ".join(f"{prefix}_{metric} double" for metric in METRICS)


_CUSTOMER_SCHEMA = ", ".join(
    [
        f"{KEY} bigint",
        f"{TARGET} int",
        *(f"{n} {t}" for n, t in ATTRIBUTE_TYPES.items()),
    ]
)

TABLE_SCHEMAS = {
    "subscribers": _CUSTOMER_SCHEMA,
    "subscriber_updates": f"update_id bigint, snapshot_at timestamp, {_CUSTOMER_SCHEMA}",
    "export_lines": "line_id bigint, file_name string, line_text string",
    "variable_notes": "line_no bigint, variable_name string, meaning string",
    "model_scores": (
        "run_id string, customer_id bigint, data_split string, fold_no int, churn int, "
        "score double, scored_at timestamp"
    ),
    "experiments": "experiment_id bigint, experiment_name string, lifecycle_stage string, created_at timestamp",
    "tracked_runs": (
        "run_id string, experiment_id bigint, run_name string, user_name string, run_status int, "
        "lifecycle_stage string, start_time timestamp, end_time timestamp, source_commit string"
    ),
    "run_params": "run_id string, param_name string, param_value string",
    "run_metrics": "run_id string, logged_at timestamp, metric_name string, metric_value double, step_no bigint",
    "run_files": "file_path string, file_text string",
    "search_trials": (
        "trial_id bigint, search_id bigint, family string, candidate_no int, fold_no int, "
        "params array<struct<param_name: string, param_value: string>>, finished_at timestamp, "
        + metric_fields("val")
    ),
}

# Values of tracked_runs.run_status.
RUNNING, FINISHED, FAILED = 1, 3, 4


def _attributes(customers: DataFrame, *data_types: type[DataType]) -> list[str]:
    return [
        f.name
        for f in customers.schema
        if isinstance(f.dataType, data_types) and f.name not in NON_ATTRIBUTES
    ]


def all_attributes(customers: DataFrame) -> list[str]:
    return _attributes(customers, NumericType, StringType)


def numeric_attributes(customers: DataFrame) -> list[str]:
    return _attributes(customers, NumericType)


def text_attributes(customers: DataFrame) -> list[str]:
    return _attributes(customers, StringType)


def categorical_attributes(customers: DataFrame) -> list[str]:
    return [
        name for name in text_attributes(customers) if name not in FREE_TEXT_ATTRIBUTES
    ]
