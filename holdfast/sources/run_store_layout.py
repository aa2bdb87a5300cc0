"""Serialize the run log to run store files; the inverse of ``run_store``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.session import checkpoint_df

_PATH_SEGMENT = "[A-Za-z0-9_-]++"
RUN_PATTERN = rf"\A{_PATH_SEGMENT}\z"
NAME_PATTERN = rf"\A{_PATH_SEGMENT}(?:/{_PATH_SEGMENT})*+\z"

# Strings that are safe to leave unquoted because YAML will not parse them as a number, boolean or null.
_YAML_PLAIN_SCALAR = (
    r"\A(?!(?i:y|n|yes|no|on|off|true|false|null)\z)[A-Za-z][A-Za-z0-9_-]*+\z"
)
# JSON does not escape these characters, but YAML treats them as line breaks or rejects them.
_UNPRINTABLE = r"[\x7F-\x9F\x{2028}\x{2029}\x{FEFF}\x{FFFE}\x{FFFF}]"


def _to_yaml_scalar(col_name: str) -> Column:
    """Format a string column as a single-line YAML scalar."""
    quoted = F.regexp_extract(F.to_json(F.array(col_name)), r"(?s)\A\[(.*)\]\z", 1)

    def escape_char(char: Column) -> Column:
        unicode_escape = F.concat(F.lit("\\"), F.format_string("u%04X", F.ascii(char)))
        return F.when(char.rlike(_UNPRINTABLE), unicode_escape).otherwise(char)

    return (
        F.when(F.col(col_name).rlike(_YAML_PLAIN_SCALAR), F.col(col_name))
        .when(
            F.col(col_name).rlike(_UNPRINTABLE),
            F.array_join(F.transform(F.split(quoted, ""), escape_char), ""),
        )
        .otherwise(quoted)
    )


def _build_yaml_files(
    df: DataFrame, path_cols: list[str], fields: Mapping[str, Column]
) -> DataFrame:
    lines = (
        F.format_string(f"{key}: %s\n", value.cast("string"))
        for key, value in sorted(fields.items())
    )
    path = F.concat_ws("/", *path_cols, F.lit("meta.yaml"))
    return df.select(path.alias("file_path"), F.concat(*lines).alias("file_text"))


def _assign_file_paths(
    entries_df: DataFrame, name_col: str, folder: str, runs_df: DataFrame
) -> DataFrame:
    """Deduplicate log entries and add ``file_path``, plus a rejection ``reason`` for those that cannot be written."""
    reason = F.when(F.col("experiment_id").isNull(), "unwritten_run").when(
        ~F.col(name_col).rlike(NAME_PATTERN), "bad_name"
    )
    path = F.concat_ws("/", "experiment_id", "run_id", F.lit(folder), name_col)
    joined_df = lookup_join(
        entries_df.distinct(),
        runs_df.select("run_id", "experiment_id"),
        ["run_id"],
        "left",
    )
    return checkpoint_df(joined_df.withColumns({"file_path": path, "reason": reason}))


def _build_metric_files(metrics_df: DataFrame) -> DataFrame:
    def format_line(entry: Column) -> Column:
        value = F.replace(
            F.lower(entry["metric_value"].cast("string")),
            F.lit("infinity"),
            F.lit("inf"),
        )
        return F.concat(
            F.concat_ws(" ", entry["time"], value, entry["step_no"]), F.lit("\n")
        )

    entries_df = metrics_df.select(
        "file_path", F.unix_millis("logged_at").alias("time"), "step_no", "metric_value"
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("time", "step_no", "metric_value"))
    ).alias("entries")
    per_file_df = entries_df.distinct().groupBy("file_path").agg(sorted_entries)
    return per_file_df.select(
        "file_path",
        F.array_join(F.transform("entries", format_line), "").alias("file_text"),
        F.size("entries").cast("bigint").alias("n_entries"),
        F.element_at("entries", -1)["metric_value"].alias("last_value"),
    )


def build_run_store_files(
    experiments_df: DataFrame,
    runs_df: DataFrame,
    params_df: DataFrame,
    metrics_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the run store files and the rejected rows. Metric files also have ``n_entries`` and ``last_value``.

    Runs are rejected if their ID is not path-safe. Parameters and metrics are rejected if their name is not
    path-safe or their run is missing or rejected.
    """
    has_valid_id = F.col("run_id").rlike(RUN_PATTERN)
    valid_runs_df = runs_df.filter(has_valid_id)
    param_paths_df = _assign_file_paths(
        params_df, "param_name", "params", valid_runs_df
    )
    metric_paths_df = _assign_file_paths(
        metrics_df, "metric_name", "metrics", valid_runs_df
    )
    experiment_fields = {
        "experiment_id": F.col("experiment_id"),
        "name": _to_yaml_scalar("experiment_name"),
        "lifecycle_stage": _to_yaml_scalar("lifecycle_stage"),
        "creation_time": F.unix_millis("created_at"),
    }
    run_fields = {
        "run_id": _to_yaml_scalar("run_id"),
        "experiment_id": F.col("experiment_id"),
        "run_name": _to_yaml_scalar("run_name"),
        "user_id": _to_yaml_scalar("user_name"),
        "status": F.col("run_status"),
        "lifecycle_stage": _to_yaml_scalar("lifecycle_stage"),
        "start_time": F.unix_millis("start_time"),
        "end_time": F.unix_millis("end_time"),
        "source_version": _to_yaml_scalar("source_commit"),
    }
    file_dfs = (
        _build_yaml_files(experiments_df, ["experiment_id"], experiment_fields),
        _build_yaml_files(valid_runs_df, ["experiment_id", "run_id"], run_fields),
        param_paths_df.filter("reason IS NULL").select(
            "file_path", F.col("param_value").alias("file_text")
        ),
        _build_metric_files(metric_paths_df.filter("reason IS NULL")),
    )

    def select_rejected(
        df: DataFrame, table_name: str, columns: list[str]
    ) -> DataFrame:
        row_json = F.to_json(
            F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        ).alias("row")
        return df.filter("reason IS NOT NULL").select(
            F.lit(table_name).alias("table"), "run_id", "reason", row_json
        )

    rejected_df = (
        select_rejected(
            runs_df.withColumn("reason", F.when(~has_valid_id, "bad_run_id")),
            "tracked_runs",
            runs_df.columns,
        )
        .union(select_rejected(param_paths_df, "run_params", params_df.columns))
        .union(select_rejected(metric_paths_df, "run_metrics", metrics_df.columns))
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), file_dfs),
        rejected_df,
    )
