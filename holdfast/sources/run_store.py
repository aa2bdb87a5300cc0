"""Read and parse a file-based run store.

``EXPERIMENT/RUN/meta.yaml`` contains ``key: value`` lines, ``EXPERIMENT/RUN/params/NAME`` a raw value and
``EXPERIMENT/RUN/metrics/NAME`` lines of ``epoch_ms value step``. Only NAME may contain slashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources import files
from holdfast.sources.file_trees import read_file_tree
from holdfast.sources.inputs import read_table

_RUN_PATH = r"\A([0-9]{1,18})/([^/]+)/meta\.yaml\z"
_METRIC_LINE = (
    r"\A[0-9]{1,13} (?:nan|-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?) [0-9]{1,18}\z"
)
_EPOCH_MILLIS = r"\A[0-9]{1,13}\z"


def read_run_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files under ``data_dir/run_store``, or the ``run_files`` table if that directory does not exist."""
    root = f"{data_dir}/run_store"
    return (
        read_file_tree(spark, root)
        if files.exists(spark, root)
        else read_table(spark, data_dir, "run_files")
    )


def _select_run_files(files_df: DataFrame, folder: str, name_col: str) -> DataFrame:
    pattern = rf"(?s)\A[^/]+/([^/]+)/{folder}/(.+)\z"
    return files_df.filter(F.col("file_path").rlike(pattern)).withColumns(
        {
            "run_id": F.regexp_extract("file_path", pattern, 1),
            name_col: F.regexp_extract("file_path", pattern, 2),
        }
    )


def _explode_metric_lines(files_df: DataFrame) -> DataFrame:
    return _select_run_files(files_df, "metrics", "metric_name").select(
        "file_path",
        "run_id",
        "metric_name",
        F.explode(F.split("file_text", r"\r?\n")).alias("line"),
    )


def parse_metrics(files_df: DataFrame) -> DataFrame:
    """Parse the valid lines of all metric files into metric log rows."""
    millis, value, step = (
        F.split_part("line", F.lit(" "), F.lit(position)) for position in (1, 2, 3)
    )
    return (
        _explode_metric_lines(files_df)
        .filter(F.col("line").rlike(_METRIC_LINE))
        .select(
            "run_id",
            F.timestamp_millis(millis.cast("bigint")).alias("logged_at"),
            "metric_name",
            F.when(value == "nan", math.nan)
            .otherwise(value.cast("double"))
            .alias("metric_value"),
            step.cast("bigint").alias("step_no"),
        )
    )


def invalid_metric_lines(files_df: DataFrame) -> DataFrame:
    line = F.col("line")
    return (
        _explode_metric_lines(files_df)
        .filter((line != "") & ~line.rlike(_METRIC_LINE))
        .select("file_path", "line")
    )


def parse_params(files_df: DataFrame) -> DataFrame:
    """Return one row per parameter file, using the entire file content as the value."""
    return _select_run_files(files_df, "params", "param_name").select(
        "file_path", "run_id", "param_name", F.col("file_text").alias("param_value")
    )


def parse_runs(files_df: DataFrame) -> DataFrame:
    """Parse each run's ``meta.yaml`` into a run table row. ``usable`` is true if it has a status and a start time."""

    def get_raw_value(key: str) -> Column:
        values = F.regexp_extract_all(
            F.replace("file_text", F.lit("\r\n"), F.lit("\n")),
            F.lit(rf"(?dm)^{key}: (.*)$"),
        )
        return F.try_element_at(values, F.lit(-1))

    def parse_string(key: str) -> Column:
        """Return the value for ``key`` with any YAML quoting removed."""
        value = get_raw_value(key)
        double_quoted = F.from_json(
            F.concat(F.lit("["), value, F.lit("]")), "array<string>"
        )[0]
        single_quoted = F.replace(
            F.substr(value, F.lit(2), F.length(value) - 2), F.lit("''"), F.lit("'")
        )
        return (
            F.when(value.like('"%"'), F.coalesce(double_quoted, value))
            .when(value.like("'%'"), single_quoted)
            .when(value != "null", value)
        )

    def parse_bigint(key: str, pattern: str) -> Column:
        return F.nullif(
            F.regexp_extract(get_raw_value(key), pattern, 0), F.lit("")
        ).cast("bigint")

    return (
        files_df.filter(F.col("file_path").rlike(_RUN_PATH))
        .select(
            "file_path",
            "file_text",
            F.regexp_extract("file_path", _RUN_PATH, 2).alias("run_id"),
            F.regexp_extract("file_path", _RUN_PATH, 1)
            .cast("bigint")
            .alias("experiment_id"),
            parse_string("run_name").alias("run_name"),
            parse_string("user_id").alias("user_name"),
            parse_bigint("status", r"\A[0-9]\z").cast("int").alias("run_status"),
            F.coalesce(parse_string("lifecycle_stage"), F.lit("active")).alias(
                "lifecycle_stage"
            ),
            F.timestamp_millis(parse_bigint("start_time", _EPOCH_MILLIS)).alias(
                "start_time"
            ),
            F.timestamp_millis(parse_bigint("end_time", _EPOCH_MILLIS)).alias(
                "end_time"
            ),
            F.nullif(parse_string("source_version"), F.lit("")).alias("source_commit"),
        )
        .withColumn(
            "usable", F.col("run_status").isNotNull() & F.col("start_time").isNotNull()
        )
    )
