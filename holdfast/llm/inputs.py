"""Readers for the documents table and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files
from holdfast.sources.inputs import read_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_ONE_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned across all cores to avoid running in one task."""
    documents = read_table(spark, data_dir, "documents")
    path = f"{data_dir}/documents.parquet"
    if (
        files.is_file(spark, path)
        and files.file_size(spark, path) <= _ONE_ROW_GROUP_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and shipped with the tasks, so executors do not need a local copy.
    """
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {default_name}"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
