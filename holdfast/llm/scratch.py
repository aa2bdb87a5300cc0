"""Intermediate tables that survive executor loss and are deleted when their operator finishes."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import get_shared_dir
from holdfast.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files right after each action instead of waiting for garbage collection.

    Use for actions whose shuffle output is not reused. An operator's peak disk usage is then that of its largest
    step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDirectory:
    """A private temporary directory under the shared directory. Checkpoint any result that must outlive it."""

    def __init__(self, directory: str):
        self._folder = directory
        self._numbers = itertools.count()

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        return materialise_parquet(df, self.new_path())


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[ScratchDirectory]:
    with files.own_folder(spark, get_shared_dir(spark), purpose) as directory:
        yield ScratchDirectory(directory)
