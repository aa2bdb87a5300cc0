"""Conversions between the ``features`` array column and MLlib vector columns."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_COL = "_vector"


def with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(VECTOR_COL, array_to_vector(F.col("features")))


def replace_features_with_score(df: DataFrame, score: Column) -> DataFrame:
    return df.select("*", score).drop("features", VECTOR_COL)


def positive_part(vector: str) -> Column:
    """Extract the positive-class value (index 1) from a vector column with one entry per class."""
    return vector_to_array(F.col(vector))[1]
