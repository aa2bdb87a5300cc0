"""A lookup join that handles skewed join keys for lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from holdfast.functions.columns import name_sql
from holdfast.session import task_count

BROADCAST_BYTES = 32 << 20
HOT_KEY_SHARE = 0.005

_FIELD_BYTES = 16


def _estimate_bytes_sql(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the in-row size of ``value`` in bytes."""
    if isinstance(kind, StringType | BinaryType):
        size_sql = f"octet_length({value})"
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size_sql = f"8L * array_size({value})"
    elif isinstance(kind, ArrayType):
        size_sql = f"reduce({value}, 0L, (total, item) -> total + {_estimate_bytes_sql('item', kind.elementType)})"
    elif isinstance(kind, StructType):
        size_sql = " + ".join(
            _estimate_bytes_sql(f"{value}.{name_sql(field.name)}", field.dataType)
            for field in kind
        )
    elif isinstance(kind, MapType):
        size_sql = (
            f"octet_length(to_json({value})) + {2 * _FIELD_BYTES}L * size({value})"
        )
    else:
        return f"{_FIELD_BYTES}L"
    return f"{_FIELD_BYTES}L + coalesce({size_sql}, 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it is small enough to broadcast, including its strings and nested values."""
    row_bytes_sql = " + ".join(
        _estimate_bytes_sql(name_sql(field.name), field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"sum({row_bytes_sql})").collect()[0][0] or 0
    ) <= BROADCAST_BYTES


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts_df`` to a lookup table with few rows per key (null-safe; inner, left, semi or anti).

    The lookup table is broadcast if it is small enough. Otherwise it is shuffled and the hot keys in ``facts_df``
    are salted: their fact rows are spread across salt values and their lookup rows are replicated for each salt.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(facts_df, F.broadcast(lookup_df), join_keys, how)
    key_hash = F.xxhash64(*join_keys)
    hot_key_hashes = (
        facts_df.select(key_hash.alias("digest"))
        .freqItems(["digest"], HOT_KEY_SHARE)
        .collect()[0][0]
    )
    n_salts = F.when(
        key_hash.isin(hot_key_hashes), task_count(facts_df.sparkSession)
    ).otherwise(1)
    # Salt by partition ID rather than a random number so that the salt is stable across task retries.
    salted_facts_df = facts_df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(
        salted_facts_df, replicated_lookup_df, [*join_keys, "_salt"], how
    ).drop("_salt")
