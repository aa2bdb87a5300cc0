"""Bitmap prefiltering to join a small result set to a large corpus without shuffling unmatched texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import null_safe_join

MAX_BITMAP_WORDS = 1 << 21

# Composite key that distinguishes rows even when ``doc_id`` is null or duplicated.
ROW_KEY = ("doc_id", "text_hash")


def pack_rows(documents: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, packing all other columns into a ``row`` struct to avoid name collisions."""
    row_struct = F.struct("*").withField("text", F.lit(False))
    return documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        "text",
        row_struct.alias("row"),
    )


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``pack_rows``. ``extra_cols`` are appended, or replace original columns of the same name."""
    row_struct = F.col("row")
    for name in ("text", *extra_cols):
        row_struct = row_struct.withField(name, F.col(name))
    return df.select(row_struct.alias("row")).select("row.*")


def _flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_possible``, which is true for every row whose keys are in ``keys_df`` and for a few false positives.

    The keys are hashed into a bitmap of at most ``MAX_BITMAP_WORDS`` words, which bounds the broadcast size
    regardless of the number of keys. A saturated bitmap only raises the false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 6) % MAX_BITMAP_WORDS
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return probed.withColumn(
        "_possible", F.getbit("_bits", bit_index).eqNullSafe(1)
    ).drop("_word", "_bits")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may be in ``keys_df``, without shuffling ``df``. Must be followed by an exact join."""
    return (
        _flag_possible_matches(df, keys_df, keys).filter("_possible").drop("_possible")
    )


def prefiltered_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Perform a null-safe left join that scans ``left`` twice but shuffles only the rows that may match."""
    flagged = _flag_possible_matches(left, right, keys)
    joined = null_safe_join(flagged.filter("_possible"), right, keys, "left")
    return joined.unionByName(
        flagged.filter("NOT _possible"), allowMissingColumns=True
    ).drop("_possible")
