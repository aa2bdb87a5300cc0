"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.reshape import create_local_df

NON_ASCII_TEXT = "é\N{NO-BREAK SPACE}É\N{IDEOGRAPHIC SPACE}漢字 \N{GRINNING FACE}"
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "7", "\0", NON_ASCII_TEXT, "x" * 70_000]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "row text_hash score lang_pred n_tokens n_words n_removed spans kept ids decoded predicted contaminated "
    "node root term doc word position count license directory length block _possible _word"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the DDL string ``extra_schema``."""
    return create_local_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CLASHING_NAMES, "a.b `c`")}
    )


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
