"""Corpus token counts, before and after truncation to any context limit.

The corpus is encoded once and reduced to an exact histogram of document lengths. The distinct lengths sum to at
most the total token count, so the histogram has at most sqrt(2 x tokens) rows per group. All other statistics
are derived from its suffix sums without rescanning the texts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from decimal import Decimal

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Kernel,
    split_text,
    sanitise_text,
    with_computed_columns,
)
from holdfast.llm.inputs import read_vocabulary
from holdfast.operators.running_totals import add_running_totals

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenisation pattern for byte-level BPE. The trailing-whitespace branch does not change any match; it stops
# the regex engine from storing a backtracking point for each character of a long run.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Unicode whitespace. The pattern above always splits before the last character of a whitespace run.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_TOKEN_BORDER = re.compile(f"[{_SPACE}][^{_SPACE}]")
_SECTION_CHARS = 1 << 16


def count_tokens(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` under a byte-level BPE vocabulary in tiktoken format.

    Null and empty texts have 0 tokens. Very long texts are encoded in chunks split at token boundaries, so the
    count stays exact. Each row is counted independently, including duplicates. An existing ``n_tokens`` column is
    replaced; other columns are preserved, including nulls. Empty input produces empty output.
    """
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(ranks_file, DEFAULT_RANKS)
    )

    def build_kernel() -> Kernel:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_broadcast.value.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def count_text_tokens(text: str) -> int:
            return sum(
                len(encoding.encode_to_numpy(chunk))
                for chunk in split_text(text, _TOKEN_BORDER, _SECTION_CHARS)
            )

        return lambda texts: [
            [count_text_tokens(text) if text else 0 for text in texts.to_pylist()]
        ]

    return with_computed_columns(
        documents, sanitise_text(), build_kernel, "n_tokens long"
    )


def length_histogram(token_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct ``n_tokens``, with the document count ``n_docs`` and suffix sums.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of at least this length; ``total_docs`` and
    ``total_tokens`` cover the whole group. ``quantile`` is the fraction of documents that fit in a context of
    ``n_tokens``, and ``truncated_tokens`` is the number of tokens left after truncating every document to it.

    Equal lengths are aggregated map-side before the shuffle, and large groups are summed in slices. Null keys form
    their own group, a null length counts as 0, and empty input produces an empty histogram.
    """
    length = F.coalesce("n_tokens", F.lit(0)).cast("long")
    counts = token_counts.groupBy(*by, length.alias("n_tokens")).agg(
        F.count("*").alias("n_docs")
    )
    weighted = counts.withColumn("_tokens", F.col("n_tokens") * F.col("n_docs"))
    sums = add_running_totals(weighted, by, [F.desc("n_tokens")], ["n_docs", "_tokens"])
    return sums.select(
        *by,
        "n_tokens",
        "n_docs",
        F.expr("n_docs_before + n_docs").alias("docs_at_least"),
        F.expr("_tokens_before + _tokens").alias("tokens_at_least"),
        F.col("n_docs_total").alias("total_docs"),
        F.col("_tokens_total").alias("total_tokens"),
        F.expr("(n_docs_total - n_docs_before) / n_docs_total").alias("quantile"),
        F.expr("_tokens_total - _tokens_before + n_tokens * n_docs_before").alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return, per group and quantile (``share``), the smallest ``n_tokens`` covering at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([Decimal(str(quantile)) for quantile in quantiles]))
    )
    candidates = exploded.filter(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    return candidates.groupBy(*by, F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Count the truncated documents and the retained and lost tokens per group and ``context_limit``.

    A limit does not have to match a length in the histogram.
    """

    def sum_above_limit(suffix_sum_col: str) -> Column:
        return F.max(
            F.when(
                F.col("n_tokens") > F.col("context_limit"), F.col(suffix_sum_col)
            ).otherwise(0)
        )

    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    lost_tokens = sum_above_limit("tokens_at_least") - F.col(
        "context_limit"
    ) * sum_above_limit("docs_at_least")
    return exploded.groupBy(*by, "context_limit").agg(
        sum_above_limit("docs_at_least").alias("docs_cut"),
        (F.max("total_tokens") - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
    )
