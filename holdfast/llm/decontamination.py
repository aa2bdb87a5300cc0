"""Detect and remove training documents that overlap with a benchmark, using a positional index."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.phrase_index import PhraseIndex, extract_terms
from holdfast.llm.scratch import scratch_space
from holdfast.llm.sieve import ROW_KEY, prefiltered_left_join, pack_rows, unpack_rows
from holdfast.operators.joins import lookup_join
from holdfast.session import checkpoint_df

WINDOW = 13
MIN_OVERLAP_RATIO = 0.05


def build_benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``terms`` for each ``window``-word n-gram. A shorter item is one window."""
    items = benchmark.select(
        "item_id", extract_terms(F.col("text")).alias("terms")
    ).filter("size(terms) > 0")
    start = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    )
    windows = items.withColumn("first", start).select(
        "item_id", F.slice("terms", "first", window).alias("terms")
    )
    return windows.withColumn("phrase_id", F.xxhash64("terms")).dropDuplicates(
        ["item_id", "phrase_id"]
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous ``(start, end)`` spans with an exclusive end."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_contamination_in_index(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_overlap: float = MIN_OVERLAP_RATIO,
    slop: int = 0,
) -> DataFrame:
    """Build the ``find_contamination`` report from a stored index, which can be reused across benchmarks."""
    windows = checkpoint_df(build_benchmark_windows(benchmark, window))
    matches = index.find(windows.select("phrase_id", "terms").distinct(), slop)
    item_matches = lookup_join(
        matches, windows.select("phrase_id", "item_id"), ["phrase_id"]
    )
    matched_ranges = F.collect_set(F.sequence("start", F.expr("start + length - 1")))
    hits = item_matches.groupBy("doc").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_ranges))).alias("positions"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    documents = index.documents()
    positions = F.coalesce("positions", F.array())
    n_hit = F.size(positions).cast("long")
    return documents.join(hits, "doc", "left").select(
        *documents.columns[1:],
        n_hit.alias("n_hit"),
        _positions_to_spans(positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (
            (n_hit > 0) & (n_hit >= F.lit(Decimal(str(min_overlap))) * F.col("n_words"))
        ).alias("contaminated"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_overlap: float = MIN_OVERLAP_RATIO,
    slop: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Report the words in each document that match an n-gram window of a benchmark item (``item_id``, ``text``).

    Returns the ``keep`` columns, ``n_words``, ``n_hit``, the ``spans`` of matched words, the sorted matching
    ``item_ids``, and ``contaminated``, which is true if the fraction of matched words is nonzero and at least
    ``min_overlap``. With ``slop``, proximity matches also count, each covering the span an exact match would.

    Null and empty texts in either table have no words, and long texts are never truncated. Every document row
    gets its own result, including duplicates and rows with a null id. Words covered by several windows and
    duplicate items count once. Items with a null id still match but are omitted from ``item_ids``. Other columns
    are ignored. Empty ``documents`` give an empty result, and an empty benchmark flags no documents.
    """
    with scratch_space(documents.sparkSession, "decontamination") as scratch:
        index = PhraseIndex.build(documents, scratch.new_path(), keep, sort=False)
        return checkpoint_df(
            find_contamination_in_index(index, benchmark, window, min_overlap, slop)
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_overlap: float = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    packed = pack_rows(documents)
    report = find_contamination(packed, benchmark, window, min_overlap, keep=ROW_KEY)
    flagged = report.filter("contaminated").select(*ROW_KEY, "contaminated").distinct()
    return unpack_rows(
        prefiltered_left_join(packed, flagged).filter("contaminated IS NULL")
    )
