"""Exact removal of repeated passages using seed-and-extend.

Documents are joined on their winnowed anchors (see ``winnowing``). However frequent an anchor is, its
occurrences are never compared pairwise or collected in a single task:

1. Occurrences with identical stretches match in every window, so they are deduplicated into one variant.
2. Each variant is extended left and right against a single reference variant per anchor, the leader.
3. A window outside this match can only equal another unmatched window, so counting those finds the remaining repeats.

Each document's repeated windows are then merged into maximal repeats. Words and windows are compared by
64-bit hashes, and only among occurrences of the same anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_batches, sanitise_text, with_computed_columns
from holdfast.llm.scratch import ScratchDirectory, scratch_space
from holdfast.llm.sieve import (
    ROW_KEY,
    prefiltered_left_join,
    pack_rows,
    unpack_rows,
    prefilter_by_keys,
)
from holdfast.llm.winnowing import (
    REMOVAL_SCHEMA,
    EXCERPTS_SCHEMA,
    EXTENSIONS_SCHEMA,
    SEEDS_SCHEMA,
    SPANS_SCHEMA,
    Winnower,
    cut_spans,
)
from holdfast.session import checkpoint_df

MIN_WORDS = 35

_VARIANT_KEYS = ["anchor", "stretch"]
_EVERY_WINDOW = -1


def _find_shared_seeds(
    texts: DataFrame, winnower: Winnower, scratch: ScratchDirectory
) -> DataFrame:
    """Return seeds whose anchor occurs more than once. ``leader`` is the minimum stretch, or null if all are equal."""
    seeds = scratch.store(map_batches(texts, winnower.seeds, SEEDS_SCHEMA))
    leader = F.when(F.min("stretch") != F.max("stretch"), F.min("stretch"))
    anchors = (
        seeds.groupBy("anchor")
        .agg(F.count("*").alias("n"), leader.alias("leader"))
        .filter("n > 1")
        .drop("n")
    )
    # Materialise both sides of the join so adaptive query execution can split the skewed partition of a hot anchor.
    return scratch.store(seeds.join(scratch.store(anchors), "anchor"))


def _fetch_excerpts(
    texts: DataFrame,
    variant_seeds: DataFrame,
    winnower: Winnower,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Fetch the text of each variant from one of the documents that contain it."""
    location = F.min(F.struct(*ROW_KEY, "start", "windows", "lead")).alias("place")
    variants = variant_seeds.groupBy(*_VARIANT_KEYS, "leader").agg(
        F.count("*").alias("copies"), location
    )
    request = F.struct(
        *_VARIANT_KEYS, "leader", "copies", "place.start", "place.windows", "place.lead"
    )
    requests = variants.groupBy(*(f"place.{key}" for key in ROW_KEY)).agg(
        F.collect_list(request).alias("wanted")
    )
    requests = scratch.store(requests)
    # One groupBy both deduplicates rows and matches texts to their requests; a join would shuffle the texts again.
    combined = prefilter_by_keys(texts, requests, ROW_KEY).unionByName(
        requests, allowMissingColumns=True
    )
    sources = combined.groupBy(*ROW_KEY).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("text", "wanted"))
    )
    return scratch.store(
        map_batches(
            sources.filter("wanted IS NOT NULL"), winnower.excerpts, EXCERPTS_SCHEMA
        )
    )


def _find_repeated_windows(
    excerpts: DataFrame, winnower: Winnower, scratch: ScratchDirectory
) -> DataFrame:
    """Return a ``repeated`` bitmask for each variant, marking the windows that also occur elsewhere."""
    leaders = excerpts.filter("stretch = leader").select("anchor", "lead", "excerpt")
    pairs = excerpts.filter("stretch != leader").join(
        leaders.toDF("anchor", "leader_lead", "leader_excerpt"), "anchor"
    )
    extended = scratch.store(map_batches(pairs, winnower.extensions, EXTENSIONS_SCHEMA))
    unique_windows = (
        extended.select(
            *_VARIANT_KEYS, "copies", F.posexplode("unsettled").alias("bit", "window")
        )
        .filter("window IS NOT NULL")
        .groupBy("anchor", "window")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("stretch").alias("stretch"),
            F.min("bit").alias("bit"),
        )
        .filter("copies = 1")
    )

    def select_masks(
        df: DataFrame,
        stretch_col: str,
        found: Column | int = 0,
        unique: Column | int = 0,
    ) -> DataFrame:
        return df.select("anchor", stretch_col, F.lit(found), F.lit(unique)).toDF(
            *_VARIANT_KEYS, "found", "lone"
        )

    all_masks = (
        select_masks(extended, "leader", found=F.col("leader_mask"))
        .union(
            select_masks(
                excerpts.filter("copies > 1 OR stretch != leader"),
                "stretch",
                found=_EVERY_WINDOW,
            )
        )
        .union(
            select_masks(unique_windows, "stretch", unique=F.expr("shiftleft(1L, bit)"))
        )
    )
    repeated_mask = F.bit_or("found").bitwiseAND(F.bitwise_not(F.bit_or("lone")))
    return scratch.store(
        all_masks.groupBy(*_VARIANT_KEYS).agg(repeated_mask.alias("repeated"))
    )


def find_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the maximal repeated ``spans`` for each document that has repeats.

    A word is repeated if it lies in a window of ``min_words`` consecutive words that also occurs elsewhere, in the
    same document or another. Spans are zero-based word offsets with an exclusive ``end``.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    winnower = Winnower(min_words)
    texts = pack_rows(documents).select(*ROW_KEY, sanitise_text().alias("text"))
    with scratch_space(documents.sparkSession, "repeats") as scratch:
        shared_seeds = _find_shared_seeds(texts, winnower, scratch)
        variant_seeds = shared_seeds.filter("leader IS NOT NULL")
        repeated = _find_repeated_windows(
            _fetch_excerpts(texts, variant_seeds, winnower, scratch), winnower, scratch
        )
        identical_seeds = shared_seeds.filter("leader IS NULL").withColumn(
            "repeated", F.lit(_EVERY_WINDOW)
        )
        mask = F.expr("repeated & (shiftleft(1L, windows) - 1)")
        marked = (
            identical_seeds.unionByName(variant_seeds.join(repeated, _VARIANT_KEYS))
            .withColumn("mask", mask)
            .filter("mask != 0")
        )
        doc_masks = marked.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_list(F.struct("start", "mask"))).alias("marked")
        )
        return checkpoint_df(
            with_computed_columns(
                doc_masks, F.col("marked"), lambda: winnower.spans, SPANS_SCHEMA
            ).drop("marked")
        )


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove all occurrences of repeated passages from ``text`` and add ``spans``, ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalisation. Repeats are detected in the input only,
    not in the remaining text, and whitespace between retained words is preserved.

    Null texts stay null and, like empty texts, have no words. Texts are searched in full regardless of length. Each
    row is a separate document regardless of its integer ``doc_id``, which may be null, so every window of a duplicate
    row counts as repeated. Other columns are preserved unless they share a name with one of the three new columns.
    Empty input produces empty output.
    """
    joined = prefiltered_left_join(
        pack_rows(documents), find_repeats(documents, min_words)
    )
    cleaned = with_computed_columns(
        joined,
        F.struct(sanitise_text().alias("text"), "spans"),
        lambda: cut_spans,
        REMOVAL_SCHEMA,
    )
    cleaned = cleaned.withColumns(
        {
            "text": F.coalesce("remainder", "text"),
            "spans": F.coalesce("spans", F.array()),
        }
    )
    return unpack_rows(cleaned, "spans", "n_words", "n_removed")
