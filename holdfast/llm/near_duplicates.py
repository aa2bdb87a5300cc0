"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Documents with identical shingle sets are deduplicated first. The join (see ``hamming``) generates candidate pairs,
which are verified on the full sets before their groups are merged. A pair is missed only if its signatures fall
outside the join radius, which has probability ``miss_chance`` at the threshold and is far less likely above it.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import sanitise_text, with_computed_columns
from holdfast.llm.components import connected_components
from holdfast.llm.hamming import TILE_SIZE, HammingJoin
from holdfast.llm.scratch import ScratchDirectory, scratch_space
from holdfast.llm.shingles import (
    SHINGLE_SET_SCHEMA,
    SKETCH_SCHEMA,
    Shingler,
    choose_signature_layout,
)
from holdfast.llm.sieve import (
    ROW_KEY,
    prefiltered_left_join,
    pack_rows,
    unpack_rows,
    prefilter_by_keys,
)
from holdfast.session import checkpoint_df

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_FALSE_NEGATIVE_RATE = 1e-5

# Keep selecting new leaders while each round cuts the remaining comparisons to at most this fraction.
_LEADER_RESELECTION_RATIO = 0.9


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    shingle_sets = shingle_sets.select("node", "shingles")
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    )
    min_jaccard = F.lit(Decimal(str(threshold)))
    # ``overlap >= min_jaccard * union``, rearranged so that the intersection is computed once.
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    is_similar = overlap * (1 + min_jaccard) >= min_jaccard * (
        F.size("shingles") + F.size("other_shingles")
    )
    return joined.filter(is_similar).select("node", "other")


def _filter_linkable_nodes(
    nodes: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the nodes that share at least ``threshold`` of their shingles with other components in ``nodes``.

    Pages that share only a template collide in the same buckets; one aggregation avoids comparing them pairwise.
    ``merit`` is a node's fraction of shared shingles, which is highest for the original of many edited copies.
    """
    shingles = nodes.join(shingle_sets, "node").select(
        "node", "root", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("shared"))
        .filter("shared")
    )
    counts = (
        shingles.join(scratch.store(shared_shingles), "shingle")
        .groupBy("node", "n_shingles")
        .count()
    )
    linkable = counts.filter(
        F.col("count") >= F.lit(Decimal(str(threshold))) * F.col("n_shingles")
    )
    return linkable.select(
        "node", (F.col("count") / F.col("n_shingles")).alias("merit")
    )


def _find_similarity_edges(
    texts: DataFrame,
    unique_docs: DataFrame,
    shingler: Shingler,
    scratch: ScratchDirectory,
    tile_side: int,
) -> DataFrame:
    """Return edges over ``unique_docs`` that yield the same connected components as all similar pairs would."""
    hamming_join = HammingJoin(
        unique_docs.withColumnRenamed("doc_id", "node"),
        shingler.layout,
        scratch,
        tile_side,
    )
    candidate_ids = scratch.store(
        hamming_join.members.select(F.col("node").alias("doc_id")).distinct()
    )
    candidate_texts = (
        prefilter_by_keys(texts, candidate_ids, ["doc_id"])
        .dropDuplicates(ROW_KEY)
        .join(unique_docs.join(candidate_ids, "doc_id"), list(ROW_KEY))
    )
    shingle_sets = with_computed_columns(
        candidate_texts, F.col("text"), lambda: shingler.full_set, SHINGLE_SET_SCHEMA
    )
    shingle_sets = scratch.store(
        shingle_sets.select(
            F.col("doc_id").alias("node"),
            "n_shingles",
            "signature",
            "parity",
            "shingles",
        )
    )

    roots, prev_remaining = None, math.inf
    while True:
        edges = _verify_candidate_pairs(
            hamming_join.leader_pairs(shingle_sets), shingle_sets, shingler.threshold
        )
        roots = connected_components(
            edges if roots is None else edges.union(roots), scratch
        )
        if remaining := hamming_join.settle(roots):
            hamming_join.thin_crowd(
                _filter_linkable_nodes(
                    hamming_join.crowd(), shingle_sets, shingler.threshold, scratch
                )
            )
            remaining = hamming_join.settle(roots)
        if not 0 < remaining <= _LEADER_RESELECTION_RATIO * prev_remaining:
            break
        prev_remaining = remaining
    if remaining:
        hamming_join.pool_crowd()
        hamming_join.settle(roots)
    pairs = hamming_join.remaining_pairs(
        shingle_sets.drop("shingles"), shingler.may_be_similar
    )
    return roots.union(_verify_candidate_pairs(pairs, shingle_sets, shingler.threshold))


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_chance: float = MAX_FALSE_NEGATIVE_RATE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for a group's lowest id) for each row.

    Text is split on ASCII whitespace and A to Z are lower-cased. Its shingle set holds the distinct n-grams of
    ``shingle_words`` words, or the whole sequence if it is shorter. Documents are linked if their Jaccard similarity
    is at least ``threshold``, and ``component_id`` is the minimum integer ``doc_id`` in the connected component.

    Null and empty texts have empty sets and are never linked. Neither are rows with a null id, whose
    ``component_id`` is null; all of these are kept. Texts are never truncated. Rows that share an id form one
    document with the edges of all its texts. Other columns are ignored, and empty input returns an empty result.
    """
    shingler = Shingler(
        shingle_words, threshold, choose_signature_layout(threshold, miss_chance)
    )
    texts = pack_rows(documents).select(*ROW_KEY, sanitise_text().alias("text"))
    with scratch_space(documents.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(
            with_computed_columns(
                texts, F.col("text"), lambda: shingler.sketch, SKETCH_SCHEMA
            ).drop("text")
        )
        linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representative = F.min(F.struct(*ROW_KEY, "n_shingles", "signature")).alias(
            "first"
        )
        unique_docs = scratch.store(
            linkable.groupBy("digest").agg(representative).select("digest", "first.*")
        )
        exact_matches = linkable.join(
            unique_docs.select("digest", F.col("doc_id").alias("root")), "digest"
        )
        edges = _find_similarity_edges(texts, unique_docs, shingler, scratch, tile_side)
        roots = connected_components(
            edges.union(
                exact_matches.filter("doc_id != root").select("doc_id", "root")
            ),
            scratch,
        )
        groups = sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.isnull("root").alias("kept"),
        )
        return checkpoint_df(groups)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one unchanged row per group from ``near_duplicate_groups``, breaking ``doc_id`` ties by minimum text."""
    groups = near_duplicate_groups(documents, threshold, shingle_words).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = checkpoint_df(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    flagged = prefiltered_left_join(pack_rows(documents), duplicate_ids, ["doc_id"])
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = (
        flagged.filter("kept")
        .withColumn("place", row_num)
        .filter("place = 1")
        .drop("place")
    )
    return unpack_rows(flagged.filter("kept IS NULL").union(deduplicated))
