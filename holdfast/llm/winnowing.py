"""Seed-and-extend kernels that operate on the words of a single Arrow batch.

The anchor of each window of ``min_words`` words is its word n-gram with the minimum hash, with ties going to the
leftmost (winnowing; Schleimer, Wilkerson and Aiken, 2003). The choice depends only on the window's words, so
identical windows have the same anchor at the same offset and every repeat is guaranteed a seed.

Consecutive windows with the same anchor position form a seed, and the words they cover are its ``stretch``.
Subsets of a seed's windows are stored as bitmasks, with the first window in the least significant bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import (
    lengths_to_offsets,
    list_lengths,
    build_list_array,
    split_batches,
)
from holdfast.llm.words import Words, hash_windows

# Maximum number of windows per anchor, which gives roughly one seed per twelve words.
MAX_REACH = 24

SEEDS_SCHEMA = "doc_id long, text_hash long, anchor long, stretch long, start int, windows int, lead int"
EXCERPTS_SCHEMA = (
    "anchor long, stretch long, leader long, copies long, lead int, excerpt string"
)
EXTENSIONS_SCHEMA = "anchor long, stretch long, leader long, copies long, leader_mask long, unsettled array<long>"
SPANS_SCHEMA = "spans array<struct<start int, end int>>"
REMOVAL_SCHEMA = "n_words long, n_removed long, remainder string"

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _match_lengths(
    hashes: np.ndarray,
    starts: np.ndarray,
    other_hashes: np.ndarray,
    other_starts: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of start positions in direction ``step``, up to ``limits``."""
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        offsets = step * lengths[active]
        active = active[
            hashes[starts[active] + offsets]
            == other_hashes[other_starts[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


@dataclass(frozen=True)
class Winnower:
    min_words: int

    @property
    def reach(self) -> int:
        return min(MAX_REACH, (2 * self.min_words + 2) // 3)

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Yield the seeds of each batch (``SEEDS_SCHEMA``).

        ``anchor`` and ``stretch`` are hashes, ``start`` is the index of the stretch's first word, and ``lead`` is
        the anchor's offset from ``start``.
        """
        for batch in split_batches(batches):
            words = Words(batch["text"])
            hashes = words.hashes()
            window_starts, _ = words.run_starts(self.min_words)
            ngram_hashes = hash_windows(hashes, self.min_words - self.reach + 1)
            minima = ngram_hashes & ~_POSITION_MASK | np.arange(
                len(ngram_hashes), dtype=np.uint64
            )
            covered = 1
            while covered < self.reach:
                step = min(covered, self.reach - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            window_anchors = (minima[window_starts] & _POSITION_MASK).astype(np.int64)
            first_windows = np.flatnonzero(np.diff(window_anchors, prepend=-1))
            starts = window_starts[first_windows]
            anchors = window_anchors[first_windows]
            rows = words.bounds.searchsorted(starts, "right") - 1
            yield (
                batch["doc_id"].take(rows),
                batch["text_hash"].take(rows),
                ngram_hashes[anchors].view(np.int64),
                np.add.reduceat(
                    hash_windows(hashes, self.min_words)[window_starts], first_windows
                ).view(np.int64),
                starts - words.bounds[rows],
                np.diff(first_windows, append=len(window_starts)),
                anchors - starts,
            )

    def excerpts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Yield the text covered by each seed in a document's ``wanted`` list (``EXCERPTS_SCHEMA``)."""
        for batch in split_batches(batches):
            words, seeds = Words(batch["text"]), batch["wanted"].flatten()
            first = (
                np.repeat(words.bounds[:-1], list_lengths(batch["wanted"]))
                + seeds.field("start").to_numpy()
            )
            last = first + seeds.field("windows").to_numpy() + self.min_words - 2
            data = words.data.tobytes()
            texts = [
                data[start:end]
                for start, end in zip(
                    words.starts[first].tolist(), words.ends[last].tolist()
                )
            ]
            yield *(
                seeds.field(name)
                for name in ("anchor", "stretch", "leader", "copies", "lead")
            ), texts

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Align each excerpt with its leader at the anchor and extend the match both ways (``EXTENSIONS_SCHEMA``).

        ``leader_mask`` marks the leader's windows inside the match. ``unsettled`` has one entry per window of the
        excerpt: null if the window is inside the match, otherwise its hash.
        """
        for batch in split_batches(batches, "excerpt"):
            variant = Words(batch["excerpt"])
            leader = Words(batch["leader_excerpt"])
            variant_hashes = variant.hashes()
            leader_hashes = leader.hashes()
            variant_offset = batch["lead"].to_numpy()
            leader_offset = batch["leader_lead"].to_numpy()
            variant_anchor = variant.bounds[:-1] + variant_offset
            leader_anchor = leader.bounds[:-1] + leader_offset
            max_left = np.minimum(variant_offset, leader_offset)
            max_right = np.minimum(
                variant.counts - variant_offset, leader.counts - leader_offset
            )
            left = _match_lengths(
                variant_hashes,
                variant_anchor - 1,
                leader_hashes,
                leader_anchor - 1,
                max_left,
                -1,
            )
            right = _match_lengths(
                variant_hashes,
                variant_anchor,
                leader_hashes,
                leader_anchor,
                max_right,
                1,
            )
            n_matched = np.maximum(left + right - self.min_words + 1, 0)

            window_starts, counts = variant.run_starts(self.min_words)
            match_offsets = window_starts - np.repeat(variant_anchor - left, counts)
            is_matched = (match_offsets >= 0) & (
                match_offsets < np.repeat(n_matched, counts)
            )
            hashes = pa.array(
                hash_windows(variant_hashes, self.min_words)[window_starts].view(
                    np.int64
                ),
                mask=is_matched,
            )
            yield (
                *batch.select(["anchor", "stretch", "leader", "copies"]).columns,
                ((1 << n_matched) - 1) << (leader_offset - left),
                build_list_array(hashes, lengths_to_offsets(counts)),
            )

    def spans(self, marked: pa.Array) -> Sequence:
        """Merge each document's marked windows, sorted by ascending ``start``, into maximal spans (``SPANS_SCHEMA``)."""
        seeds = marked.flatten()
        masks = seeds.field("mask").to_numpy().astype("<u4")
        seed_indices, bit_indices = (
            np.unpackbits(masks.view(np.uint8), bitorder="little")
            .reshape(-1, 32)
            .nonzero()
        )
        rows = np.repeat(np.arange(len(marked)), list_lengths(marked))[seed_indices]
        starts = seeds.field("start").to_numpy()[seed_indices] + bit_indices
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (rows[1:] != rows[:-1]) | (
            starts[1:] > starts[:-1] + self.min_words
        )
        ends = starts[np.roll(is_span_start, -1)] + self.min_words
        spans = pa.StructArray.from_arrays(
            [starts[is_span_start], ends], ["start", "end"]
        )
        return [
            build_list_array(
                spans, rows[is_span_start].searchsorted(np.arange(len(marked) + 1))
            )
        ]


def cut_spans(documents: pa.StructArray) -> Sequence:
    """Remove each span and its trailing whitespace (``REMOVAL_SCHEMA``). ``remainder`` is null for unmodified texts."""
    words = Words(documents.field("text"))
    spans = documents.field("spans").to_pylist()
    n_removed = np.zeros(len(spans), np.int64)
    remainders = [None] * len(spans)
    for row, doc_spans in enumerate(spans):
        if doc_spans:
            begin, end = words.text_bounds[row : row + 2]
            word_starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], end
            )
            offsets = [
                begin,
                *(
                    word_starts[span[field]]
                    for span in doc_spans
                    for field in ("start", "end")
                ),
                end,
            ]
            remainder = b"".join(
                words.data[start:stop].tobytes()
                for start, stop in zip(offsets[::2], offsets[1::2])
            )
            remainders[row] = remainder.rstrip() if offsets[-2] == end else remainder
            n_removed[row] = sum(span["end"] - span["start"] for span in doc_spans)
    return words.counts, n_removed, remainders
