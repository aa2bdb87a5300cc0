"""Shingle sets, b-bit MinHash signatures (Li and König, 2010), and a cheap upper bound on Jaccard similarity."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    lists_to_matrix,
    concat_ranges,
    matrix_to_lists,
    segment_sums,
)
from holdfast.llm.hamming import SignatureLayout
from holdfast.llm.words import Words, hash_windows, mix64

SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"
SHINGLE_SET_SCHEMA = "shingles array<long>, parity array<long>"

MAX_SYMBOLS = 128

_PARITY_WORDS = 32


def choose_signature_layout(threshold: float, max_miss_rate: float) -> SignatureLayout:
    """Choose the longest, then fewest, chunks with a false negative rate within ``max_miss_rate`` at the threshold."""
    for chunk_symbols in range(7, 1, -1):
        for n_chunks in range(1, MAX_SYMBOLS // chunk_symbols + 1):
            layout = SignatureLayout(n_chunks, chunk_symbols)
            if (
                layout.chance_beyond_radius((1 - threshold) * (1 - 2**-layout.bits))
                <= max_miss_rate
            ):
                return layout
    raise ValueError(
        f"{MAX_SYMBOLS} hashes cannot find pairs of similarity {threshold} that reliably"
    )


@dataclass(frozen=True)
class Shingler:
    width: int
    threshold: float
    layout: SignatureLayout

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as one flat array, along with the per-text offsets."""
        words = Words(pc.ascii_lower(texts))
        hashes = words.hashes()
        window_hashes = np.concatenate(
            [hash_windows(hashes, self.width), np.zeros(self.width, np.uint64)]
        )
        for row in np.flatnonzero((words.counts > 0) & (words.counts < self.width)):
            first = words.bounds[row]
            count = int(words.counts[row])
            window_hashes[first : first + 1] = mix64(
                hash_windows(hashes[first : first + count], count) + count
            )
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        shingles = window_hashes[concat_ranges(words.bounds[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]

    def sketch(self, texts: pa.Array) -> Sequence:
        """Return each shingle set's size, 128-bit digest and MinHash signature (``SKETCH_SCHEMA``)."""
        shingles, offsets = self.sets(texts)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = (shingles >> 32).astype(np.uint32) | 1
        minhashes = np.zeros((self.layout.symbols, len(texts)), np.uint32)
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        for minhash_row, multiplier in zip(
            minhashes,
            mix64(np.arange(len(minhashes), dtype=np.uint64)).astype(np.uint32) | 1,
        ):
            minhash_row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        digests = np.stack(
            [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)],
            axis=1,
        )
        signatures = self.layout.pack(mix64(minhashes.T.astype(np.uint64)))
        return (
            np.diff(offsets),
            [digest.tobytes() for digest in digests],
            matrix_to_lists(signatures),
        )

    def full_set(self, texts: pa.Array) -> Sequence:
        """Return the shingles and a parity bitmap in which each shingle toggles one bit (``SHINGLE_SET_SCHEMA``)."""
        shingles, offsets = self.sets(texts)
        parity = np.zeros((len(texts), _PARITY_WORDS), np.uint64)
        indices = (
            np.repeat(np.arange(len(texts)), np.diff(offsets)),
            (shingles >> 6) % _PARITY_WORDS,
        )
        np.bitwise_xor.at(parity, indices, np.uint64(1) << (shingles & 63))
        return build_list_array(shingles.view(np.int64), offsets), matrix_to_lists(
            parity.view(np.int64)
        )

    def may_be_similar(self, left: pa.StructArray, right: pa.StructArray) -> Callable:
        """Return a predicate that filters candidate pairs with no false negatives.

        The Hamming distance between two parity bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        left_sizes = left.field("n_shingles").to_numpy()
        right_sizes = right.field("n_shingles").to_numpy()
        left_bits, right_bits = (
            lists_to_matrix(side.field("parity")).view(np.uint64)
            for side in (left, right)
        )
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold) + 1e-12

        def is_candidate(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            hamming_distance = np.bitwise_count(left_bits[i] ^ right_bits[j]).sum(
                axis=1
            )
            min_diff = np.maximum(
                hamming_distance, np.abs(left_sizes[i] - right_sizes[j])
            )
            return min_diff <= max_diff_ratio * (left_sizes[i] + right_sizes[j])

        return is_candidate
