"""Vectorised whitespace tokenisation and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import (
    lengths_to_offsets,
    buffers,
    concat_ranges,
    texts_from_buffers,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, in which every input bit affects every output bit."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the given byte ranges of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = (
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_indices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    block_sizes = np.minimum(
        np.repeat(lengths[long_indices], n_tail_blocks) - offsets, 8
    )
    tail_blocks = (
        blocks[np.repeat(starts[long_indices], n_tail_blocks) + offsets]
        & _LOW_BYTE_MASKS[block_sizes]
    ) + offsets.astype(np.uint64) * GOLDEN_RATIO_64
    hashes[long_indices] += np.add.reduceat(
        mix64(tail_blocks), lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` values.

    Windows are built by doubling, so the cost is logarithmic in ``width``.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        covered += step
    return hashes


class Words:
    """The flattened words of an array of non-null texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = buffers(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        return texts_from_buffers(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def run_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts
