"""Byte-pair encoding (BPE) merges using a priority queue of adjacent symbol pairs.

A word's queue holds every adjacent pair whose concatenation is in the vocabulary, ordered by the merged
piece's score with ties broken left to right. Each step merges the top pair and enqueues the two new
adjacent pairs, until the queue is empty.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from holdfast.llm.batches import lengths_to_offsets

# Maximum word length, in symbols, for vectorised merging. For longer words a heap is cheaper than a linear scan.
SHORT_WORD_LENGTH = 48

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeRules:
    def __init__(self, piece_ids: Mapping[str, int], scores: Sequence[float]):
        ranks = np.unique(-np.asarray(scores), return_inverse=True)[1].tolist()
        self._size = len(scores)
        self._rules = {
            piece_ids[piece[:split]] * self._size
            + piece_ids[piece[split:]]: (ranks[merged_id], merged_id)
            for piece, merged_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        self._pairs = pd.Index(list(self._rules), dtype=np.int64)
        # Pairs without a merge rule get index -1, which selects the trailing sentinel.
        self._priorities, self._results = np.array(
            [*self._rules.values(), (_NO_MERGE_RANK, -1)], np.int32
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to a flattened batch of words and return the piece ids and new word offsets."""
        lengths = np.diff(offsets)
        merged = np.full_like(symbols, -1)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            pieces = self.merge_one(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            merged[offsets[word_idx] : offsets[word_idx] + len(pieces)] = pieces

        # Batch equal-length words into a matrix. Each merge removes one symbol, moving the word into the next batch.
        starts = np.empty(0, np.int64)
        rows = np.empty((0, SHORT_WORD_LENGTH), np.int32)
        ranks = np.empty((0, SHORT_WORD_LENGTH), np.int32)
        for width in range(SHORT_WORD_LENGTH, 0, -1):
            new_starts = offsets[:-1][lengths == width]
            new_rows = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full(new_rows.shape, _NO_MERGE_RANK, np.int32)
            new_ranks[:, :-1] = self._priorities[
                self._find(new_rows[:, :-1], new_rows[:, 1:])
            ]
            starts = np.concatenate([starts, new_starts])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate([ranks, new_ranks])
            best_positions = ranks.argmin(axis=1)
            can_merge = (
                ranks[np.arange(len(best_positions)), best_positions] != _NO_MERGE_RANK
            )
            merged[starts[~can_merge, None] + np.arange(width)] = rows[~can_merge]
            starts = starts[can_merge]
            rows, ranks = self._merge_at(
                rows[can_merge], ranks[can_merge], best_positions[can_merge]
            )
        is_filled = merged >= 0
        return merged[is_filled], lengths_to_offsets(is_filled)[offsets]

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a single word in O(n log n) time, skipping stale heap entries."""
        symbols = [*symbols, None]
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols) - 1))
        heap = []

        def get_rule(left: int) -> tuple[int, int] | None:
            if symbols[left] is None or symbols[next_idx[left]] is None:
                return None
            return self._rules.get(symbols[left] * self._size + symbols[next_idx[left]])

        def push_pair(left: int) -> None:
            if rule := get_rule(left):
                heapq.heappush(heap, (rule[0], left, rule[1]))

        for position in range(len(symbols)):
            push_pair(position)
        while heap:
            rank, left, piece = heapq.heappop(heap)
            if get_rule(left) == (rank, piece):
                right = next_idx[left]
                symbols[left], symbols[right] = piece, None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
        return [symbol for symbol in symbols if symbol is not None]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._size + right
        return self._pairs.get_indexer(pair_keys.ravel()).reshape(pair_keys.shape)

    def _merge_at(
        self, rows: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row. ``ranks[:, i]`` is the merge rank of symbols ``i`` and ``i + 1``."""
        num_rows, width = rows.shape
        row_idx = np.arange(num_rows)
        pieces = self._results[
            self._find(rows[row_idx, positions], rows[row_idx, positions + 1])
        ]
        rows[row_idx, positions] = pieces
        right_ranks = self._priorities[
            self._find(pieces, rows[row_idx, (positions + 2) % width])
        ]
        left_ranks = self._priorities[self._find(rows[row_idx, positions - 1], pieces)]
        ranks[row_idx, positions] = np.where(
            positions + 2 < width, right_ranks, _NO_MERGE_RANK
        )
        ranks[row_idx, positions - 1] = np.where(
            positions > 0, left_ranks, _NO_MERGE_RANK
        )
        keep_mask = np.ones(rows.shape, bool)
        keep_mask[row_idx, positions + 1] = False
        return rows[keep_mask].reshape(num_rows, width - 1), ranks[keep_mask].reshape(
            num_rows, width - 1
        )
