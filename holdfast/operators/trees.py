"""Executor-side random forest training: build class histograms per node and bin, and choose splits from them.

Rows are encoded as a matrix of codes, one byte per feature: ``2 * bin_index + label``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Codes above ``cut`` go to the right child, ``left + 1``. A leaf's ``left`` points to itself and no code exceeds its cut.
NODE = np.dtype(
    [
        ("feature", "<u2"),
        ("cut", "u1"),
        ("left", "<i4"),
        ("share", "<f4"),
        ("gain", "<f4"),
    ]
)
TREE_SCHEMA = (
    "tree_no bigint, depth bigint, nodes binary, open binary, gains array<double>"
)

# Lookup table from 16 random bits to a row's bootstrap weight: the inverse CDF of Poisson(1).
_DRAWS = (
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)])
    .searchsorted(np.arange(2**16))
    .astype("u1")
)
_LEAST_DRAWN = int(_DRAWS.searchsorted(1))
# A per-row gain below this threshold is treated as rounding error.
_LEAST_GAIN = 1e-13
# A row's decision path through this many levels fits in one byte.
_BITMAP_LEVELS = 7
_EARLY_LEVELS = 4
_CODE_BITS = BINS.bit_length()
_CODES_PER_HANDLE = 63 // _CODE_BITS


class BinnedBlock:
    """A block of rows stored as ``codes``, plus one bitmap per feature and bin marking the rows ``above`` that bin.

    A code is addressed by row handle and feature offset. Narrow rows are bit-packed into their handle, because a
    shift is faster than an array lookup. For wider rows, the handle is the row's start offset in ``codes``.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        columns = np.pad(codes.T, ((0, 0), (0, -len(codes) % 64))).copy(order="C")
        thresholds = np.arange(1, 2 * BINS, 2, dtype="u1")
        self.above = (
            np.packbits(columns[:, None] > thresholds[:, None], axis=2)
            .view("u8")
            .reshape(len(columns) * BINS, -1)
        )
        self._narrow = len(columns) <= _CODES_PER_HANDLE
        if self._narrow:
            self.handles = (
                codes.astype("i8") << _places(np.arange(len(columns)), len(columns))
            ).sum(axis=1)
        else:
            self.handles = np.arange(len(codes)) * len(columns)

    def read(self, handles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one code per row. Overwrites ``offsets`` in place."""
        if not self._narrow:
            return self.codes.take(np.add(handles, offsets, out=offsets))
        return np.right_shift(handles, offsets, out=offsets).astype("u1") & np.uint8(
            2 * BINS - 1
        )


def _places(features: np.ndarray, n_features: int) -> np.ndarray:
    return features.astype("i8", order="C") * (
        _CODE_BITS if n_features <= _CODES_PER_HANDLE else 1
    )


class BootstrapSample(NamedTuple):
    """The ``rows`` sampled from a block for one tree, with each row's handle, weight and current node."""

    block: BinnedBlock
    rows: np.ndarray
    handles: np.ndarray
    weights: np.ndarray
    at: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row in the block's codes."""
        return self.rows * self.block.codes.shape[1]


def _split_bitmaps(masks: np.ndarray, goes_right: np.ndarray) -> np.ndarray:
    """Split ``masks`` by ``goes_right``, returning the left-branch bitmaps followed by the right-branch ones."""
    right_masks = masks & goes_right
    return np.concatenate([masks ^ right_masks, right_masks])


class TreeTraversal:
    """Routes rows through the first ``depth`` levels of a tree. Precomputed once and reused for all blocks.

    Near the root there are few nodes, so combining one bitmap per node is cheaper than traversing row by row.
    """

    def __init__(self, nodes: np.ndarray, depth: int, n_features: int):
        self._places = _places(nodes["feature"], n_features)
        # Adding a code above the cut carries into the left child's index, which gives the right child's index.
        transitions = (nodes["left"].astype("i8") << _CODE_BITS) + np.maximum(
            2 * BINS - 1 - nodes["cut"].astype("i8"), 0
        )
        self._steps = transitions.astype(np.min_scalar_type(len(nodes) << _CODE_BITS))
        self._tests = []
        self._reached = np.zeros(1, np.intp)
        for _ in range(min(depth, _BITMAP_LEVELS)):
            splits = nodes.take(self._reached)
            left = splits["left"].astype(np.intp)
            self._tests.append(
                splits["feature"].astype(np.intp) * BINS + splits["cut"] // 2 % BINS
            )
            self._reached = np.concatenate([left, left + (left != self._reached)])
        self._further = depth - len(self._tests)

    def _paths(self, block: BinnedBlock) -> np.ndarray:
        """Return each row's decision path: one bit per level, set where the row branches right.

        A node's rows are the intersection of an upper-level and a lower-level path mask. Storing the two separately
        takes only a few bitmaps, which stay in the CPU cache, instead of one per node.
        """
        branch_masks = np.zeros((len(self._tests), block.above.shape[1]), "u8")
        upper = lower = ~branch_masks[:1]
        for level, (level_bitmap_ids, goes_right) in enumerate(
            zip(self._tests, branch_masks)
        ):
            for lower_mask, bitmap_ids in zip(
                lower, level_bitmap_ids.reshape(len(lower), -1)
            ):
                right_masks = block.above.take(bitmap_ids, axis=0)
                right_masks &= upper
                goes_right |= np.bitwise_or.reduce(right_masks) & lower_mask
            if level + 1 < len(branch_masks):
                upper, lower = (
                    (_split_bitmaps(upper, goes_right), lower)
                    if level < _EARLY_LEVELS
                    else (upper, _split_bitmaps(lower, goes_right))
                )
        paths = np.zeros(len(block.codes), "u1")
        for goes_right in branch_masks[::-1]:
            paths = (
                paths + paths + np.unpackbits(goes_right.view("u1"), count=len(paths))
            )
        return paths

    def step(
        self, block: BinnedBlock, handles: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Return the node each row reaches one level below its current node in ``at``."""
        transitions = self._steps.take(at)
        transitions += block.read(handles, self._places.take(at))
        transitions >>= _CODE_BITS
        return transitions.astype(np.intp)

    def locate(
        self,
        block: BinnedBlock,
        rows: np.ndarray | None = None,
        handles: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the node reached by each row in the block, or only by the given ``rows`` with their ``handles``."""
        handles = block.handles if rows is None else handles
        if not self._tests:
            return np.zeros(len(handles), np.intp)
        paths = self._paths(block)
        node_ids = self._reached.take(paths if rows is None else paths.take(rows))
        for _ in range(self._further):
            node_ids = self.step(block, handles, node_ids)
        return node_ids


def _weighted_impurity(
    n_stayed: np.ndarray, n_churned: np.ndarray, criterion: str
) -> np.ndarray:
    """Return each node's impurity multiplied by its total sample weight."""
    if criterion == "gini":
        return 2 * n_stayed * n_churned / np.maximum(n_stayed + n_churned, 1)
    total_term, stayed_term, churned_term = (
        n * np.log2(np.maximum(n, 1))
        for n in (n_stayed + n_churned, n_stayed, n_churned)
    )
    return total_term - stayed_term - churned_term


def _pruned(nodes: np.ndarray) -> np.ndarray:
    """Prune a fully grown tree by collapsing subtrees whose leaves all predict the same class."""
    is_leaf = nodes["left"] == np.arange(len(nodes))
    keep_mask = np.ones(len(nodes), bool)
    is_positive = nodes["share"] > 0.5
    while True:
        internal_ids = np.flatnonzero(~is_leaf)
        left = nodes["left"][internal_ids]
        if not (
            redundant := is_leaf[left]
            & is_leaf[left + 1]
            & (is_positive[left] == is_positive[left + 1])
        ).any():
            break
        (
            is_leaf[internal_ids[redundant]],
            keep_mask[left[redundant]],
            keep_mask[left[redundant] + 1],
        ) = (True, False, False)
    nodes = nodes[keep_mask]
    is_leaf = is_leaf[keep_mask]
    nodes["left"] = np.where(
        is_leaf, np.arange(len(nodes)), keep_mask.cumsum()[nodes["left"]] - 1
    )
    nodes["cut"][is_leaf], nodes["gain"][is_leaf] = 255, 0.0
    return nodes


@dataclass(frozen=True)
class TreeSettings:
    criterion: str
    max_depth: int
    max_features: int
    width: int
    seed: int


class Tree:
    """A decision tree grown level by level. Its randomness depends on the seed and tree number, not on the task."""

    def __init__(self, settings: TreeSettings, tree_no: int):
        self.settings = settings
        self.number = tree_no
        self.depth = 0
        self.nodes = np.array([(0, 255, 0, 0.5, 0.0)], NODE)
        self.open = np.zeros(1, np.intp)
        self._walk = TreeTraversal(self.nodes, self.depth, settings.width)

    def to_row(self) -> dict:
        arrays = {
            "nodes": self.nodes.tobytes(),
            "open": self.open.astype("<i4").tobytes(),
        }
        gains = np.bincount(
            self.nodes["feature"], self.nodes["gain"], self.settings.width
        )
        return {
            "tree_no": self.number,
            "depth": self.depth,
            **arrays,
            "gains": gains.tolist(),
        }

    @classmethod
    def from_row(cls, settings: TreeSettings, row: dict) -> Tree:
        tree = cls(settings, row["tree_no"])
        tree.depth = row["depth"]
        tree.nodes, tree.open = np.frombuffer(row["nodes"], NODE).copy(), np.frombuffer(
            row["open"], "<i4"
        )
        tree._walk = TreeTraversal(tree.nodes, tree.depth, settings.width)
        return tree

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed % 2**64, self.number, *stream_key]
        )

    def _candidates(self) -> np.ndarray:
        """Sample the candidate split features for each open node."""
        random_keys = self._random(0, self.depth).random(
            (len(self.open), self.settings.width)
        )
        return random_keys.argsort(axis=1)[:, : self.settings.max_features]

    def _slots(self) -> np.ndarray:
        """Map each open node to its histogram slot. All other nodes share one extra slot at the end."""
        slots = np.full(len(self.nodes), len(self.open))
        slots[self.open] = np.arange(len(self.open))
        return slots

    def bootstrap(self, block_no: int, block: BinnedBlock) -> BootstrapSample:
        bits = (
            self._random(1, block_no)
            .bit_generator.random_raw(len(block.codes) // 4 + 1)
            .view("u2")
        )
        rows = np.flatnonzero(bits[: len(block.codes)] >= _LEAST_DRAWN)
        handles = block.handles.take(rows)
        weights = _DRAWS.take(bits.take(rows))
        return BootstrapSample(
            block, rows, handles, weights, self._walk.locate(block, rows, handles)
        )

    def advance(self, sample: BootstrapSample) -> BootstrapSample:
        """Route rows through the latest splits, dropping those at a leaf once they make up at least 20% of the sample."""
        routed = sample._replace(
            at=self._walk.step(sample.block, sample.handles, sample.at)
        )
        is_active = (self._slots() < len(self.open)).take(routed.at)
        if np.count_nonzero(is_active) > 0.8 * len(is_active):
            return routed
        active_indices = np.flatnonzero(is_active)
        return BootstrapSample(
            routed.block, *(column.take(active_indices) for column in routed[1:])
        )

    def count(self, samples: Iterable[BootstrapSample]) -> np.ndarray:
        """Build a weighted histogram by open node, candidate feature and code. Histograms of disjoint rows are additive."""
        candidates = np.pad(self._candidates(), ((0, 1), (0, 0)))
        slots = self._slots()
        size = len(candidates) * 2 * BINS
        feature_offsets = _places(candidates[slots].T, self.settings.width)
        slot_starts = (slots * (2 * BINS)).astype(np.min_scalar_type(size))
        counts = np.zeros((len(feature_offsets), size), "<u4")
        for block, _, handles, weights, node_ids in samples:
            # bincount is faster than np.add.at, unless the array it allocates is about as long as the input.
            use_bincount = 2 * size < len(node_ids)
            base_indices = slot_starts.take(node_ids)
            weights = weights.astype(float if use_bincount else counts.dtype)
            # Reuse one buffer for all features to keep the block's arrays in the CPU cache.
            indices = np.empty(len(node_ids), feature_offsets.dtype)
            for offsets, histogram in zip(feature_offsets, counts):
                indices[:] = base_indices + block.read(
                    handles, offsets.take(node_ids, out=indices, mode="clip")
                )
                if use_bincount:
                    histogram += np.bincount(indices, weights, size).astype(
                        histogram.dtype
                    )
                else:
                    np.add.at(histogram, indices, weights)
        return counts.reshape(len(feature_offsets), -1, 2 * BINS)[:, :-1].swapaxes(0, 1)

    def split(self, counts: np.ndarray) -> None:
        """Apply each open node's best split if it reduces impurity. ``counts`` is the histogram over all rows."""
        candidates = self._candidates()
        criterion = self.settings.criterion
        counts = counts.reshape(-1, 2)
        n_candidates = candidates.shape[1]
        if not (nonempty_bins := np.flatnonzero(counts[:, 0] + counts[:, 1] > 0)).size:
            self.open = self.open[:0]
            return
        cumulative = np.pad(
            counts.take(nonempty_bins, axis=0).T, ((0, 0), (1, 0))
        ).cumsum(axis=1, dtype=float)
        candidate_ids = nonempty_bins // BINS
        boundaries = np.r_[0, np.bincount(candidate_ids).cumsum()]
        left = cumulative[:, 1:] - cumulative.take(boundaries[candidate_ids], axis=1)
        right = (
            cumulative.take(boundaries[candidate_ids + 1], axis=1) - cumulative[:, 1:]
        )
        impurity = _weighted_impurity(*left, criterion) + _weighted_impurity(
            *right, criterion
        )
        node_starts = boundaries[:-1:n_candidates]
        min_indices = np.flatnonzero(
            impurity
            == np.minimum.reduceat(impurity, node_starts)[candidate_ids // n_candidates]
        )
        best = min_indices[min_indices.searchsorted(node_starts)]
        parent_counts = left[:, best] + right[:, best]
        gain = _weighted_impurity(*parent_counts, criterion) - impurity[best]
        self.nodes["share"][self.open] = parent_counts[1] / parent_counts.sum(axis=0)

        has_gain = gain > _LEAST_GAIN * parent_counts.sum(axis=0)
        parents = self.open[has_gain]
        best = best[has_gain]
        n_stayed, n_churned = np.stack([left[:, best], right[:, best]], axis=2).reshape(
            2, -1
        )
        children = np.zeros(len(n_stayed), NODE)
        child_ids = len(self.nodes) + np.arange(len(n_stayed))
        children["cut"], children["left"], children["share"] = (
            255,
            child_ids,
            n_churned / (n_stayed + n_churned),
        )
        self.nodes["feature"][parents], self.nodes["gain"][parents] = (
            candidates.ravel()[candidate_ids[best]],
            gain[has_gain],
        )
        self.nodes["cut"][parents], self.nodes["left"][parents] = (
            nonempty_bins[best] % BINS * 2 + 1,
            child_ids[::2],
        )
        self.nodes, self.depth = np.concatenate([self.nodes, children]), self.depth + 1
        self.open = child_ids[
            (n_stayed > 0) & (n_churned > 0) & (self.depth < self.settings.max_depth)
        ]
        if not self.open.size:
            self.nodes = _pruned(self.nodes)
        self._walk = TreeTraversal(self.nodes, self.depth, self.settings.width)
