"""Top-k maximum inner product search with upper-bound pruning, over one tile of queries and candidates.

Candidates are scanned by descending norm, and a query stops early once ``|q| |c|`` is below its k-th best score.
For the remaining pairs, both vectors are rotated to concentrate their energy in the leading dimensions. The partial
inner product over those, plus the product of the residual norms, bounds the score by Cauchy-Schwarz (Li, Chan, Yiu
and Mamoulis, 2017). The exact integer inner product is computed only for pairs whose bound is high enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from holdfast.llm.batches import concat_ranges
from holdfast.llm.words import mix64

NO_SCORE = np.iinfo(np.int64).min + 1

_HEAD_ENERGY = 0.9
_PAIRS_PER_BATCH = 1 << 20
_GATHERED_CELLS = 1 << 20

# Bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-9


def row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


@dataclass(frozen=True)
class Rotation:
    """The candidates' right singular vectors by descending singular value. Partial products use the first ``head``."""

    basis: np.ndarray
    head: int

    @classmethod
    def of(cls, gram: np.ndarray) -> Rotation:
        basis, energies, _ = np.linalg.svd(gram, hermitian=True)
        return cls(
            basis,
            int(np.cumsum(energies).searchsorted(_HEAD_ENERGY * energies.sum())) + 1,
        )

    def condense(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading coordinates and residual norm. The inner product of two such rows is the upper bound."""
        rotated = vectors @ self.basis
        return np.column_stack(
            [rotated[:, : self.head], row_norms(rotated[:, self.head :])]
        )


def _sort_by_norm_desc(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by descending norm. Identical vectors always tie, so keep only the ``max_copies`` lowest ids of each."""
    fingerprints = vectors @ mix64(np.arange(vectors.shape[1], dtype=np.uint64)).view(
        np.int64
    )
    order = np.lexsort((ids, fingerprints, -row_norms(vectors)))
    ids, vectors = ids[order], vectors[order]
    is_new_vector = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
    is_new_row = is_new_vector | np.append(True, ids[1:] != ids[:-1])
    dense_rank = np.cumsum(is_new_row)
    keep_mask = is_new_row & (
        dense_rank - np.maximum.accumulate(dense_rank * is_new_vector) < max_copies
    )
    return ids[keep_mask], vectors[keep_mask]


def search_top_k(
    queries: tuple[np.ndarray, np.ndarray],
    min_scores: np.ndarray,
    candidates: tuple[np.ndarray, np.ndarray],
    rotation: Rotation,
    k: int,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores, padded with ``NO_SCORE``, and the matching candidate ids.

    ``queries`` and ``candidates`` are ``(ids, vectors)`` tuples. Scores below a query's minimum score may be omitted.
    """
    query_ids, query_vectors = queries
    ids, vectors = _sort_by_norm_desc(*candidates, k + 1)
    query_norms = row_norms(query_vectors)
    norms = row_norms(vectors)
    query_reduced = rotation.condense(query_vectors)
    reduced = rotation.condense(vectors)
    best_scores = np.full((len(query_ids), k), NO_SCORE)
    best_ids = np.zeros((len(query_ids), k), np.int64)
    start = 0
    while start < len(ids):
        upper_bounds = query_norms * norms[start]
        thresholds = (
            np.maximum(min_scores, best_scores[:, -1]) - BOUND_TOLERANCE * upper_bounds
        )
        active = np.flatnonzero(upper_bounds >= thresholds)
        if not len(active):
            break
        # Start with small batches, since nothing can be pruned until each query has some scores.
        stop = start + max(k + 1, min(start, _PAIRS_PER_BATCH // len(active)))
        query_idx, candidate_idx = np.nonzero(
            query_reduced[active] @ reduced[start:stop].T >= thresholds[active, None]
        )
        query_idx, candidate_idx, start = active[query_idx], candidate_idx + start, stop
        if exclude_self:
            not_self = query_ids[query_idx] != ids[candidate_idx]
            query_idx, candidate_idx = query_idx[not_self], candidate_idx[not_self]
        chunks = np.array_split(
            np.arange(len(query_idx)),
            1 + len(query_idx) * vectors.shape[1] // _GATHERED_CELLS,
        )
        scores = [
            np.einsum(
                "ij,ij->i",
                query_vectors[query_idx[chunk]],
                vectors[candidate_idx[chunk]],
            )
            for chunk in chunks
        ]

        updated_idx = np.unique(query_idx)
        all_query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx])
        all_scores = np.concatenate([best_scores[updated_idx].ravel(), *scores])
        all_ids = np.concatenate([best_ids[updated_idx].ravel(), ids[candidate_idx]])
        order = np.lexsort((all_ids, -all_scores, all_query_idx))
        top_idx = order[
            concat_ranges(
                all_query_idx[order].searchsorted(updated_idx),
                np.full(len(updated_idx), k),
            )
        ].reshape(-1, k)
        best_scores[updated_idx], best_ids[updated_idx] = (
            all_scores[top_idx],
            all_ids[top_idx],
        )
    return best_scores, best_ids
