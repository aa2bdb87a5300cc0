"""Unoptimized pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction

Row = tuple[int | None, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(words: Sequence[str], window_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for _, run in itertools.groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def repeated_positions(texts: Sequence[str | None], window_size: int) -> list[set[int]]:
    ngrams_by_doc = [sliding_windows(split_words(text), window_size) for text in texts]
    counts = Counter(itertools.chain.from_iterable(ngrams_by_doc))
    return [
        {
            start + offset
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        for doc_ngrams in ngrams_by_doc
    ]


def benchmark_hits(
    texts: Sequence[str | None], items: Sequence[Row], window_size: int
) -> list[tuple[set[int], set[int]]]:
    """Return the matched term positions and the IDs of the matching benchmark items for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if terms := terms_of(text):
            for ngram in sliding_windows(terms, min(window_size, len(terms))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for terms in map(terms_of, texts):
        positions, matched_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(terms, length)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append((positions, matched_ids - {None}))
    return results


def make_shingles(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return (
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
    )


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_roots(
    rows: Sequence[Row], threshold: float, shingle_size: int = 5
) -> dict[int, int]:
    shingle_sets = [
        (doc_id, set(map(hash, make_shingles(text, shingle_size))))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets, 2
        )
        if not left.isdisjoint(right)
        and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    return least_reachable((doc_id for doc_id, _ in shingle_sets), edges)
