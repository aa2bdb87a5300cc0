"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, with ties broken alphabetically. Words are
runs of letters, lowercased and padded with a space on each side. A text is assigned the language whose profile
has the smallest out-of-place distance to the text's profile.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    SLICE_SIZE,
    Kernel,
    map_batches,
    split_text,
    split_batches,
    sanitise_text,
    with_computed_columns,
)

UNDETERMINED = "und"
PROFILE_SIZE = 1000
MAX_LANGUAGES = 1000
MIN_SCORE = 0.2

Profiles = Mapping[str, Sequence[str]]

# Each n-gram is packed into one integer, left-aligned with 21 bits per character, which preserves sort order.
_BITS = 21
_CHARACTER = (1 << _BITS) - 1
_BLANK = ord(" ")
_WHITE_SPACE = re.compile(r"\s")


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _BITS * (2 - position)
        for position, character in enumerate(ngram)
    )


def _unpack_ngram(packed: int) -> str:
    return "".join(
        chr(packed >> _BITS * position & _CHARACTER) for position in (2, 1, 0)
    ).rstrip("\0")


def _sum_counts_by_key(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_group_start = np.ones(len(sorted_keys), bool)
    is_group_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    group_starts = is_group_start.nonzero()[0]
    return sorted_keys[group_starts], np.add.reduceat(counts, group_starts)


class NgramCounter:
    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letter_or_blank = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, _BLANK
        ).astype(np.int64)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct packed n-grams and their counts for a text of any length."""
        chunk_results = map(
            self._count_section, split_text(text, _WHITE_SPACE, SLICE_SIZE)
        )
        ngrams, counts = next(chunk_results)
        for chunk_ngrams, chunk_counts in chunk_results:
            ngrams = np.concatenate([ngrams, chunk_ngrams])
            counts = np.concatenate([counts, chunk_counts])
            order = ngrams.argsort()
            ngrams, counts = _sum_counts_by_key(ngrams[order], counts[order])
        return ngrams, counts

    def _count_section(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams in one chunk. Only trigrams need sorting, since the shorter n-grams are their prefixes."""
        codes = self._letter_or_blank.take(
            np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), np.uint32)
        )
        packed = np.sort((codes[:-2] << _BITS | codes[1:-1]) << _BITS | codes[2:])
        trigrams, trigram_counts = _sum_counts_by_key(packed, np.ones_like(packed))
        bigrams, bigram_counts = _sum_counts_by_key(trigrams >> _BITS, trigram_counts)
        unigrams, unigram_counts = _sum_counts_by_key(bigrams >> _BITS, bigram_counts)
        within_word = np.concatenate(
            [
                unigrams != _BLANK,
                bigrams != (_BLANK << _BITS | _BLANK),
                (trigrams >> _BITS & _CHARACTER) != _BLANK,
            ]
        )
        ngrams = np.concatenate([unigrams << 2 * _BITS, bigrams << _BITS, trigrams])
        return (
            ngrams[within_word],
            np.concatenate([unigram_counts, bigram_counts, trigram_counts])[
                within_word
            ],
        )


def fit_profiles(
    documents: DataFrame, profile_size: int = PROFILE_SIZE
) -> dict[str, list[str]]:
    """Fit a profile for each non-null ``lang`` from exact n-gram counts over the full text of all its documents.

    Counts are pre-aggregated within each task, so a dominant language shuffles no more than a rare one.
    Duplicate rows are counted each time. Languages whose texts contain no letters get no profile.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counter = NgramCounter()
        for batch in split_batches(batches):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngrams, counts = counter.count(" ".join(texts))
                yield pa.repeat(language, len(ngrams)), ngrams, counts

    labelled = documents.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    )
    counts = map_batches(
        labelled, count_ngrams, "lang string, gram long, n long"
    ).groupBy("lang", "gram")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams = (
        counts.agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= profile_size)
    )
    profiles = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    rows = profiles.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a column of languages?"
        )
    return {
        language: [_unpack_ngram(ngram) for ngram in ngrams]
        for language, ngrams in rows
    }


class ProfileMatcher:
    def __init__(self, profiles: Profiles, profile_size: int):
        self._counter = NgramCounter()
        self._size = profile_size
        self._languages = sorted(profiles)
        packed = [
            [_pack_ngram(ngram) for ngram in profiles[language][:profile_size]]
            for language in self._languages
        ]
        # The last entry is a sentinel for n-grams that appear in no profile.
        self._grams = np.unique(np.concatenate([*packed, [np.iinfo(np.int64).max]]))
        self._ranks = np.full(
            (len(packed), len(self._grams)), 2 * profile_size, np.int32
        )
        for ranks, ngrams in zip(self._ranks, packed):
            ranks[self._grams.searchsorted(ngrams)] = np.arange(len(ngrams))

    def match(self, text: str) -> tuple[str, float]:
        ngrams, counts = self._counter.count(text)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.lexsort((ngrams, -counts))[: self._size]]
        indices = self._grams.searchsorted(profile)
        indices[self._grams[indices] != profile] = -1
        rank_diffs = np.abs(self._ranks.take(indices, axis=1) - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, self._size).sum(axis=1)
        best_index = distances.argmin()
        return self._languages[best_index], 1 - distances[best_index] / (
            len(profile) * self._size
        )


def identify_languages(
    documents: DataFrame, profiles: Profiles, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from the full ``text`` only and without a shuffle.

    An n-gram missing from a profile adds ``profile_size`` to the distance. The score is
    ``1 - distance / maximum possible distance``. Ties between languages are broken alphabetically.

    Texts that are null, empty or have no letters get ``und`` and 0, as do all texts if there are no profiles.
    Long texts are processed in chunks. Rows are scored independently, including duplicates. Existing
    ``lang_pred`` and ``score`` columns are replaced; other columns pass through, nulls included. Empty input
    returns an empty result.
    """

    def build_kernel() -> Kernel:
        matcher = ProfileMatcher(profiles, profile_size)
        return lambda texts: list(zip(*map(matcher.match, texts.to_pylist())))

    return with_computed_columns(
        documents, sanitise_text(), build_kernel, "lang_pred string, score double"
    )


def filter_by_language_score(
    documents: DataFrame,
    profiles: Profiles,
    min_score: float = MIN_SCORE,
    profile_size: int = PROFILE_SIZE,
) -> DataFrame:
    """Return, unchanged, the rows whose text contains letters and scores at least ``min_score`` for some language.

    If there are no profiles to compare against, only rows without letters are dropped.
    """
    if not profiles:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_languages(
        documents.select("text", F.struct("*").alias("row")), profiles, profile_size
    )
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
