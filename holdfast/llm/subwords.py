"""A fastText-style softmax classifier on averaged hashed word and character n-gram embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import (
    lengths_to_offsets,
    buffers,
    concat_ranges,
    segment_sums,
)
from holdfast.llm.words import GOLDEN_RATIO_64, Words, hash_bytes, mix64

CHAR_NGRAM_SIZES = (2, 3, 4)

FeatureBag = tuple[np.ndarray, np.ndarray]


class SubwordFeatureHasher:
    """Hashes words, word bigrams and the character n-grams of space-padded words into feature buckets.

    Case and punctuation are preserved because they are informative. A word that repeats the previous word adds only
    one bucket shared by all such repeats, so repetition is recognised even for words not seen in training.
    """

    def __init__(self, texts: pa.Array, buckets: int):
        words = Words(texts)
        encoded = words.strings().dictionary_encode()
        self._tokens = encoded.indices.to_numpy()
        self._bounds = words.bounds
        data, offsets = buffers(encoded.dictionary)
        word_hashes = hash_bytes(data, offsets[:-1], np.diff(offsets))

        padded = np.insert(data, offsets, ord(" ")).tobytes().decode()
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        space_positions = np.flatnonzero(code_points == ord(" "))
        ngram_counts = {
            size: np.maximum(np.diff(space_positions) + 2 - size, 0)
            for size in CHAR_NGRAM_SIZES
        }
        # Append a sentinel word with no features to represent consecutive repeats.
        self._word_bounds = lengths_to_offsets(
            np.append(1 + sum(ngram_counts.values()), 0)
        )
        self._word_buckets = np.empty(self._word_bounds[-1], np.int32)
        self._word_buckets[self._word_bounds[:-2]] = word_hashes % buckets
        rolling_hashes = code_points * GOLDEN_RATIO_64
        write_offsets = self._word_bounds[:-2] + 1
        for size in range(2, max(CHAR_NGRAM_SIZES) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] + code_points[size - 1 :]
            ) * GOLDEN_RATIO_64
            if size in ngram_counts:
                ngram_hashes = rolling_hashes[
                    concat_ranges(space_positions[:-1], ngram_counts[size])
                ]
                self._word_buckets[concat_ranges(write_offsets, ngram_counts[size])] = (
                    ngram_hashes >> 32
                ) * buckets >> 32
                write_offsets += ngram_counts[size]

        current = word_hashes[self._tokens]
        previous = np.concatenate([np.zeros(1, np.uint64), current])
        previous[self._bounds] = 0
        is_repeat = previous[:-1] == current
        self._tokens = np.where(is_repeat, len(word_hashes), self._tokens)
        self._pair_buckets = np.where(
            is_repeat, 0, mix64(previous[:-1] * GOLDEN_RATIO_64 + current) % buckets
        ).astype(np.int32)

    def means(self, table: np.ndarray) -> np.ndarray:
        """Average the rows of ``table`` over each text's features. Texts with no features get zeros."""
        word_sums = segment_sums(
            table.take(self._word_buckets, axis=0), self._word_bounds
        )
        sums = segment_sums(
            word_sums.take(self._tokens, axis=0)
            + table.take(self._pair_buckets, axis=0),
            self._bounds,
        )
        counts = segment_sums(
            (np.diff(self._word_bounds) + 1)[self._tokens], self._bounds
        )
        return sums / np.maximum(counts, 1)[:, None]

    def bags(self) -> Iterator[FeatureBag]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        sizes = np.diff(self._word_bounds)
        for start, end in zip(self._bounds[:-1], self._bounds[1:]):
            word_ids, word_counts = np.unique(
                self._tokens[start:end], return_counts=True
            )
            word_buckets = self._word_buckets[
                concat_ranges(self._word_bounds[word_ids], sizes[word_ids])
            ]
            buckets, inverse = np.unique(
                np.concatenate([word_buckets, self._pair_buckets[start:end]]),
                return_inverse=True,
            )
            counts = np.bincount(
                inverse,
                np.concatenate(
                    [np.repeat(word_counts, sizes[word_ids]), np.ones(end - start)]
                ),
            )
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Network:
    """A binary classifier with all parameters in one flat ``weights`` array.

    ``vectors[bucket]``, ``output[:, label]`` and ``bias[label]`` are views into that array.
    """

    buckets: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def initial(cls, buckets: int, dimensions: int, seed: int) -> Network:
        network = cls(
            buckets, dimensions, np.zeros((buckets + 2) * dimensions + 2, np.float32)
        )
        network.output[:] = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, 2))
        )[0]
        return network

    @property
    def vectors(self) -> np.ndarray:
        return self.weights[: self.buckets * self.dimensions].reshape(
            self.buckets, self.dimensions
        )

    @property
    def output(self) -> np.ndarray:
        return self.weights[self.buckets * self.dimensions : -2].reshape(
            self.dimensions, 2
        )

    @property
    def bias(self) -> np.ndarray:
        return self.weights[-2:]

    def descend(self, bag: FeatureBag, label: int, learning_rate: float) -> None:
        """Apply one in-place SGD step on the cross-entropy loss of a single text.

        The embedding update is scaled so that the mean embedding moves equally far for short and long texts.
        """
        (buckets, frequencies), vectors, output, bias = (
            bag,
            self.vectors,
            self.output,
            self.bias,
        )
        embeddings = vectors.take(buckets, axis=0)
        mean = frequencies @ embeddings
        step = -learning_rate * softmax(mean @ output + bias)
        step[label] += learning_rate
        vectors[buckets] = embeddings + (frequencies / (frequencies @ frequencies))[
            :, None
        ] * (output @ step)
        output += mean[:, None] * step
        bias += step
