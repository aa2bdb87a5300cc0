"""The bounded subset of a language model's vocabulary that is sent to every task, and its word-to-symbol mapping."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import buffers, iter_column_slices
from holdfast.llm.words import Words, mix64

END_SYMBOL = 0
NUM_SPELLING_CLASSES = 2048
FIRST_WORD_SYMBOL = 1 + NUM_SPELLING_CLASSES


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield the distinct tokens of each batch with their counts. The empty string is the end-of-text token."""
    for batch in batches:
        chunks = [
            Words(pc.ascii_lower(batch["text"][rows])).strings()
            for rows in iter_column_slices(batch["text"])
        ]
        yield pc.value_counts(pa.chunked_array(chunks, pa.large_string())).flatten()
        yield [""], [len(batch)]


def spelling_symbols(words: pa.Array) -> np.ndarray:
    """Hash the first two and last two bytes of each non-empty word into one of ``NUM_SPELLING_CLASSES`` classes."""
    data, offsets = buffers(words)
    first, last = offsets[:-1], offsets[1:] - 1
    positions = np.stack(
        [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last], axis=1
    )
    return (
        1
        + mix64(data[positions].view("<u4").ravel().astype(np.uint64))
        % NUM_SPELLING_CLASSES
    ).astype(np.int32)


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` in descending order of ``counts``. The first ``named`` words have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    named: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each word. The count is 0 for words outside the lexicon."""
        indices = (
            pc.index_in(words.cast(self.words.type), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        symbols = np.where(
            indices < self.named, FIRST_WORD_SYMBOL + indices, spelling_symbols(words)
        )
        return symbols, np.append(self.counts, 0)[indices]


class TokenizedTexts:
    """Dictionary-encoded texts: ``tokens`` index into the ``distinct`` words and their ``symbols`` and ``counts``."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon):
        words = Words(pc.ascii_lower(texts))
        encoded = words.strings().dictionary_encode()
        self.distinct = encoded.dictionary
        self.tokens = encoded.indices.to_numpy()
        self.bounds = words.bounds
        self.symbols, self.counts = lexicon.look_up(self.distinct)

    def sequences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbol sequences, each terminated by ``END_SYMBOL``, and their offsets."""
        return np.insert(
            self.symbols[self.tokens], self.bounds[1:], END_SYMBOL
        ), self.bounds + np.arange(len(self.bounds))
