"""A hidden Markov language model, trained with Baum-Welch on all tokens of a corpus.

Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Hidden states emit
symbols: each frequent word has a dedicated symbol, and all other words are hashed into spelling classes. Within
a class, a word has weight ``count + 0.5`` and the class's unseen word has weight 0.5. This gives every token a
probability, while the matrices that tasks exchange do not grow with the corpus.

The vocabulary does grow, so it stays in a DataFrame. Only a bounded set of the most frequent words is broadcast.
Rarer words are looked up with a join, which therefore has none of the corpus's hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    buffers,
    build_list_array,
    map_batches,
    concat_ranges,
    segment_sums,
    split_batches,
    sanitise_text,
    with_computed_columns,
)
from holdfast.llm.lexicon import (
    END_SYMBOL,
    FIRST_WORD_SYMBOL,
    Lexicon,
    TokenizedTexts,
    count_tokens,
)
from holdfast.llm.markov import HiddenMarkovModel
from holdfast.llm.scratch import scratch_space
from holdfast.llm.sums import summed_matrices
from holdfast.session import checkpoint_df

NUM_STATES = 16
NUM_ITERATIONS = 4
MAX_WORD_SYMBOLS = 4096
MAX_LEXICON_WORDS = 1 << 18

# Training splits each text into consecutive chunks of this many tokens to bound memory use in the backward pass.
CHUNK_TOKENS = 1024

_LEXICON_WORD_BYTES = 64
_MIN_WORD_SYMBOL_COUNT = 50
_TOKENIZE_BATCH_BYTES = 1 << 23
_TRAINING_TOKENS = 1 << 19

_SCORES_SCHEMA = """n_tokens long, n_known long, log_counts double, score double,
    rare array<struct<word string, times long>>"""


@dataclass(frozen=True)
class _Scorer:
    """Batch scoring kernel. ``weights`` holds, for each symbol, the total weight of the tokens mapped to it."""

    lexicon: Lexicon
    weights: np.ndarray
    markov: HiddenMarkovModel

    def __call__(self, texts: pa.Array) -> Sequence:
        """Compute the ``_SCORES_SCHEMA`` columns. Out-of-lexicon words score as unseen and are listed in ``rare``."""
        tokenized = TokenizedTexts(texts, self.lexicon)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return segment_sums(word_values[tokenized.tokens], tokenized.bounds)

        log_counts = np.log10(tokenized.counts + 0.5)
        within_symbol_log_probs = sum_per_text(
            log_counts - np.log10(self.weights)[tokenized.symbols]
        )
        rare_positions = np.flatnonzero((tokenized.counts == 0)[tokenized.tokens])
        row_indices = tokenized.bounds.searchsorted(rare_positions, "right") - 1
        keys, counts = np.unique(
            row_indices << 32 | tokenized.tokens[rare_positions], return_counts=True
        )
        rare_words = pa.StructArray.from_arrays(
            [tokenized.distinct.take(keys & 0xFFFFFFFF), counts], ["word", "times"]
        )
        return (
            np.diff(tokenized.bounds) + 1,
            sum_per_text(np.sign(tokenized.counts)) + (self.weights[END_SYMBOL] > 0.5),
            sum_per_text(log_counts) + np.log10(self.weights[END_SYMBOL]),
            self.markov.log10_likelihoods(*tokenized.sequences())
            + within_symbol_log_probs,
            build_list_array(
                rare_words, (keys >> 32).searchsorted(np.arange(len(texts) + 1))
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` holds the ``count`` of each training ``word``; the empty word is end-of-text."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    weights: np.ndarray
    markov: HiddenMarkovModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        ``score`` is the exact log10 probability of the full text. ``base_score`` is the same under a unigram model
        with add-0.5 smoothing and one extra entry for unseen words, a baseline for the gain from the hidden states.

        Null and empty texts consist of the end-of-text token only. Scaling prevents underflow at any length. Rows
        are scored independently, including duplicates and null ids. Other columns are ignored, and empty input
        returns an empty result.
        """
        spark = documents.sparkSession
        scorer = _Scorer(self.lexicon, self.weights, self.markov)
        texts = documents.select("doc_id", "text")
        scored = with_computed_columns(
            texts,
            sanitise_text(),
            lambda: scorer,
            _SCORES_SCHEMA,
            _TOKENIZE_BATCH_BYTES,
        )
        with scratch_space(spark, "language-model") as scratch:
            scored = scratch.store(
                scored.drop("text").withColumn("row", F.monotonically_increasing_id())
            )
            known_rare_words = scored.select("row", F.inline("rare")).join(
                self.vocabulary, "word"
            )
            gain = F.col("times") * F.log10((F.col("count") + 0.5) / 0.5)
            gains = known_rare_words.groupBy("row").agg(
                F.sum("times").alias("known"), F.sum(gain).alias("gain")
            )
            log_total = math.log10(self.train_tokens + 0.5 * (self.distinct_tokens + 1))
            result = (
                scored.join(gains, "row", "left")
                .fillna(0, ["known", "gain"])
                .select(
                    "doc_id",
                    "n_tokens",
                    (F.col("n_known") + F.col("known")).alias("n_known"),
                    (
                        F.col("log_counts")
                        + F.col("gain")
                        - F.col("n_tokens") * log_total
                    ).alias("base_score"),
                    (F.col("score") + F.col("gain")).alias("score"),
                )
            )
            return checkpoint_df(result)


def _build_lexicon(
    vocabulary: DataFrame,
    log2_histogram: dict[int, int],
    max_words: int,
    max_word_symbols: int,
) -> Lexicon:
    """Build a lexicon using the smallest power-of-two count threshold that keeps at most ``max_words`` words."""
    min_bucket = 0
    while (
        sum(
            n_words
            for bucket, n_words in log2_histogram.items()
            if bucket >= min_bucket
        )
        > max_words
    ):
        min_bucket += 1
    in_lexicon = (F.col("count") >= 2**min_bucket) & F.octet_length("word").between(
        1, _LEXICON_WORD_BYTES
    )
    top_words = (
        vocabulary.filter(in_lexicon)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    counts = top_words["count"].to_numpy()
    n_word_symbols = min(
        max_word_symbols, int((counts >= _MIN_WORD_SYMBOL_COUNT).sum())
    )
    return Lexicon(
        top_words["word"].combine_chunks().cast(pa.large_string()),
        counts,
        n_word_symbols,
    )


def _symbol_weights(vocabulary: DataFrame, lexicon: Lexicon) -> np.ndarray:
    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            is_end = np.diff(buffers(batch["word"])[1]) == 0
            counts = batch["count"].to_numpy()
            symbols, _ = lexicon.look_up(batch["word"].filter(~is_end))
            weights = np.bincount(
                symbols,
                counts[~is_end] + 0.5 * (symbols < FIRST_WORD_SYMBOL),
                FIRST_WORD_SYMBOL + lexicon.named,
            )
            weights[END_SYMBOL] = counts[is_end].sum()
            yield weights[:, None]

    return (
        summed_matrices(
            vocabulary, compute_weights, (FIRST_WORD_SYMBOL + lexicon.named, 1)
        )[:, 0]
        + 0.5
    )


def _baum_welch_step(chunks: DataFrame, hmm: HiddenMarkovModel) -> HiddenMarkovModel:
    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "symbols", 2 * _TRAINING_TOKENS):
            data, offsets = buffers(batch["symbols"])
            yield hmm.expected_counts(data.copy().view("<u2"), offsets // 2)

    n_symbols, n_states = hmm.emissions.shape
    return HiddenMarkovModel.estimate(
        summed_matrices(
            chunks, compute_expected_counts, (1 + n_states + n_symbols, n_states)
        )
    )


def fit_language_model(
    documents: DataFrame,
    states: int = NUM_STATES,
    iterations: int = NUM_ITERATIONS,
    max_word_symbols: int = MAX_WORD_SYMBOLS,
    lexicon_words: int = MAX_LEXICON_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in ``text``, then run ``iterations`` Baum-Welch passes over the full corpus.

    Up to ``max_word_symbols`` words get dedicated symbols, and up to ``lexicon_words`` counts are broadcast. Null
    texts are treated as empty, and duplicate rows are counted each time. With empty input, all symbols are
    equally likely.
    """
    if FIRST_WORD_SYMBOL + max_word_symbols > 1 << 16:
        raise ValueError("symbols must fit into 16 bits")
    texts = documents.select(sanitise_text().alias("text"))
    partial_counts = map_batches(texts, count_tokens, "word string, count long")
    vocabulary = checkpoint_df(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    buckets = (
        vocabulary.groupBy(F.length(F.bin("count")) - 1)
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    lexicon = _build_lexicon(
        vocabulary,
        {bucket: n_words for bucket, n_words, _ in buckets},
        lexicon_words,
        max_word_symbols,
    )
    symbol_lexicon = Lexicon(
        pa.concat_arrays([lexicon.words[: lexicon.named]]),
        lexicon.counts[: lexicon.named],
        lexicon.named,
    )
    weights = _symbol_weights(vocabulary, symbol_lexicon)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches(batches):
            symbols, offsets = TokenizedTexts(batch["text"], symbol_lexicon).sequences()
            n_chunks = -(-np.diff(offsets) // CHUNK_TOKENS)
            starts = np.repeat(offsets[:-1], n_chunks) + CHUNK_TOKENS * concat_ranges(
                np.zeros_like(n_chunks), n_chunks
            )
            yield [
                [
                    chunk.tobytes()
                    for chunk in np.split(symbols.astype("<u2"), starts[1:])
                ]
            ]

    hmm = HiddenMarkovModel.initial(weights, states, seed)
    with scratch_space(documents.sparkSession, "baum-welch") as scratch:
        chunks = scratch.store(map_batches(texts, encode_chunks, "symbols binary"))
        for _ in range(iterations):
            hmm = _baum_welch_step(chunks, hmm)
    train_tokens = sum(n_tokens for _, _, n_tokens in buckets)
    distinct_tokens = sum(n_words for _, n_words, _ in buckets)
    return LanguageModel(
        vocabulary, train_tokens, distinct_tokens, lexicon, weights, hmm
    )
