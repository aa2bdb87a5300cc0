from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.batches import lengths_to_offsets
from holdfast.llm.language_model import fit_language_model
from holdfast.llm.lexicon import END_SYMBOL, FIRST_WORD_SYMBOL
from holdfast.llm.markov import HiddenMarkovModel
from tests.llm.brute_force import ascii_lower, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_words,
    with_clashing_columns,
)

SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 2, 0, 0, 1]]


def state_path_probabilities(
    hmm: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    """Return the joint probability of the symbols and each hidden state path."""
    return {
        path: hmm.start[path[0]]
        * hmm.moves[path[:-1], path[1:]].prod()
        * hmm.emissions[symbols, path].prod()
        for path in itertools.product(range(len(hmm.start)), repeat=len(symbols))
    }


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    hmm = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        path_probs = state_path_probabilities(hmm, symbols)
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (rows, path + path), probability / likelihoods[-1])
    packed = np.concatenate(SEQUENCES), lengths_to_offsets(
        [len(symbols) for symbols in SEQUENCES]
    )
    np.testing.assert_allclose(
        hmm.log10_likelihoods(*packed), np.log10(likelihoods), rtol=1e-12
    )
    np.testing.assert_allclose(hmm.expected_counts(*packed), counts, rtol=1e-5)


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    """Generate texts on two topics, with topic-specific frequent words and shared rare words."""
    rng = random.Random(9)
    texts = [
        " ".join(
            rng.choice(
                [f"{'AB'[i % 2]}{rng.randrange(4)}"] * 4 + random_words(rng, 1, 300)
            )
            for _ in range(60)
        )
        for i in range(40)
    ]
    return [*enumerate([*texts, " ".join(texts[::2]), *EDGE_CASE_TEXTS]), (0, texts[0])]


def test_scores_match_reference_including_out_of_lexicon_words(spark, training_rows):
    model = fit_language_model(
        with_clashing_columns(make_documents_df(spark, training_rows)),
        3,
        2,
        lexicon_words=40,
    )
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_words(ascii_lower(text)), ""]
    )
    assert dict(model.vocabulary.collect()) == counts and 8 <= len(
        model.lexicon.words
    ) <= 40 < len(counts)

    rows = [*training_rows[38:], (None, "a1 unseen w7 w7 W7"), (50, "a0 w1 " * 20_000)]
    words = sorted({*counts, "unseen", "w7", "w1"} - {""})
    symbols = dict(zip(words, model.lexicon.look_up(pa.array(words))[0])) | {
        "": END_SYMBOL
    }
    symbol_counts = Counter()
    for word, count in counts.items():
        symbol_counts[symbols[word]] += count + 0.5

    def build_expected_row(doc_id, text) -> tuple:
        tokens = [*split_words(ascii_lower(text)), ""]
        score = 0.0
        state_probs = model.markov.start
        for token in tokens:
            symbol = symbols[token]
            word_prob = (
                (counts[token] + 0.5) / (symbol_counts[symbol] + 0.5)
                if END_SYMBOL < symbol < FIRST_WORD_SYMBOL
                else 1
            )
            state_probs = state_probs * model.markov.emissions[symbol] * word_prob
            score = score + math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.markov.moves
        base_score = sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            score,
        )

    actual = sort_rows(
        model.score(with_clashing_columns(make_documents_df(spark, rows))).collect()
    )
    for row, expected in zip(
        actual, sort_rows(itertools.starmap(build_expected_row, rows)), strict=True
    ):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(
            expected[3:], rel=1e-10
        )


def test_hidden_states_learn_topics_regardless_of_partitioning(spark, training_rows):
    documents = make_documents_df(spark, training_rows)
    model, partitioned_model = (
        fit_language_model(documents.repartition(n), states=4) for n in (1, 5)
    )
    np.testing.assert_allclose(
        model.markov.emissions, partitioned_model.markov.emissions, rtol=1e-3
    )
    on_topic, mixed = sorted(
        model.score(
            make_documents_df(spark, enumerate(["a0 " * 9 + "b0 " * 9, "a0 b0 " * 9]))
        ).collect()
    )
    assert (
        on_topic.base_score == pytest.approx(mixed.base_score)
        and on_topic.score > mixed.score + 3
    )


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(make_documents_df(spark, []), iterations=1)
    [row] = model.score(make_documents_df(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(FIRST_WORD_SYMBOL)
    )
    assert (
        model.train_tokens == 0
        and model.score(make_documents_df(spark, [])).collect() == []
    )
