from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from holdfast.llm import quality
from holdfast.llm.quality import fit_quality
from holdfast.llm.subwords import SubwordFeatureHasher
from holdfast.llm.sums import summed_matrices
from holdfast.operators.reshape import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import explain_plan, to_pandas


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def make_labelled_texts(count: int) -> list[tuple[str, int]]:
    """Generate clean texts (label 1) and texts corrupted with symbols or word repetition (label 0)."""
    rng = random.Random(10)
    variants = [
        (" ".join, 1),
        ("## ".join, 0),
        (" ".join, 1),
        (lambda words: " ".join(words[:1] * 30), 0),
    ]
    return [
        (join(random_words(rng, 30)), label) for join, label in variants * (count // 4)
    ]


def shuffled_bytes(df) -> int:
    """Return the uncompressed size of the last shuffle exchange. The DataFrame must already have been executed."""
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("dataSize").value()


def test_sharded_training_on_capped_sample_generalizes_to_unseen_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "SHARD_ROWS", 100)
    texts, labels = zip(*make_labelled_texts(600))
    documents = with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    labels_df = with_clashing_columns(make_labels_df(spark, enumerate(labels[:400])))
    model, repartitioned_model = (
        fit_quality(df, labels_df, 300, buckets=4096)
        for df in (documents, documents.repartition(3))
    )
    np.testing.assert_allclose(
        model.network.weights, repartitioned_model.network.weights, atol=1e-5
    )
    scored_df = model.score(documents)
    assert (
        to_pandas(scored_df, "doc_id").predicted[400:] == labels[400:]
    ).mean() > 0.97
    assert "Exchange" not in explain_plan(scored_df)


def test_scores_stay_between_0_and_1_with_edge_cases_and_conflicting_labels(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 200_000]),
        (None, "no id"),
        (3, "7"),
        (3, "8"),
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(7)),
        (3, 0),
        (3, 0),
        (None, 1),
        (4, None),
        (5, 2),
        (99, 1),
    ]
    documents = make_documents_df(spark, rows)
    scored_rows = (
        fit_quality(documents, make_labels_df(spark, labels), buckets=4096)
        .score(documents)
        .collect()
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


def test_epoch_shuffles_under_five_bytes_per_weight_per_shard(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_ROWS", 100)
    texts, labels = zip(*make_labelled_texts(300))
    documents = make_documents_df(spark, enumerate(texts))
    labels_df = make_labels_df(spark, enumerate(labels))
    collected_dfs = []
    to_arrow = type(documents).toArrow
    monkeypatch.setattr(
        type(documents), "toArrow", lambda df: collected_dfs.append(df) or to_arrow(df)
    )
    model = fit_quality(documents, labels_df, buckets=4096, epochs=1)
    [updates_df] = collected_dfs
    assert 0 < shuffled_bytes(updates_df) < 5 * model.network.weights.size * 3


def test_weights_match_float64_updates_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_ROWS", 2)
    documents = make_documents_df(
        spark,
        [*enumerate([None, "", " ", "a b", "c d e", "f"]), (None, "no id"), (3, "g")]
        * 2,
    )
    labels_df = make_labels_df(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(7)),
            (3, 0),
            (3, 0),
            (None, 1),
            (4, None),
        ],
    )
    weights = fit_quality(documents, labels_df, buckets=4096).network.weights
    monkeypatch.setattr(
        quality,
        "summed_matrices",
        lambda df, map_fn, shape, *_: summed_matrices(df, map_fn, shape),
    )
    np.testing.assert_array_equal(
        weights,
        fit_quality(documents, labels_df, buckets=4096).network.weights,
        strict=True,
    )
    assert np.isfinite(weights).all()


def test_score_defaults_to_half_without_labelled_documents(spark):
    model = fit_quality(make_documents_df(spark, []), make_labels_df(spark, [(1, 1)]))
    assert model.score(make_documents_df(spark, [(1, "text")])).first()[2:] == (0.5, 1)
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_training_and_scoring_average_the_same_features():
    features = SubwordFeatureHasher(
        pa.array(["ab", "", "é漢 a a é漢 longer", " "]), 1 << 16
    )
    embeddings = np.random.default_rng(0).normal(size=(1 << 16, 2))
    bags = list(features.bags())
    np.testing.assert_allclose(
        features.means(embeddings),
        [weights @ embeddings[buckets] for buckets, weights in bags],
        atol=1e-6,
    )
    # The word, its word bigram with the start token, and the character n-grams of " ab " (3 bigrams, 2 trigrams, one 4-gram).
    assert len(bags[0][0]) == 8
