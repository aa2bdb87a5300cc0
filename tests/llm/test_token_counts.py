from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm import token_counts
from holdfast.llm.jobs import token_length_histogram
from holdfast.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    with_clashing_columns,
)
from tests.support import make_df, read_pandas, to_pandas


@pytest.fixture(scope="module")
def length_of():
    """Return a reference token counter that uses Hugging Face tokenizers with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_token_counts_are_exact_for_edge_cases_and_chunked_texts(
    spark, length_of, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SECTION_CHARS", 7)
    fragments = [
        "a",
        "it's",
        " ",
        "  ",
        "\n",
        "\x1c",
        "\xa0",
        "12",
        "!",
        "é",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.Random(seed).choices(fragments, k=300)) for seed in range(10)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "7")]
    counts_df = count_tokens(with_clashing_columns(make_documents_df(spark, rows)))
    expected = [(doc_id, length_of(text), "extra") for doc_id, text in rows]
    assert sort_rows(
        counts_df.select("doc_id", "n_tokens", "score").collect()
    ) == sort_rows(expected)


def test_counts_millions_of_consecutive_spaces(spark):
    assert (
        count_tokens(make_documents_df(spark, [(1, " " * 2_000_000 + "a")]))
        .first()
        .n_tokens
        == 2_000_000
    )


def test_histogram_truncated_totals_and_quantiles_match_numpy(spark):
    lengths_by_source = {
        None: [None, 5, 5, 9],
        "hot": np.random.default_rng(1).integers(0, 400, 3_000).tolist(),
    }
    counts_df = make_df(
        spark,
        source=[s for s, lengths in lengths_by_source.items() for _ in lengths],
        n_tokens=sum(lengths_by_source.values(), []),
    )
    lengths_by_source = {
        source: np.array([length or 0 for length in lengths])
        for source, lengths in lengths_by_source.items()
    }
    histogram = length_histogram(counts_df, ["source"])
    for row in histogram.collect():
        lengths = lengths_by_source[row.source]
        upper_tail = lengths[lengths >= row.n_tokens]
        assert row[2:7] == (
            (lengths == row.n_tokens).sum(),
            len(upper_tail),
            upper_tail.sum(),
            len(lengths),
            lengths.sum(),
        )
        assert row[7:] == (
            (lengths <= row.n_tokens).mean(),
            np.minimum(lengths, row.n_tokens).sum(),
        )

    limits = [0, 5, 7, 128, 10_000]
    quantiles = [0.0, 0.25, 0.5, 0.9, 1.0]
    assert sort_rows(
        truncated_totals(histogram, limits, ["source"]).collect()
    ) == sort_rows(
        (
            source,
            limit,
            int((lengths > limit).sum()),
            int(lengths.clip(max=limit).sum()),
            int((lengths - limit).clip(0).sum()),
        )
        for source, lengths in lengths_by_source.items()
        for limit in limits
    )
    assert sort_rows(
        length_quantiles(histogram, quantiles, ["source"]).collect()
    ) == sort_rows(
        (source, quantile, int(np.quantile(lengths, quantile, method="inverted_cdf")))
        for source, lengths in lengths_by_source.items()
        for quantile in quantiles
    )


def test_empty_input_returns_empty_histogram(spark):
    assert length_histogram(count_tokens(make_documents_df(spark, []))).collect() == []


def test_job_counts_every_document(spark, small_data, length_of):
    histogram = to_pandas(token_length_histogram(spark, small_data), "n_tokens")
    assert histogram.n_tokens.repeat(histogram.n_docs).tolist() == sorted(
        map(length_of, read_pandas(small_data, "documents").text)
    )
