from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from holdfast.llm import phrase_index
from holdfast.llm.decontamination import drop_contaminated, find_contamination
from holdfast.llm.phrase_index import PhraseIndex
from holdfast.operators.reshape import create_local_df
from tests.llm.brute_force import benchmark_hits, positions_to_spans, terms_of
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_words,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_term_boundaries_match_brute_force(spark):
    code_points = [*range(0x250), 0x2028, 0x212A, 0x3000, 0xFFFF, 0x1F600, 0x10FFFF]
    text = " ".join(f"A{chr(code_point)}b" for code_point in code_points)
    df = create_local_df(
        spark, [(text, terms_of(text))], "text string, words array<string>"
    )
    word_hashes = F.expr("transform(words, word -> xxhash64(word))")
    result, expected = df.select(
        phrase_index.extract_terms(F.col("text")), word_hashes
    ).first()
    assert result == expected


def test_contamination_matches_brute_force_on_edge_cases_and_duplicates(spark):
    rng = random.Random(4)
    items = [
        (item_id, " ".join(random_words(rng, rng.randint(3, 12), 4)))
        for item_id in range(8, 14)
    ]
    items += [
        items[0],
        (1, None),
        (2, "?!"),
        (3, "École, DEUX"),
        (None, "no id here"),
        (4, "la " * 9),
        (5, "7"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "école deux",
        "ÉCOLE_deux",
        "No, id: here",
        "la " * 40,
        " ".join(random_words(rng, 50_000, 9)),
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *(
                    " ".join(random_words(rng, rng.randint(1, 90), 4))
                    for _ in range(40)
                ),
            ]
        )
    ]
    rows += [rows[20], (None, rows[21][1]), (None, None), (22, "7 7")]

    benchmark = with_clashing_columns(make_benchmark_df(spark, items))
    result = find_contamination(
        with_clashing_columns(make_documents_df(spark, rows)), benchmark, window=5
    ).collect()
    expected = [
        (
            doc_id,
            len(terms_of(text)),
            len(positions),
            positions_to_spans(positions),
            sorted(item_ids),
            0 < len(terms_of(text)) <= 20 * len(positions),
        )
        for (doc_id, text), (positions, item_ids) in zip(
            rows, benchmark_hits([text for _, text in rows], items, 5)
        )
    ]
    assert sort_rows(
        (*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in result
    ) == sort_rows(expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    quote = " ".join(f"q{i}" for i in range(13))
    rows = [
        (1, quote + " x" * 247),
        (1, quote + " x" * 248),
        (None, quote),
        (None, None),
        (2, quote.rsplit(" ", 1)[0]),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows))
    decontaminated = drop_contaminated(
        documents, make_benchmark_df(spark, [(1, f"before {quote} after")])
    )
    assert decontaminated.schema.simpleString() == documents.schema.simpleString()
    assert sort_rows(decontaminated.collect()) == sort_rows(
        documents.collect()[i] for i in (1, 3, 4)
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_finds_no_contamination_when_either_input_is_empty(spark, rows, items):
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert result.collect() == [(1, 1, 0, [], [], False)] * len(rows)


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    rng = random.Random(2)
    texts = [random_words(rng, 120, 6) for _ in range(6)]
    phrases = [random_words(rng, size, 6) for size in (1, 2, 3, 4, 5)] + [["absent"]]
    PhraseIndex.build(
        make_documents_df(spark, enumerate(map(" ".join, texts))), f"{tmp_path}/index"
    )
    index = PhraseIndex.open(spark, f"{tmp_path}/index")
    queries = make_benchmark_df(spark, enumerate(map(" ".join, phrases)))
    queries = queries.select(
        F.col("item_id").alias("phrase_id"),
        phrase_index.extract_terms(F.col("text")).alias("terms"),
    )
    result = (
        index.find(queries, slop=1)
        .join(index.documents(), "doc")
        .select("phrase_id", "doc_id", "start", "exact")
    )
    assert sorted(result.collect()) == [
        (phrase_id, doc_id, start, words[start : start + len(phrase)] == phrase)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start, first_word in enumerate(words)
        if first_word == phrase[0]
        and all(
            word in words[start + i : start + i + 3]
            for i, word in enumerate(phrase[1:])
        )
    ]
