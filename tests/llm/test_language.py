from __future__ import annotations

import itertools
from collections import Counter

import pytest

from holdfast.llm import language
from holdfast.llm.language import (
    fit_profiles,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    with_clashing_columns,
)
from tests.support import explain_plan

LABELLED_ROWS = [
    (1, "The weather is fine, and the children are in the garden.", "en"),
    (1, "The weather is fine, and the children are in the garden.", "en"),
    (2, "Das Wetter ist schön, und die Kinder spielen draußen.", "de"),
    (3, "Über den Wolken muss die Freiheit grenzenlos sein", "de"),
    (4, "Sans étiquette", None),
    (5, None, "en"),
    (6, "1 2 3", "digits"),
]


def build_ngram_profile(texts, size: int) -> list[str]:
    runs = itertools.groupby(
        " ".join(text or "" for text in texts).lower(), str.isalpha
    )
    words = [f" {''.join(letters)} " for is_word, letters in runs if is_word]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def nearest_language(text, profiles, size: int) -> tuple[str, float]:
    if not (doc_profile := build_ngram_profile([text], size)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return lang, 1 - distance / (len(doc_profile) * size)


@pytest.mark.parametrize("size", [20, 1000])
def test_profiles_and_scores_match_reference(spark, monkeypatch, size):
    monkeypatch.setattr(language, "SLICE_SIZE", 16)
    profiles = fit_profiles(
        with_clashing_columns(make_documents_df(spark, LABELLED_ROWS, "lang string")),
        size,
    )
    assert profiles == {
        lang: build_ngram_profile(
            [text for _, text, label in LABELLED_ROWS if label == lang], size
        )
        for lang in ("de", "en")
    }

    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "the garden " * 500 + "die Kinder", "DIE WOLKEN"]
        ),
        (None, "fine"),
        (3, "7"),
    ]
    result_df = identify_languages(
        with_clashing_columns(make_documents_df(spark, rows)), profiles, size
    )
    expected = [
        (doc_id, *nearest_language(text, profiles, size), "extra")
        for doc_id, text in rows
    ]
    assert sort_rows(
        result_df.select("doc_id", "lang_pred", "score", "row").collect()
    ) == sort_rows(expected)
    assert "Exchange" not in explain_plan(result_df)


def test_language_ties_break_alphabetically(spark):
    result_df = identify_languages(
        make_documents_df(spark, [(1, "a")]), {"zz": ["a"], "aa": ["a"]}
    )
    assert result_df.first().lang_pred == "aa"


def test_filters_out_texts_without_letters_or_in_unseen_script(spark):
    profiles = fit_profiles(make_documents_df(spark, LABELLED_ROWS, "lang string"))
    documents = with_clashing_columns(
        make_documents_df(spark, enumerate(["in the garden", "в саду", "1 2", None]))
    )
    assert filter_by_language_score(documents, profiles).collect() == documents.take(1)
    assert filter_by_language_score(documents, {}).collect() == documents.take(2)


def test_handles_empty_input_and_empty_profiles(spark):
    assert fit_profiles(make_documents_df(spark, [], "lang string")) == {}
    assert identify_languages(make_documents_df(spark, [(1, "text")]), {}).first()[
        2:
    ] == ("und", 0.0)
    assert (
        identify_languages(make_documents_df(spark, []), {"en": ["a"]}).collect() == []
    )
