from __future__ import annotations

import random

import pytest

from holdfast.llm.repeats import remove_repeats
from tests.llm.brute_force import repeated_positions, positions_to_spans, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    random_words,
    with_clashing_columns,
)


def make_overlapping_texts(rng: random.Random, width: int) -> list[str]:
    """Generate overlapping excerpts from variants of one passage, periodic texts, and texts with a two-word vocabulary."""
    passage = random_words(rng, 5 * width)
    variants = [apply_random_edits(rng, passage, n_edits) for n_edits in (0, 1, 2, 3)]
    texts = [random_words(rng, 2 * width, 2) for _ in range(4)] + [
        random_words(rng, period) * (width + 2) for period in (1, 2, 7)
    ]
    for _ in range(25):
        start = rng.randrange(len(passage))
        excerpt = rng.choice(variants)[
            start : start + rng.randint(width - 2, width + 9)
        ]
        texts.append(random_words(rng, 3) + excerpt + random_words(rng, 3))
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("width", [3, 8, 35])
def test_repeats_match_brute_force_on_edge_cases_and_duplicate_rows(spark, width):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for _ in range(12) for text in make_overlapping_texts(rng, width)),
    ]
    long_text, unique_text, duplicate_text = (
        " ".join(random_words(rng, size)) for size in (200_000, 50, 50)
    )
    rows = [
        *enumerate([*texts, f"{long_text} {texts[-1]}"]),
        (None, texts[-2]),
        (None, unique_text),
        (9, duplicate_text),
        (9, duplicate_text),
    ]
    result_rows = remove_repeats(
        with_clashing_columns(make_documents_df(spark, rows)), width
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.spans)),
            split_words(row.text),
        )
        for row in result_rows
    ]
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            positions_to_spans(removed),
            [word for pos, word in enumerate(words) if pos not in removed],
        )
        for (doc_id, text), removed in zip(
            rows, repeated_positions([text for _, text in rows], width)
        )
        for words in [split_words(text)]
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert {(row.row, row["a.b `c`"]) for row in result_rows} == {("extra", "extra")}


def test_preserves_whitespace_around_retained_words(spark):
    rows = [
        (1, " One\n\na  b\tc two \n"),
        (2, "a b c\nthree  four a\nb c "),
        (3, " A b c "),
        (4, None),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert sorted(result_df.collect()) == [
        (1, " One\n\ntwo \n"),
        (2, "three  four"),
        *rows[2:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
