from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from holdfast.llm import license_texts
from holdfast.llm.licenses import scan_licenses
from holdfast.operators import joins
from holdfast.operators.reshape import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import explain_plan


def make_files_df(spark, rows):
    return with_clashing_columns(
        make_documents_df(spark, rows, "repo string, path string")
    )


def test_detects_headers_and_notices_anywhere_in_text(spark):
    # The copyright lines are made up for the test.
    bsd = "Copyright 2020 Someone\nAll rights reserved.\n" + license_texts.BSD
    gnu = license_texts.GNU_HEADER.format(
        name="GNU Lesser General Public License", version="2.1"
    )
    footer = "This work is licensed under the GNU General Public License, version 3."
    expected_by_text = {
        f"/*\n{bsd.format(third_clause='')}\n*/\nint main;": "BSD-2-Clause",
        textwrap.indent(bsd.format(third_clause=license_texts.BSD_THIRD_CLAUSE), "// ")
        + "\ncode()": "BSD-3-Clause",
        "#!/bin/sh\n" + textwrap.indent(gnu, "# ").replace("\n", "\r\n"): "LGPL-2.1",
        "words and words\n" * 50_000 + footer: "GPL-3.0",
        "All rights reserved.\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Some prose.\nALL RIGHTS RESERVED": license_texts.ALL_RIGHTS_RESERVED,
        "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        "They studied at MIT and lost their driving license under the bed.": None,
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    result_df = scan_licenses(
        make_files_df(
            spark,
            [(i, text, "repo", "file") for i, text in enumerate(expected_by_text)],
        )
    )
    assert [row.license for row in sorted(result_df.collect())] == list(
        expected_by_text.values()
    )
    assert not re.search("Python|Arrow", explain_plan(result_df))


def test_heading_takes_precedence_over_body_in_long_license_files(spark):
    # The body is made up for the test.
    body = (
        "Some terms.\n" * 300
        + "This work is licensed under the GNU Lesser General Public License, Version 2.1"
    )
    headings = {
        "\n   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\r\nVersion 2, June 1991\r\n \r\n": "GPL-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n": "LGPL-3.0",
        "Mozilla Public License Version 2.0\n=====\n\n": "MPL-2.0",
        "Our own heading\n\n": "LGPL-2.1",
        "": "LGPL-2.1",
    }
    rows = [
        (i, heading + body, str(i), "COPYING") for i, heading in enumerate(headings)
    ]
    assert [
        row.license
        for row in sorted(scan_licenses(make_files_df(spark, rows)).collect())
    ] == list(headings.values())


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 200])
def test_files_inherit_from_nearest_ancestor_license_file(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    templates_df = create_local_df(
        spark,
        [("A", "alpha terms"), ("B", "beta rules"), (None, "x")],
        "license string, text string",
    )
    cases = [
        ("alpha\nterms", "r", "LICENSE", "A", "own", "LICENSE"),
        (None, "r", "top.c", "A", "inherited", "LICENSE"),
        (None, "r", "top.c", "A", "inherited", "LICENSE"),
        ("beta rules", "r", "lib/COPYING.md", "B", "own", "lib/COPYING.md"),
        ("alpha terms", "r", "lib/LICENSE-A", "A", "own", "lib/LICENSE-A"),
        ("", "r", "/lib//x/y/deep.c", "B", "inherited", "lib/COPYING.md"),
        ("alpha terms", "r", "lib/own.c", "A", "own", "lib/own.c"),
        ("code", "r", "library/license.py", "A", "inherited", "LICENSE"),
        ("ask first", "r", "odd/Licence.txt", "NOASSERTION", "own", "odd/Licence.txt"),
        ("code", "r", "odd/a.c", "NOASSERTION", "inherited", "odd/Licence.txt"),
        ("code", "other", "lib/a.c", None, None, None),
        ("code", "r", None, None, None, None),
        ("beta rules", None, "LICENSE", "B", "own", "LICENSE"),
        ("code", None, "a/b.c", "B", "inherited", "LICENSE"),
    ]
    result_df = scan_licenses(
        make_files_df(spark, [(None, *case[:3]) for case in cases]), templates_df
    ).drop("doc_id", "score")
    assert sort_rows(result_df.collect()) == sort_rows(case[1:] for case in cases)


def test_scores_match_tf_idf_cosine_similarity(spark):
    rng = random.Random(6)
    templates = {f"L{i}": random_words(rng, 8, 7) for i in range(5)}
    texts = [random_words(rng, rng.randint(1, 12), 8) for _ in range(200)]

    def compute_normalized_tf_idf(words: list[str]) -> dict[str, float]:
        idfs = {
            word: 1
            + math.log(
                6 / (1 + sum(word in template for template in templates.values()))
            )
            for word in words
        }
        weights = {
            word: math.sqrt(count) * idfs[word]
            for word, count in Counter(words).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def find_best_match(words: list[str]) -> tuple:
        vector = compute_normalized_tf_idf(words)
        similarities = {
            name: round(
                sum(
                    weight * vector.get(word, 0)
                    for word, weight in compute_normalized_tf_idf(template).items()
                ),
                9,
            )
            for name, template in templates.items()
        }
        name = max(similarities, key=similarities.get)
        return (
            (name, pytest.approx(similarities[name]))
            if similarities[name] >= 0.7
            else (None, None)
        )

    templates_df = create_local_df(
        spark,
        [(name, " ".join(words)) for name, words in templates.items()],
        "license string, text string",
    )
    result_df = scan_licenses(
        make_files_df(
            spark, [(i, " ".join(words), "r", "f") for i, words in enumerate(texts)]
        ),
        templates_df,
        0.7,
    )
    assert [(row.license, row.score) for row in sorted(result_df.collect())] == list(
        map(find_best_match, texts)
    )


def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
    empty_df = create_local_df(spark, [], "license string, text string")
    assert (
        scan_licenses(
            make_files_df(spark, [(1, "All rights reserved.", "r", "f")]), empty_df
        ).first()[3:]
        == (None,) * 4
    )
