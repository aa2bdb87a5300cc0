from __future__ import annotations

import random

import numpy as np
import pytest

from holdfast.llm.components import connected_components
from holdfast.llm.hamming import HammingJoin, SignatureLayout
from holdfast.llm.near_duplicates import (
    MAX_FALSE_NEGATIVE_RATE,
    drop_near_duplicates,
    near_duplicate_groups,
)
from holdfast.llm.scratch import ScratchDirectory
from holdfast.llm.shingles import choose_signature_layout
from holdfast.operators.reshape import create_local_df
from tests.llm.brute_force import least_reachable, near_duplicate_roots, make_shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import make_df


def test_groups_match_brute_force_on_chains_borderline_clusters_and_edge_cases(spark):
    rng = random.Random(7)
    chain = [random_words(rng, 100)]
    cluster_base = random_words(rng, 120)
    threshold_base = random_words(rng, 104)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *chain,
        *(
            apply_random_edits(rng, cluster_base, rng.choice([1, 1, 2]))
            for _ in range(150)
        ),
        threshold_base,
        threshold_base[:89],
        threshold_base[16:],
    ]
    rng.shuffle(texts)
    short_texts = [
        "a b c",
        "A  B\nC",
        "a b b c",
        "é b",
        "É b",
        "a a a a a",
        "a a a a a a a",
    ]
    rows = [
        *enumerate(
            [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *short_texts],
            -5,
        )
    ]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (900, "one id"),
        (900, "two texts"),
        (901, "one id"),
        (902, "two texts"),
    ]

    result_df = near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows)), 0.85, tile_side=16
    )
    roots = near_duplicate_roots(rows, 0.85) | {None: None}
    expected = [
        (doc_id, len(make_shingles(text)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, text in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_pages_sharing_only_a_template_are_not_compared_pairwise(spark, monkeypatch):
    rng = random.Random(2)
    original_remaining_pairs = HammingJoin.remaining_pairs
    max_bucket_sizes = []
    template = random_words(rng, 140)
    pages = [template + random_words(rng, 40) for _ in range(400)]
    rows = list(
        enumerate(
            map(
                " ".join,
                [*pages, *(apply_random_edits(rng, page, 1) for page in pages[:20])],
            )
        )
    )

    def spy_remaining_pairs(join, *args):
        max_bucket_sizes.append(join.members.groupBy().max("size").first()[0] or 0)
        return original_remaining_pairs(join, *args)

    monkeypatch.setattr(HammingJoin, "remaining_pairs", spy_remaining_pairs)
    result_df = near_duplicate_groups(
        make_documents_df(spark, rows), 0.85, tile_side=16
    ).select("doc_id", "component_id")
    assert (
        dict(result_df.collect()) == near_duplicate_roots(rows, 0.85)
        and max_bucket_sizes[0] < 20
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    words = random_words(random.Random(1), 54)
    text, near_duplicate, below_threshold = (
        " ".join(excerpt) for excerpt in (words, words[:44], words[11:])
    )
    rows = [
        (1, text),
        (3, below_threshold),
        (4, None),
        (5, None),
        (None, text),
        (1, text),
        (2, near_duplicate),
        (3, below_threshold),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows))
    assert sort_rows(drop_near_duplicates(documents).collect()) == sort_rows(
        documents.take(5)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "layout",
    [
        SignatureLayout(4, 4, 1, bits=1),
        SignatureLayout(3, 5, 2, bits=2),
        SignatureLayout(9, 2, 0, bits=1),
    ],
    ids=str,
)
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, tmp_path, layout):
    symbols = np.random.default_rng(3).integers(0, 2**layout.bits, (70, layout.symbols))
    nodes = make_df(spark, node=range(70), signature=layout.pack(symbols))
    join = HammingJoin(nodes, layout, ScratchDirectory(str(tmp_path)), tile_side=5)
    pairs = join.leader_pairs(nodes).collect()
    join.settle(create_local_df(spark, [], "node long, root long"))
    pairs += join.remaining_pairs(
        nodes, lambda left, right: lambda i, j: i == i
    ).collect()
    within_radius = np.tril(
        (symbols[:, None] != symbols).sum(axis=2) <= layout.radius, -1
    )
    assert (
        set(pairs) == set(zip(*within_radius.nonzero()))
        and 100 < within_radius.sum() < 2_000
    )


def test_hamming_radius_covers_similarity_threshold():
    assert (
        choose_signature_layout(0.85, MAX_FALSE_NEGATIVE_RATE).radius,
        choose_signature_layout(0.8, MAX_FALSE_NEGATIVE_RATE).radius,
    ) == (31, 35)
    with pytest.raises(ValueError, match="cannot find pairs"):
        choose_signature_layout(0.05, MAX_FALSE_NEGATIVE_RATE)


def test_finds_connected_components_with_edges_split_across_tasks(spark, tmp_path):
    nodes = random.Random(5).sample(range(-100, 900), 160)
    path_edges = zip(nodes[:60], nodes[1:60])
    star_edges = [(node, nodes[60]) for node in nodes[60:140]]
    edges = [*path_edges, *star_edges, *zip(nodes[140::2], nodes[141::2])]
    roots = connected_components(
        create_local_df(spark, edges, "a long, b long"),
        ScratchDirectory(str(tmp_path)),
        links_per_task=40,
    )
    expected = least_reachable(nodes, edges)
    assert sorted(roots.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
