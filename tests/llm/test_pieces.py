from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm import pieces
from holdfast.llm.inputs import read_vocabulary
from holdfast.llm.jobs import piece_round_trips
from holdfast.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_pieces, encode_pieces
from holdfast.operators.reshape import create_local_df
from tests.llm.brute_force import sha256
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    with_clashing_columns,
)
from tests.support import read_pandas

MODEL = read_vocabulary(None, DEFAULT_MODEL)
LIBRARY = SentencePieceProcessor(model_proto=MODEL)
CODEC = PieceCodec(MODEL)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        " " * 17,
        "▁",
        "the",
        "ing",
        "aa",
        "=" * 30,
        "<s>",
        "<0x41>",
        "\n",
        ");\r",
        "漢",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=25).map("".join)
ID_LISTS = st.lists(
    st.integers(3, 300) | st.sampled_from([0, 28705, 31999]), max_size=12
)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(texts):
    assert CODEC.encode(texts).to_pylist() == [LIBRARY.encode(text) for text in texts]


@settings(deadline=None, max_examples=200)
@given(st.lists(ID_LISTS, min_size=1, max_size=4))
def test_decode_matches_sentencepiece_with_and_without_bos_eos(id_lists):
    id_lists = [*id_lists, *([1, *ids, 2] for ids in id_lists)]
    assert CODEC.decode(pa.array(id_lists, pa.list_(pa.int32()))) == [
        LIBRARY.decode(ids) for ids in id_lists
    ]


def test_long_text_is_encoded_in_chunks(monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_SIZE", 10)
    texts = ["  several words,   some with   many blanks between " * 20, "", "short"]
    assert CODEC.encode(texts).to_pylist() == LIBRARY.encode(texts)


def test_check_encoding_raises_on_sentencepiece_mismatch():
    with pytest.raises(ValueError, match="encodes a text otherwise"):
        CODEC.check_encoding(["a", "b"], CODEC.encode(["a", "c"]), every=1)


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "word " * 300_000]),
        (None, "no id"),
        (3, "7"),
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(make_documents_df(spark, rows)),
        round_trip=True,
        check_every=1,
    )
    expected = [
        (doc_id, LIBRARY.encode(text or ""), text or "", "extra")
        for doc_id, text in rows
    ]
    assert sort_rows(
        encoded_df.select("doc_id", "ids", "decoded", "row").collect()
    ) == sort_rows(expected)
    assert encode_pieces(make_documents_df(spark, [])).collect() == []


def test_null_and_out_of_vocabulary_ids_decode_to_unknown_piece(spark):
    id_lists = [None, [], [1, 272, 2], [272, None], [272, 99_999]]
    decoded_df = decode_pieces(
        create_local_df(spark, enumerate(id_lists), "number int, ids array<int>"),
        check_every=1,
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "the",
        "the ⁇ ",
        "the ⁇ ",
    ]


def test_job_digests_match_sentencepiece(spark, small_data):
    documents = read_pandas(small_data, "documents")
    assert sorted(piece_round_trips(spark, small_data).collect()) == sorted(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(LIBRARY.decode(ids)))
        for doc_id, ids in zip(
            documents.doc_id, LIBRARY.encode(documents.text.tolist())
        )
    )
