from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from holdfast.llm.pieces import decode_pieces
from holdfast.llm.scratch import scratch_space
from holdfast.sources.outputs import Table
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import write_table

COLUMNS = "lang string, source string, n_chars long"


def write_documents_table(spark, data_dir: Path, rows, benchmark_text: str = "") -> str:
    write_table(
        data_dir, "benchmark", pa.table({"item_id": [1], "text": [benchmark_text]})
    )
    return write_table(
        data_dir,
        "documents",
        with_clashing_columns(make_documents_df(spark, rows, COLUMNS)).toArrow(),
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    words = random_words(rng, 200)
    original = " ".join(words)
    passage, benchmark_text, unique_text, long_text = (
        " ".join(random_words(rng, size)) for size in (60, 20, 80, 60_000)
    )
    texts = {
        1: original,
        2: original,
        3: " ".join(apply_random_edits(rng, words, 2)),
        4: f"{unique_text}\n{passage}",
        5: passage,
        6: f"w1 {benchmark_text} w2",
        7: "12345 !!!",
        8: "совсем другое письмо",
        9: None,
        10: "",
        11: long_text,
        None: "w1  w2",
    }
    rows = [
        (i, text, None if i in (8, 11) else "xx", None, text and len(text) or None)
        for i, text in texts.items()
    ]
    data_dir = write_documents_table(spark, tmp_path, [*rows, rows[0]], benchmark_text)
    work_dir = f"{tmp_path}/work"
    result_df = corpus_pipeline.run(spark, data_dir, work_dir)

    stage_outputs = [
        Table(spark, f"{work_dir}/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [
        sorted(row.doc_id or 0 for row in df.collect()) for df in stage_outputs
    ] == [
        [0, 1, 1, 2, 3, 4, 5, 6, 11],
        [0, 1, 4, 5, 6, 11],
        [0, 1, 4, 6, 11],
        [0, 1, 4, 11],
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_outputs
    )
    expected = [(1, original), (4, unique_text), (11, long_text), (None, "w1  w2")]
    stored_df = stage_outputs[-1].select("doc_id", "text", "n_chars", "spans", "row")
    assert sort_rows(stored_df.collect()) == sort_rows(
        (i, text, len(text), "extra", "extra") for i, text in expected
    )
    decoded_df = decode_pieces(result_df).select("doc_id", "decoded", "lossless")
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (*row, True) for row in expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents_table(spark, tmp_path, [])).collect()
        == []
    )


def test_intermediate_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ConnectionError), scratch_space(spark, "test") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        scratch_dir = Path(scratch.new_path().removeprefix("file:")).parent
        assert scratch_dir.exists()
        raise ConnectionError
    assert not scratch_dir.exists()
