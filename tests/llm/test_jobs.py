"""End-to-end job tests, checked against reference SQL where available and on held-out data otherwise."""

from __future__ import annotations

import zlib

import pytest

from holdfast.llm import jobs, jobs_sql
from tests.llm.support import run_sql
from tests.support import assert_same_table, read_pandas, to_pandas


def expected_folds(doc_ids) -> list[int]:
    return [zlib.crc32(str(doc_id).encode()) % 5 for doc_id in doc_ids]


@pytest.mark.parametrize(
    "job",
    [
        "benchmark_contamination",
        "repeated_passages",
        "near_duplicates",
        "top_embedding_matches",
    ],
)
def test_job_matches_reference_sql(spark, medium_data, job):
    expected = run_sql(medium_data, getattr(jobs_sql, job.upper()))
    assert_same_table(getattr(jobs, job)(spark, medium_data).toArrow(), expected)


def test_detects_language_of_held_out_documents(spark, medium_data):
    result = to_pandas(jobs.document_languages(spark, medium_data), "doc_id")
    result = result.merge(read_pandas(medium_data, "documents"))
    assert result.held_out.tolist() == [
        fold == 0 for fold in expected_folds(result.doc_id)
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.98 and result.score.between(0, 1).all()


def test_classifies_quality_of_held_out_documents(spark, medium_data):
    result = to_pandas(jobs.quality_scores(spark, medium_data), "doc_id")
    assert len(result) == 1_000 and (result.predicted == (result.score >= 0.3)).all()
    holdout = result[result.held_out].merge(read_pandas(medium_data, "labels"))
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.85


def test_hidden_state_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    result = to_pandas(jobs.document_likelihoods(spark, medium_data), "doc_id")
    assert result.held_out.tolist() == [
        fold == 1 for fold in expected_folds(result.doc_id)
    ]
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    holdout = result[result.held_out]
    assert (holdout.score - holdout.base_score).sum() / holdout.n_tokens.sum() > 0.2
