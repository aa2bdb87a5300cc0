"""Corpus preparation stages. Each stage takes the output of the previous one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.inputs import read_documents
from holdfast.llm.language import fit_profiles, filter_by_language_score
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.pieces import encode_pieces
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.sieve import pack_rows, unpack_rows
from holdfast.session import get_job_dir
from holdfast.sources.inputs import read_table
from holdfast.sources.outputs import Table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Executors retain the off-heap buffers of large batches, which would otherwise accumulate across stages.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit language profiles on documents with a ``lang`` label, then drop documents that match no profile.

    Texts that are null, empty or have no letters are dropped. Other rows are scored independently and not modified.
    """
    _limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each cluster whose five-word shingles have a Jaccard similarity of at least 0.8.

    Duplicate rows are kept once. Rows with no words or no id never count as duplicates. Retained rows are unchanged.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all repeated passages of 35 or more words, and drop documents that consist entirely of them.

    ``n_chars`` is recomputed for modified texts. Rows without repeats, including null and empty texts, are unchanged.
    """
    _limit_arrow_batch_size(spark)
    cleaned = remove_repeats(pack_rows(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" not in docs.columns:
        return unpack_rows(cleaned)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_rows(cleaned.withColumn("n_chars", n_chars), "n_chars")


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that appear in the ``benchmark`` table.

    Each row is evaluated independently; null and empty texts count as clean. Retained rows are unchanged.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, ``n_tokens``, and whether decoding is ``lossless``.

    Null and empty texts have no token ids. All other columns are dropped.
    """
    _limit_arrow_batch_size(spark)
    return encode_pieces(docs, round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table, materialising each result as Parquet under the stage's name."""
    job_dir = get_job_dir(spark, "corpus", work_dir)
    docs = read_documents(spark, data_dir)
    for name, stage in stages:
        docs = (
            Table(spark, f"{job_dir}/{name}")
            .replace(stage(spark, docs, data_dir))
            .read()
        )
    return docs
