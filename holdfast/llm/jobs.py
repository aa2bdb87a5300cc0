"""Jobs that run each operator over the full tables in a data directory.

The jobs return one compact row per document, with hashes in place of long texts and lists, so results are cheap
to store and compare across runs. Call the operators directly to get the actual texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.inner_products import quantise_embeddings, top_inner_products
from holdfast.llm.inputs import read_documents
from holdfast.llm.language import fit_profiles, identify_languages
from holdfast.llm.language_model import fit_language_model
from holdfast.llm.near_duplicates import near_duplicate_groups
from holdfast.llm.pieces import encode_pieces
from holdfast.llm.quality import MAX_TRAINING_ROWS, fit_quality
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.token_counts import count_tokens, length_histogram
from holdfast.sources.inputs import read_table

FOLDS = 5

# Matches any run of ASCII whitespace except a single space.
_OTHER_THAN_ONE_BLANK = r"\s(?:\s+|(?<! ))"


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold, out of five. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Build a histogram of document token counts, with the totals, quantile and truncated total at each length."""
    return length_histogram(count_tokens(read_documents(spark, data_dir), ranks_file))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles fitted with fold 0 held out."""
    documents = read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, fit_profiles(documents.filter(~in_fold(0)))
    )
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by ``benchmark`` 13-grams, and which items match."""
    report = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document into SentencePiece ids and decode them again."""
    return encode_pieces(
        read_documents(spark, data_dir), model_file, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated passages of 35 or more words and summarise the remaining text of each document."""
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), _OTHER_THAN_ONE_BLANK, " ")
    )
    deduplicated = remove_repeats(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_documents(spark, data_dir), threshold)


def top_embedding_matches(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each id that is a multiple of ``query_every``."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a hidden Markov model trained with fold 1 held out."""
    documents = read_documents(spark, data_dir)
    model = fit_language_model(documents.filter(~in_fold(1)))
    return model.score(documents).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score the quality of every document, using a classifier trained on ``labels`` with fold 0 held out."""
    documents = read_documents(spark, data_dir)
    model = fit_quality(
        documents,
        read_table(spark, data_dir, "labels").filter(~in_fold(0)),
        max_training_rows,
    )
    return model.score(documents).select(
        "doc_id", in_fold(0).alias("held_out"), "score", "predicted"
    )
