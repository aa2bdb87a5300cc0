"""Positional inverted index over a corpus, built and queried using only Spark SQL functions.

The index is sharded by document: each task writes the postings for its documents to one Parquet file. Building
it requires no shuffle, and even the most frequent term's posting list is spread across all shards. Terms are
stored as 64-bit hashes.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.scratch import materialise_parquet
from holdfast.llm.sieve import prefilter_by_keys
from holdfast.operators.joins import lookup_join
from holdfast.session import checkpoint_df

# Java matches these two named classes several times faster than the same set written as ranges.
WORD = r"[\p{Alnum}\P{ASCII}]+"

# Number of rarest terms per phrase used to generate candidate matches.
SEED_TERMS = 2
# Maximum number of terms to push down to the Parquet scan as a filter.
PUSHED_TERMS = 32


def _hash_term(word: Column) -> Column:
    # ``lower`` is much faster, but would also lower-case non-ASCII letters.
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))
    return F.xxhash64(lowercased)


def extract_terms(text: Column) -> Column:
    """Tokenise text into an ordered array of term hashes. Null text returns an empty array."""
    return F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0), _hash_term
    )


class PhraseIndex:
    """Index of ``(term, doc, position)`` postings, where ``doc`` is a surrogate key assigned to each input row.

    An extra posting with a null term marks the end of each document and holds its identifying columns.
    """

    def __init__(self, postings: DataFrame):
        self._postings = postings

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        keep: Sequence[str] = ("doc_id",),
        sort: bool = True,
    ) -> PhraseIndex:
        """Index every word in the ``text`` column and write the postings to a new directory at ``path``.

        With ``sort``, shards are sorted by term, so they are smaller and a query for a few terms reads only the
        matching Parquet pages. Sorting does not pay off for one query with thousands of terms, which reads every page.
        """
        keyed_docs = documents.select(
            F.monotonically_increasing_id().alias("doc"),
            F.struct(*keep).alias("kept"),
            "text",
        )
        # The empty match at the end of the text becomes the end-of-document marker.
        words = F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(rf"{WORD}|\z"), 0
        )
        is_end_marker = F.col("word") == ""
        postings = keyed_docs.select(
            "doc", "kept", F.posexplode(words).alias("position", "word")
        ).select(
            F.when(~is_end_marker, _hash_term(F.col("word"))).alias("term"),
            "doc",
            "position",
            F.when(is_end_marker, F.col("kept")).alias("kept"),
        )
        return cls(
            materialise_parquet(
                postings.sortWithinPartitions("term") if sort else postings, path
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc``, the retained columns and ``n_words`` for each indexed row."""
        end_markers = self._postings.filter("term IS NULL")
        return end_markers.select(
            "doc", "kept.*", F.col("position").cast("long").alias("n_words")
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, each defined by a unique ``phrase_id`` and its ``terms``.

        A phrase matches at ``start`` if its first word occurs there and every other word is within ``slop`` positions
        of its expected position. Returns ``phrase_id``, ``doc``, ``start`` (zero-based), ``length`` in words
        and an ``exact`` flag. Empty phrases never match.

        Candidates come from intersecting the rarest terms' posting lists, shifted by their offsets. The other
        posting lists, including the very long ones, are then read only for the candidate documents.
        """
        query_terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        postings = self._lists(query_terms.select("term").distinct())
        frequencies = checkpoint_df(
            prefilter_by_keys(postings, query_terms, ["term"]).groupBy("term").count()
        )
        rarity_rank = F.row_number().over(
            Window.partitionBy("phrase_id").orderBy(
                F.asc_nulls_first("count"), "offset"
            )
        )
        query_terms = checkpoint_df(
            lookup_join(query_terms, frequencies, ["term"], "left").withColumn(
                "rarity", rarity_rank
            )
        )
        max_shift = F.when(F.col("offset") > 0, slop).otherwise(0)
        shifted_terms = query_terms.withColumn(
            "shift", F.explode(F.sequence(-max_shift, max_shift))
        )
        match_keys = ["phrase_id", "doc", "start", "length"]
        # A distinct count is only needed with slop, where a term can match more than once for the same start.
        hit_count = (F.count_distinct("offset") if slop else F.count("*")).alias(
            "votes"
        )

        seed_hits = lookup_join(
            postings, shifted_terms.filter(F.col("rarity") <= SEED_TERMS), ["term"]
        )
        seed_counts = (
            seed_hits.withColumn("start", F.expr("position - offset - shift"))
            .groupBy(*match_keys)
            .agg(hit_count)
        )
        candidates = checkpoint_df(
            seed_counts.filter(
                f"start >= 0 AND votes = least(length, {SEED_TERMS})"
            ).select(*match_keys)
        )

        expected = lookup_join(candidates, shifted_terms.drop("length"), ["phrase_id"])
        expected = expected.withColumn("position", F.expr("start + offset + shift"))
        candidate_postings = prefilter_by_keys(
            prefilter_by_keys(postings, candidates, ["doc"]), query_terms, ["term"]
        )
        hits = expected.join(candidate_postings, ["doc", "position", "term"])
        match_counts = hits.groupBy(*match_keys).agg(
            hit_count,
            (F.count_if(F.col("shift") == 0) == F.col("length")).alias("exact"),
        )
        return match_counts.filter("votes = length").drop("votes")

    def _lists(self, terms: DataFrame) -> DataFrame:
        """Return a superset of the postings for ``terms``, pushing down a filter when there are few enough terms."""
        term_rows = terms.take(PUSHED_TERMS + 1)
        predicate = F.col("term").isNotNull()
        if len(term_rows) <= PUSHED_TERMS:
            predicate = reduce(
                or_, (F.col("term") == row.term for row in term_rows), F.lit(False)
            )
        return self._postings.filter(predicate).select("term", "doc", "position")
