"""Licence detection for every file in a collection of repositories, using only built-in SQL functions.

A file's passages are its individual lines and its header comment. Licence files use their first paragraph and full
text instead of the comment. Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors.
A file with no match inherits from the nearest licence file in its directory or an ancestor directory.

A term's weight is ``sqrt(count) * (1 + ln((1 + templates) / (1 + templates containing the term)))``.
IDF is computed over the templates only, so the licence detected in a file does not depend on the other files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.license_texts import standard_templates
from holdfast.operators.joins import fits_broadcast, lookup_join
from holdfast.session import checkpoint_df

MIN_SCORE = 0.8
UNRECOGNISED = "NOASSERTION"

TERM_PATTERN = r"\d+\.\d+|[\p{L}\p{N}]+"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"
)

# Matches a leading block comment, or a leading run of line comments and blank lines.
HEADER_PATTERN = r"(?s)\A\s*+(?:/\*.*?\*/|<!--.*?-->|(?:[#;]|//|--).*?(?=\n[ \t]*+(?![\r\n#;]|//|--)|\z))"
FIRST_PARAGRAPH_PATTERN = r"(?s)\A\s*+.*?(?=\n[ \t\r]*+\n|\z)"


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


class _TemplateVectors:
    """L2-normalised TF-IDF vectors of the templates, as ``(template, license, term, idf, weight)`` rows.

    Raises ``ValueError`` if the templates are too large to broadcast.
    """

    def __init__(self, templates: DataFrame):
        templates = checkpoint_df(
            templates.select("license", "text").dropna().distinct()
        )
        if not fits_broadcast(templates):
            raise ValueError(
                "the licence templates are too large to be sent to every task"
            )
        self.unseen_idf = 1 + math.log(1 + templates.count())
        terms = templates.select(
            F.xxhash64("license", "text").alias("template"),
            "license",
            F.explode(_extract_terms(F.col("text"))).alias("term"),
        )
        idf = self.unseen_idf - F.log1p(F.count("*").over(Window.partitionBy("term")))
        term_counts = (
            terms.groupBy("template", "license", "term").count().withColumn("idf", idf)
        )
        norm = F.sqrt(
            F.sum(F.expr("count * idf * idf")).over(Window.partitionBy("template"))
        )
        self.vectors = checkpoint_df(
            term_counts.withColumn("weight", F.expr("sqrt(count) * idf") / norm).drop(
                "count"
            )
        )
        self.vocabulary = self.vectors.agg(F.collect_set("term")).first()[0]

    def within_reach(self, terms: Column, min_score: float) -> Column:
        """Return whether a passage has enough in-vocabulary terms to possibly reach ``min_score``.

        Unseen terms have the highest IDF, so cosine similarity is at most the square root of the fraction of
        terms that are in the vocabulary.
        """
        n_known = F.size(F.filter(terms, lambda term: term.isin(self.vocabulary)))
        return n_known >= F.greatest(F.size(terms) * (min_score**2 - 1e-9), F.lit(1))

    def best_matches(self, passages: DataFrame, min_score: float) -> DataFrame:
        """Return the best ``license``, its ``score`` and the ``length`` of each ``passage`` reaching ``min_score``."""
        term_counts = (
            passages.select("passage", F.explode("terms").alias("term"))
            .groupBy("passage", "term")
            .count()
        )
        idfs = F.broadcast(self.vectors.select("term", "idf").distinct())
        counts_with_idf = term_counts.join(idfs, "term", "left").fillna(
            self.unseen_idf, ["idf"]
        )
        window = Window.partitionBy("passage")
        unit_vectors = counts_with_idf.select(
            "passage",
            "term",
            F.sum("count").over(window).alias("length"),
            (
                F.expr("sqrt(count) * idf")
                / F.sqrt(F.sum(F.expr("count * idf * idf")).over(window))
            ).alias("own_weight"),
        )
        pairs = unit_vectors.join(F.broadcast(self.vectors), "term").groupBy(
            "passage", "length", "template", "license"
        )
        similarities = pairs.agg(
            F.round(F.sum(F.col("own_weight") * F.col("weight")), 9).alias("score")
        )
        best_match = F.min(
            F.struct(-F.col("score"), "license", "score", "length")
        ).alias("best")
        matches = (
            similarities.filter(F.col("score") >= min_score)
            .groupBy("passage")
            .agg(best_match)
        )
        return matches.select("passage", "best.license", "best.score", "best.length")


def _match_file_licenses(
    files: DataFrame, templates: _TemplateVectors, min_score: float
) -> DataFrame:
    """Return ``doc_id``, ``repo``, ``path``, ``is_license_file`` and each file's best ``license`` and ``score``."""
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    first_paragraph, header = (
        F.regexp_extract("text", pattern, 0)
        for pattern in (FIRST_PARAGRAPH_PATTERN, HEADER_PATTERN)
    )
    blocks = F.when(is_license_file, F.array(first_paragraph, "text")).otherwise(
        F.array(header)
    )

    def extract_candidates(passages: Column) -> Column:
        return F.filter(
            F.transform(passages, _extract_terms),
            lambda terms: templates.within_reach(terms, min_score),
        )

    # Scan the texts once, keeping only the few passages that could match. Duplicate passages are scored once.
    scanned = checkpoint_df(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            "doc_id",
            "repo",
            "path",
            is_license_file.alias("is_license_file"),
            F.array(
                extract_candidates(blocks), extract_candidates(F.split("text", "\n"))
            ).alias("ranks"),
        )
    )
    passages_by_rank = scanned.select(
        "file", F.posexplode("ranks").alias("rank", "passages")
    )
    occurrences = passages_by_rank.select(
        "file", "rank", F.explode("passages").alias("terms")
    )
    occurrences = occurrences.withColumn("passage", F.xxhash64("terms"))
    matches = checkpoint_df(
        templates.best_matches(
            occurrences.select("passage", "terms").distinct(), min_score
        )
    )
    best_match = F.min(
        F.struct("rank", -F.col("score") * F.col("length"), "license", "score")
    ).alias("own")
    file_matches = (
        lookup_join(occurrences.drop("terms"), matches, ["passage"])
        .groupBy("file")
        .agg(best_match)
    )
    return scanned.join(file_matches, "file", "left").select(
        "doc_id",
        "repo",
        "path",
        "is_license_file",
        F.coalesce("own.license", F.when(F.col("is_license_file"), UNRECOGNISED)).alias(
            "license"
        ),
        "own.score",
    )


def _inherited_licenses(files: DataFrame) -> DataFrame:
    """Find the ``nearest`` licence file for each ``repo`` and ``directory``, searching it and its ancestors."""
    best_license = F.min(
        F.struct(-F.coalesce("score", F.lit(0.0)), "path", "license", "score")
    ).alias("grant")
    directory_licenses = checkpoint_df(
        files.filter("is_license_file").groupBy("repo", "directory").agg(best_license)
    )
    ancestors = (
        files.select("repo", F.col("directory").alias("below"))
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size("below"))))
        .withColumn("directory", F.slice("below", 1, "depth"))
    )
    candidates = lookup_join(ancestors, directory_licenses, ["repo", "directory"])
    return candidates.groupBy("repo", F.col("below").alias("directory")).agg(
        F.max_by("grant", "depth").alias("nearest")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Detect the licence of each file, given as a ``(doc_id, repo, path, text)`` row.

    Returns ``doc_id``, ``repo`` and ``path``, plus ``license``, its ``score``, ``origin`` (``own`` or ``inherited``)
    and ``license_path`` (the file that declares the licence). The last four are null if no licence is found.
    ``templates`` has ``license`` and ``text`` columns and defaults to the standard templates.

    If several passages reach ``min_score``, blocks take precedence over single lines, then the highest score times
    length wins, so a licence outranks another that it only mentions. A licence file with no match gets
    ``NOASSERTION``, which is also inherited. Ties are broken alphabetically by licence, and within a directory by path.

    Files with null or empty text can only inherit, and texts of any length are scanned in full. A null ``path``
    inherits nothing; a null ``repo`` is treated as a regular repository. Every row gets a result, including
    duplicates. Other columns are ignored, and empty input returns an empty result. Join keys are salted for large
    repositories and directories.
    """
    vectors = _TemplateVectors(
        standard_templates(files.sparkSession) if templates is None else templates
    )
    directory_parts = F.array_remove(
        F.split(F.regexp_extract("path", r"(?s)\A.*/", 0), "/"), ""
    )
    detected = checkpoint_df(
        _match_file_licenses(files, vectors, min_score).withColumn(
            "directory", directory_parts
        )
    )
    with_inherited = lookup_join(
        detected,
        checkpoint_df(_inherited_licenses(detected)),
        ["repo", "directory"],
        "left",
    )
    has_own_license = F.col("license").isNotNull()
    return with_inherited.select(
        "doc_id",
        "repo",
        "path",
        F.coalesce("license", "nearest.license").alias("license"),
        F.when(has_own_license, F.col("score"))
        .otherwise(F.col("nearest.score"))
        .alias("score"),
        F.when(has_own_license, "own")
        .when(F.col("nearest").isNotNull(), "inherited")
        .alias("origin"),
        F.when(has_own_license, F.col("path"))
        .otherwise(F.col("nearest.path"))
        .alias("license_path"),
    )
