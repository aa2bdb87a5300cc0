"""DuckDB reference queries for the ``jobs`` that can be expressed in SQL, written directly from their definitions."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERMS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_BETWEEN_SPACES = r"'[^\x20\x09-\x0D]+'"


def _explode_words_sql(table: str, key: str) -> str:
    """Build a query that explodes ``words`` into rows with the 1-based position ``place`` and word count ``n``."""
    return f"SELECT {key}, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM {table}"


def _ngram_sql(key: str, length: int | str) -> str:
    """Build a window expression that concatenates up to ``length`` words, starting at the current row."""
    window_spec = f"PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length} - 1 FOLLOWING"
    return f"string_agg(word, ' ') OVER ({window_spec})"


BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT row_number() OVER () AS item, item_id, {_TERMS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(n, 13) AS length, {_ngram_sql("item", 13)} AS run
    FROM ({_explode_words_sql("items", "item, item_id")}) QUALIFY place + length - 1 <= n),
runs AS (
    SELECT doc_id, place, length, {_ngram_sql("doc_id, length", "length")} AS run
    FROM ({_explode_words_sql("texts", "doc_id")}) JOIN (SELECT DISTINCT length FROM windows) ON length <= n),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + length)) AS hit FROM runs JOIN windows USING (run, length))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_BETWEEN_SPACES}) AS words FROM documents),
runs AS (SELECT *, {_ngram_sql("doc_id", 35)} AS run FROM ({_explode_words_sql("texts", "doc_id")})),
starts AS (SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeated FROM runs),
marked AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_BETWEEN_SPACES}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, {_ngram_sql("doc_id", 5)} AS shingle
    FROM ({_explode_words_sql("texts", "doc_id")}) QUALIFY place <= greatest(n - 4, 1)),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sets one JOIN sets other USING (shingle)
    GROUP BY ALL HAVING 100 * count(*) >= 85 * (max(one.size) + max(other.size) - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY doc_id, size"""

TOP_EMBEDDING_MATCHES = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""
