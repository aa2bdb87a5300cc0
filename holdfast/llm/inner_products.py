"""Exact top-k inner product search over integer vectors, for query and candidate tables of any size.

Candidates are range-partitioned into blocks by descending norm and queries are hash-partitioned; each task handles
one block of each (see ``pruned_search``). All queries search the highest-norm block first. The k-th score found there
is a lower bound, and each query is then routed only to blocks whose maximum norm could still reach that score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    arrow_schema,
    build_record_batch,
    lengths_to_offsets,
    flatten_lists,
    build_list_array,
)
from holdfast.llm.pruned_search import (
    NO_SCORE,
    BOUND_TOLERANCE,
    Rotation,
    search_top_k,
    row_norms,
)
from holdfast.llm.sums import summed_matrices
from holdfast.session import checkpoint_df, task_count

BLOCK_CELLS = 1 << 21

# The inner product of two vectors with norms below this limit fits in a long.
_MAX_NORM = 3e9

_TILE_RESULT_SCHEMA = "vec_id long, vector array<long>, floor long, blocks int, best array<struct<match long, score long>>"


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value to ``floor(scale * x)``, or null if not finite."""

    def quantise(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))

    return embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("vector")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norms = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        norm.alias("length"),
    )
    return with_norms.filter(
        F.col("vec_id").isNotNull() & (F.col("length") < _MAX_NORM)
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    rotation: Rotation,
    max_norms: np.ndarray,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Search each tile and return one ``_TILE_RESULT_SCHEMA`` row per query and tile.

    ``blocks`` counts the blocks whose ``max_norms`` could reach the query's score threshold, ``floor``.
    """
    schema = arrow_schema(_TILE_RESULT_SCHEMA)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return schema.empty_table()
        query_data, candidate_data = (
            (
                table["vec_id"].to_numpy(),
                _to_matrix(table["vector"].combine_chunks(), len(rotation.basis)),
            )
            for table in (query_table, candidate_table)
        )
        scores, ids = search_top_k(
            query_data,
            query_table["floor"].to_numpy(),
            candidate_data,
            rotation,
            k,
            exclude_self,
        )
        valid = scores != NO_SCORE
        matches = pa.StructArray.from_arrays(
            [ids[valid], scores[valid]], ["match", "score"]
        )
        required_norms = (
            scores[:, -1]
            / np.maximum(row_norms(query_data[1]), 1)
            * (1 - BOUND_TOLERANCE)
        )
        block_counts = (-max_norms).searchsorted(-required_norms, "right")
        vectors = query_table["vector"].combine_chunks()
        top_k = build_list_array(matches, lengths_to_offsets(valid.sum(axis=1)))
        return pa.table(
            build_record_batch(
                [query_data[0], vectors, scores[:, -1], block_counts, top_k], schema
            )
        )

    tile_keys = ["query_block", "block"]
    return (
        queries.groupBy(*tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInArrow(search_tile, _TILE_RESULT_SCHEMA)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both tables have an integer ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and ``exclude_self`` skips candidates with the query's own id. A block holds at most about
    ``block_cells`` vector components.

    Rows are dropped if the id, the vector or a component is null, or if the norm is large enough (3e9) that a score
    could overflow. Shorter and empty vectors are zero-padded. Duplicate rows count once, and different queries
    with the same id share one ranking. The result is empty if either table is empty.
    """
    spark = candidates.sparkSession
    queries, candidates = checkpoint_df(
        _filter_valid_vectors(queries).drop("length").distinct()
    ), _filter_valid_vectors(candidates)
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    if not all(num_rows for num_rows, _ in shapes):
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    dim = max(1, *(table_dim for _, table_dim in shapes))
    min_blocks = math.ceil(math.sqrt(task_count(spark)))
    num_query_blocks, num_candidate_blocks = (
        max(min_blocks, math.ceil(num_rows * dim / block_cells))
        for num_rows, _ in shapes
    )

    # Range boundaries are sampled, so checkpoint to keep block assignments stable. The id breaks ties between equal norms.
    partitioned = candidates.repartitionByRange(
        num_candidate_blocks, F.desc("length"), "vec_id"
    )
    candidates = checkpoint_df(partitioned.withColumn("block", F.spark_partition_id()))
    max_norms = (
        candidates.groupBy("block")
        .agg(F.max("length").alias("length"))
        .toArrow()
        .sort_by("block")
    )

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dim).astype(float)
            yield vectors.T @ vectors

    rotation = Rotation.of(
        summed_matrices(candidates.select("vector"), compute_gram_matrices, (dim, dim))
    )

    def search_blocks(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        query_df = query_df.withColumn(
            "query_block",
            F.pmod(F.xxhash64("vec_id"), F.lit(num_query_blocks)).cast("int"),
        )
        candidate_df = candidate_df.withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
        )
        return _search_tiles(
            query_df,
            candidate_df,
            rotation,
            max_norms["length"].to_numpy(),
            k,
            exclude_self,
        )

    initial_queries = queries.withColumns({"block": F.lit(0), "floor": F.lit(NO_SCORE)})
    first_pass = checkpoint_df(
        search_blocks(initial_queries, candidates.filter("block = 0"))
    )
    remaining_blocks = F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)).alias(
        "block"
    )
    second_pass = search_blocks(
        first_pass.filter("blocks > 1").select(
            "vec_id", "vector", "floor", remaining_blocks
        ),
        candidates.filter("block > 0"),
    )
    matches = first_pass.union(second_pass).select(
        F.col("vec_id").alias("query_id"), F.inline("best")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "match")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), F.col("match").alias("vec_id"), "score"
    )
    return ranked.filter(F.col("rank") <= k)
