"""Exact k-nearest neighbour search without a cross join.

A k-d tree partitions the feature space into cells with similar point counts, and the points are shuffled by cell.
Each query first searches its own cell, which bounds the distance to its k-th neighbour. It is then replicated only
to the other cells whose bounding box is within that distance. At most k copies of a duplicate point are kept, as
no more can be selected, and the queries and points of a skewed cell are split into blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.operators.reshape import create_local_df
from holdfast.operators.space import (
    KDTree,
    to_feature_matrix,
    limit_duplicate_points,
    find_nearest_in_cell,
)
from holdfast.session import cached, checkpoint_df, run_concurrently, task_count

MIN_CELL_ROWS = 4_096
POINT_BLOCK_ROWS = 262_144
# A cell's points are replicated once per query block, so query blocks are at least as large as point blocks.
QUERY_BLOCK_ROWS = 262_144
# Tree splits are computed from a sample capped at about a million points. They affect load balance and which
# neighbours an approximate search (reach < 1) misses, but not the result of an exact search.
MAX_CELLS = 32_768
SAMPLE_PER_CELL = 32

CHECKED_QUERIES = 2_000
# Recall on the sampled queries must exceed its target by this many standard errors.
_STANDARD_ERRORS = 4
# Maximum number of queries whose candidates a task holds in memory at once.
_SEARCHED_AT_ONCE = 65_536

_NEIGHBOURS = "array<struct<distance: double, point_id: bigint, label: int>>"


def _build_split_tree(points: DataFrame, n_points: int, reach: float) -> KDTree:
    """Build a k-d tree with enough cells to use the whole cluster, within limits on task memory and sample size.

    An exact search replicates each query to every cell within its bound, so it uses just enough cells to keep
    all cores busy. An approximate search saves work by pruning cells, so it uses a few per task.
    """
    spark = points.sparkSession
    target_cells = (
        2 * task_count(spark) if reach < 1 else spark.sparkContext.defaultParallelism
    )
    rows_per_cell = min(max(n_points / target_cells, MIN_CELL_ROWS), POINT_BLOCK_ROWS)
    n_cells = min(math.ceil(n_points / rows_per_cell), MAX_CELLS)
    sample_df = points.select("features").sample(
        fraction=min(1.0, n_cells * SAMPLE_PER_CELL / n_points), seed=0
    )
    return KDTree(
        to_feature_matrix(sample_df.toArrow()), math.ceil(1.5 * SAMPLE_PER_CELL)
    )


def _assign_cells(df: DataFrame, tree: KDTree) -> DataFrame:
    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(tree.leaf_of(to_feature_matrix(batch)), pa.int32())
            )

    return df.mapInArrow(add_cell_column, df.withColumn("cell", F.lit(0)).schema)


def _replicate_to_nearby_cells(
    queries: DataFrame, tree: KDTree, reach: float
) -> DataFrame:
    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, indices in tree.other_leaves(
                to_feature_matrix(batch), batch["bound"].to_numpy(), reach
            ):
                yield batch.take(indices).append_column(
                    "cell", pa.array(np.full(len(indices), cell, "int32"))
                )

    return queries.mapInArrow(replicate, queries.withColumn("cell", F.lit(0)).schema)


def _fit_cell_bounds(cell_points_df: DataFrame, tree: KDTree) -> dict[int, int]:
    """Set each cell's bounding box on ``tree`` and return the number of points per cell."""
    feature_cols = [F.col("features")[axis] for axis in range(tree.low.shape[1])]
    corners = (F.array(*map(agg_fn, feature_cols)) for agg_fn in (F.min, F.max))
    cell_stats = cell_points_df.groupBy("cell").agg(F.count("*"), *corners).collect()
    tree.set_boxes({cell: (low, high) for cell, _, low, high in cell_stats})
    return {cell: n_points for cell, n_points, _, _ in cell_stats}


def _count_point_blocks(n_points: int) -> int:
    return math.ceil(n_points / (2 * POINT_BLOCK_ROWS))


def _matches(
    visits: DataFrame,
    points: DataFrame,
    sizes: Mapping[int, int],
    k: int,
    reach: float,
    keep: Sequence[str],
) -> DataFrame:
    """Search each (query, cell) pair in ``visits`` by cogrouping every query block of a cell with every point block.

    Returns the ``keep`` columns and ``neighbours``, sorted by distance, for each query and point block with a match.
    """
    schema = visits.select(
        *keep, F.lit(None).cast(_NEIGHBOURS).alias("neighbours")
    ).schema
    spark = visits.sparkSession
    arrow_schema = to_arrow_schema(schema)
    cell_blocks, n_tasks = [], 0
    for cell, n_queries in visits.groupBy("cell").count().collect():
        if cell in sizes:
            n_query_blocks = math.ceil(n_queries / QUERY_BLOCK_ROWS)
            n_point_blocks = _count_point_blocks(sizes[cell])
            cell_blocks.append((cell, n_query_blocks, n_point_blocks, n_tasks))
            n_tasks += n_query_blocks * n_point_blocks
    blocks_df = F.broadcast(
        create_local_df(
            spark,
            cell_blocks,
            "cell int, query_blocks int, point_blocks int, first_task int",
        )
    )

    def group_by_task(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(blocks_df, "cell")
            .withColumn(
                f"{side}_block",
                F.expr(f"CAST(pmod(xxhash64({side}_id), {side}_blocks) AS INT)"),
            )
            .withColumn(
                f"{other_side}_block",
                F.expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
            )
            .selectExpr(
                *df.drop("cell").columns,
                "first_task + query_block * point_blocks + point_block AS task",
            )
            .repartitionById(max(n_tasks, 1), "task")
            .groupBy("task")
        )

    def search_batch(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        bounds = query_table["bound"].to_numpy()
        point_ids = point_table["point_id"].to_numpy()
        query_idx, distances, point_idx = find_nearest_in_cell(
            to_feature_matrix(query_table),
            bounds,
            to_feature_matrix(point_table),
            point_ids,
            k,
            reach,
        )
        matched_idx, offsets = np.unique(query_idx, return_index=True)
        fields = [
            distances,
            point_ids[point_idx],
            point_table["label"].take(point_idx).combine_chunks(),
        ]
        structs = pa.StructArray.from_arrays(fields, ["distance", "point_id", "label"])
        neighbours = pa.ListArray.from_arrays(
            np.append(offsets, len(query_idx)).astype("int32"), structs
        )
        return (
            query_table.select(keep)
            .take(matched_idx)
            .append_column("neighbours", neighbours)
            .cast(arrow_schema)
        )

    def search_block(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and point_table.num_rows):
            return arrow_schema.empty_table()
        batch_size = math.ceil(
            len(query_table) / math.ceil(len(query_table) / _SEARCHED_AT_ONCE)
        )
        return pa.concat_tables(
            search_batch(query_table.slice(start, batch_size), point_table)
            for start in range(0, len(query_table), batch_size)
        )

    cogrouped = group_by_task(visits, "query", "point").cogroup(
        group_by_task(points, "point", "query")
    )
    return cogrouped.applyInArrow(search_block, schema)


def _aggregate_nearest(k: int) -> Column:
    """Build an aggregate that merges a query's candidates (at most ``k`` per block) and keeps the ``k`` nearest."""
    return F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k).alias(
        "neighbours"
    )


def nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Return each ``query_id`` with its ``k`` nearest ``neighbours`` by Euclidean distance, breaking ties by lowest id.

    ``queries`` has a unique ``query_id`` and ``features``; ``points`` has a unique ``point_id``, ``features``
    and an integer ``label``. Each neighbour is a struct of ``distance``, ``point_id`` and ``label``.
    With ``reach`` below 1, cells beyond that fraction of the distance bound are pruned. The search is then faster
    but approximate: each neighbour is at most ``1 / reach`` times as far as the true neighbour of the same rank.
    """
    spark = queries.sparkSession
    # Put the hash first in the partition key because Spark sorts numbers much faster than arrays.
    copy_no = F.row_number().over(
        Window.partitionBy(F.xxhash64("features"), "features").orderBy("point_id")
    )
    points = (
        points.select("point_id", "features", "label")
        .withColumn("copy_no", copy_no)
        .where(F.col("copy_no") <= k)
    )
    unbounded_queries_df = queries.select(
        F.col("query_id").cast("bigint"), "features", F.lit(math.inf).alias("bound")
    )
    with cached(points.drop("copy_no")) as points:
        if not (n_points := points.count()):
            return create_local_df(
                spark, [], f"query_id bigint, neighbours {_NEIGHBOURS}"
            )
        tree = _build_split_tree(points, n_points, reach)
        cell_points_df, cell_queries_df = run_concurrently(
            spark,
            lambda: checkpoint_df(_assign_cells(points, tree)),
            lambda: checkpoint_df(_assign_cells(unbounded_queries_df, tree)),
        )
    cell_sizes = _fit_cell_bounds(cell_points_df, tree)
    own_cell_matches_df = _matches(
        cell_queries_df, cell_points_df, cell_sizes, k, reach, ["query_id", "features"]
    )
    if _count_point_blocks(max(cell_sizes.values())) > 1:
        own_cell_matches_df = own_cell_matches_df.groupBy("query_id").agg(
            F.first("features").alias("features"), _aggregate_nearest(k)
        )
    own_cell_matches_df = checkpoint_df(own_cell_matches_df)
    bound = F.coalesce(F.get("neighbours", k - 1)["distance"], F.lit(math.inf)).alias(
        "bound"
    )
    replicated_df = _replicate_to_nearby_cells(
        own_cell_matches_df.select("query_id", "features", bound), tree, reach
    )
    other_cell_matches_df = _matches(
        replicated_df, cell_points_df, cell_sizes, k, reach, ["query_id"]
    )
    return (
        own_cell_matches_df.drop("features")
        .union(other_cell_matches_df)
        .groupBy("query_id")
        .agg(_aggregate_nearest(k))
    )


def approximate_nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, reach: float, true_share: float
) -> DataFrame:
    """Run ``nearest_neighbours``, increasing ``reach`` until recall meets the target ``true_share``.

    Recall is the fraction of returned neighbours no farther than the true k-th neighbour. It is measured against
    an exact search of up to ``CHECKED_QUERIES`` queries. Falls back to a full exact search if the target is not met.
    """
    queries = checkpoint_df(queries)
    sample_df = queries.orderBy(F.xxhash64("query_id")).limit(CHECKED_QUERIES)
    kth_distance = F.element_at("neighbours", -1)["distance"].alias("limit")
    kth_distances_df = checkpoint_df(
        nearest_neighbours(sample_df, points, k).select("query_id", kth_distance)
    )
    recall = F.size(
        F.filter("neighbours", lambda x: x["distance"] <= F.col("limit"))
    ) / F.size("neighbours")
    for candidate_reach in (reach, (1 + reach) / 2):
        neighbours_df = checkpoint_df(
            nearest_neighbours(queries, points, k, candidate_reach)
        )
        n, mean_recall, std_recall = (
            neighbours_df.join(kth_distances_df, "query_id")
            .agg(F.count("*"), F.avg(recall), F.stddev_pop(recall))
            .first()
        )
        if (
            not n
            or mean_recall - _STANDARD_ERRORS * std_recall / math.sqrt(n) >= true_share
        ):
            return neighbours_df
    return nearest_neighbours(queries, points, k)


def predict_knn_probabilities(
    df: DataFrame, points: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Replace ``features`` with ``probabilities``: the mean label of the k nearest points, for each k in ``sizes``.

    The points are broadcast, so the caller must check their size first. Returns no rows if ``points`` is empty.
    """
    point_table = points.select("point_id", "features", "label").toArrow()
    template_df = df.drop("features").withColumn(
        "probabilities", F.lit(None).cast("array<double>")
    )
    if not point_table.num_rows:
        return template_df.limit(0)
    k = min(max(sizes), point_table.num_rows)
    k_values = np.minimum(sizes, k)
    broadcast_points = df.sparkSession.sparkContext.broadcast(
        (
            to_feature_matrix(point_table),
            point_table["point_id"].to_numpy(),
            point_table["label"].to_numpy(),
        )
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, point_ids, labels = broadcast_points.value
        retained_idx = limit_duplicate_points(features, point_ids, k)
        features = features[retained_idx]
        point_ids = point_ids[retained_idx]
        labels = labels[retained_idx]
        for batch in batches:
            _, _, nearest_idx = find_nearest_in_cell(
                to_feature_matrix(batch),
                np.full(len(batch), np.inf),
                features,
                point_ids,
                k,
                1.0,
            )
            probabilities = (
                labels[nearest_idx].reshape(-1, k).cumsum(axis=1)[:, k_values - 1]
                / k_values
            )
            yield batch.drop_columns("features").append_column(
                "probabilities", pa.array(probabilities.tolist())
            )

    return df.mapInArrow(predict_batches, template_df.schema)
