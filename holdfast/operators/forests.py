"""Random forests for large tables, trained from class counts aggregated by Spark.

The algorithm follows MLlib: 32 bins per feature, a Poisson bootstrap of all rows for every tree, and a random feature
subset at every node. MLlib keeps state for each row and tree, and each of its tasks shuffles counts for all trees.
Here a row takes one byte per feature, and each task aggregates a large shard of rows for a few trees, which keeps
the shuffle small. Each tree level takes one pass, which merges the per-shard counts by tree. The resulting forest
does not depend on how rows and trees are assigned to tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.space import to_feature_matrix
from holdfast.operators.trees import (
    BINS,
    NODE,
    TREE_SCHEMA,
    BinnedBlock,
    Tree,
    TreeSettings,
    TreeTraversal,
)
from holdfast.schema import KEY, TARGET
from holdfast.session import checkpoint_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block is sized to fit in the CPU cache; a shard is the set of blocks that one task holds.
BLOCK_ROWS = 50_000
SHARD_ROWS = 1_000_000
# Bin edges are computed from a sample, as in MLlib (which uses 10,000 rows). The trees are trained on all rows.
BORDER_ROWS = 32_768
# A scoring task holds the trees it applies in memory. Forests above this size are scored in multiple passes.
TREE_BYTES_PER_PASS = 32 << 20

_TASKS_PER_CORE = 3
_LEAST_BUSY_SHARE = 0.9


def compute_bin_edges(df: DataFrame, n_rows: int, seed: int) -> list[list[float]]:
    """Compute approximately equal-frequency bin edges per feature. Low-cardinality features get one bin per value."""
    hash_bucket = F.pmod(F.xxhash64(F.lit("borders"), F.lit(seed), KEY), F.lit(n_rows))
    borders = []
    for column in to_feature_matrix(
        df.filter(hash_bucket < BORDER_ROWS).select("features").toArrow()
    ).T:
        values, counts = np.unique(
            np.nan_to_num(column, nan=sys.float_info.max), return_counts=True
        )
        split_idx = np.arange(len(values) - 1)
        if len(values) > BINS:
            # Cap the counts so that a frequent value fills only one bin, leaving the remaining bins for other values.
            cum_counts = np.minimum(counts, len(column) / BINS).cumsum()
            split_idx = np.intersect1d(
                split_idx,
                cum_counts.searchsorted(np.arange(1, BINS) * cum_counts[-1] / BINS),
            )
        borders.append((values[split_idx] / 2 + values[split_idx + 1] / 2).tolist())
    return borders


def _encode_bins(
    batch: pa.Table | pa.RecordBatch, borders: Sequence[Sequence[float]]
) -> np.ndarray:
    edges_and_columns = zip(borders, to_feature_matrix(batch).T, strict=True)
    return np.column_stack(
        [
            2 * np.searchsorted(edges, column).astype("u1")
            for edges, column in edges_and_columns
        ]
    )


def build_binned_blocks(
    df: DataFrame, n_rows: int, borders: Sequence[Sequence[float]]
) -> DataFrame:
    """Pack the binned rows of each ``block`` into ``codes``, sorted so the result is independent of input order."""
    n_blocks = math.ceil(n_rows / BLOCK_ROWS)

    def pack_block(block: pa.Table) -> pa.Table:
        codes = (
            _encode_bins(block, borders)
            + block[TARGET].to_numpy().astype("u1")[:, None]
        )
        sorted_codes = codes[np.lexsort((*codes.T, block[KEY].to_numpy()))]
        return pa.table(
            {"block": block["block"][:1], "codes": [sorted_codes.tobytes()]}
        )

    return (
        df.select(
            KEY,
            TARGET,
            "features",
            F.expr(f"CAST(pmod(xxhash64({KEY}), {n_blocks}) AS INT) AS block"),
        )
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, "block int, codes binary")
    )


def _tasks_per_shard(n_shards: int, n_cores: int) -> int:
    """Choose how many tasks to split a shard's trees across, so that the last wave of tasks leaves few cores idle."""
    n_tasks = max(1, _TASKS_PER_CORE * n_cores // n_shards)
    while n_shards * n_tasks < _LEAST_BUSY_SHARE * n_cores * math.ceil(
        n_shards * n_tasks / n_cores
    ):
        n_tasks += 1
    return n_tasks


def _shard_blocks(
    df: DataFrame, n_rows: int, borders: Sequence[Sequence[float]], n_trees: int
) -> DataFrame:
    """Replicate and repartition the binned blocks so each partition holds one shard and its assigned ``trees``."""
    n_shards = math.ceil(n_rows / SHARD_ROWS)
    n_tree_groups = min(
        _tasks_per_shard(n_shards, df.sparkSession.sparkContext.defaultParallelism),
        n_trees,
    )
    return checkpoint_df(
        build_binned_blocks(df, n_rows, borders)
        .withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(n_tree_groups - 1))))
        .repartitionById(
            n_shards * n_tree_groups,
            F.col("block") % n_shards * n_tree_groups + F.col("team"),
        )
        .select(
            "block",
            "codes",
            F.sequence("team", F.lit(n_trees - 1), F.lit(n_tree_groups)).alias("trees"),
        )
    )


def _read_shard(
    batches: Iterator[pa.RecordBatch], width: int
) -> tuple[list[tuple[int, BinnedBlock]], list[int]]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    blocks = [
        (
            row["block"],
            BinnedBlock(np.frombuffer(row["codes"], "u1").reshape(-1, width)),
        )
        for row in rows
    ]
    return blocks, rows[0]["trees"] if rows else []


def _grow_within_tasks(sharded_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Grow each tree fully within one task. Requires a single shard, so that a task's counts cover all rows."""

    def grow_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks, tree_ids = _read_shard(batches, settings.width)
        for tree in (Tree(settings, tree_id) for tree_id in tree_ids):
            samples = [tree.bootstrap(*block) for block in blocks]
            tree.split(tree.count(samples))
            while tree.open.size:
                samples = [tree.advance(sample) for sample in samples]
                tree.split(tree.count(samples))
            yield pa.RecordBatch.from_pylist([tree.to_row()])

    return sharded_df.mapInArrow(grow_partition_trees, TREE_SCHEMA)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts as the smallest unsigned integer type that fits, followed by one byte for the item size.

    This saves space at deep tree levels, which have many small counts.
    """
    itemsize = np.min_scalar_type(counts.max(initial=0)).itemsize
    return counts.astype(f"<u{itemsize}", order="C").tobytes() + bytes([itemsize])


def _unpack_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts[:-1], f"<u{counts[-1]}").astype(float)


def _grow_next_level(
    sharded_df: DataFrame, active_trees: Broadcast, settings: TreeSettings
) -> DataFrame:
    """Grow each active tree by one level. ``active_trees`` is a broadcast mapping of tree ID to serialized row."""

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, tree_ids = _read_shard(batches, settings.width)
        for tree in (
            Tree.from_row(settings, active_trees.value[i])
            for i in tree_ids
            if i in active_trees.value
        ):
            counts = tree.count(tree.bootstrap(*block) for block in blocks)
            yield pa.record_batch(
                {
                    "tree_no": pa.array([tree.number], pa.int32()),
                    "counts": [_pack_counts(counts)],
                }
            )

    def split_nodes(shard_counts: pa.Table) -> pa.Table:
        tree = Tree.from_row(
            settings, active_trees.value[shard_counts["tree_no"][0].as_py()]
        )
        tree.split(
            sum(_unpack_counts(counts.as_py()) for counts in shard_counts["counts"])
        )
        return pa.Table.from_pylist([tree.to_row()])

    n_partitions = min(
        sharded_df.sparkSession.sparkContext.defaultParallelism, len(active_trees.value)
    )
    counts_df = sharded_df.mapInArrow(
        compute_counts, "tree_no int, counts binary"
    ).repartitionById(n_partitions, "tree_no")
    return counts_df.groupBy("tree_no").applyInArrow(split_nodes, TREE_SCHEMA)


def _grow_by_levels(
    sharded_df: DataFrame, settings: TreeSettings, n_trees: int
) -> DataFrame:
    spark, trees = sharded_df.sparkSession, {
        tree_id: Tree(settings, tree_id).to_row() for tree_id in range(n_trees)
    }
    while unfinished := {tree_id: row for tree_id, row in trees.items() if row["open"]}:
        active_trees = spark.sparkContext.broadcast(unfinished)
        trees |= {
            row["tree_no"]: row
            for row in _grow_next_level(sharded_df, active_trees, settings)
            .toArrow()
            .to_pylist()
        }
        active_trees.unpersist()
    return spark.createDataFrame(
        pa.Table.from_pylist(list(trees.values())), TREE_SCHEMA
    )


def grow_trees(
    df: DataFrame,
    n_rows: int,
    borders: Sequence[Sequence[float]],
    settings: TreeSettings,
    n_trees: int,
) -> DataFrame:
    """Train each tree on all ``n_rows`` rows of key, target and features, and return one row per tree."""
    sharded_df = _shard_blocks(df, n_rows, borders, n_trees)
    if n_rows <= SHARD_ROWS:
        return checkpoint_df(_grow_within_tasks(sharded_df, settings))
    return checkpoint_df(_grow_by_levels(sharded_df, settings, n_trees))


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``BLOCK_ROWS``, regardless of the session's Arrow batch size."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            buffer.append(batch.slice(start, BLOCK_ROWS))
            if sum(map(len, buffer)) >= BLOCK_ROWS:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _voter(tree: dict, width: int) -> tuple[int, TreeTraversal, np.ndarray]:
    nodes = np.frombuffer(tree["nodes"], NODE)
    return (
        tree["tree_no"],
        TreeTraversal(nodes, tree["depth"], width),
        nodes["share"].astype(float),
    )


def _add_votes(
    df: DataFrame,
    broadcast_trees: Broadcast,
    borders: Sequence[Sequence[float]],
    forest_sizes: Sequence[int],
) -> DataFrame:
    def accumulate_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictors = [_voter(tree, len(borders)) for tree in broadcast_trees.value]
        for batch in _rebatch(batches):
            block = BinnedBlock(_encode_bins(batch, borders))
            votes = (
                batch["_votes"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
            )
            for tree_id, traversal, node_probabilities in predictors:
                probabilities = node_probabilities.take(traversal.locate(block))
                for total, size in zip(votes, forest_sizes):
                    if tree_id < size:
                        total += probabilities
            totals = pa.FixedSizeListArray.from_arrays(
                votes.T.ravel(), len(forest_sizes)
            ).cast(batch["_votes"].type)
            yield batch.drop_columns("_votes").append_column("_votes", totals)

    return df.mapInArrow(accumulate_votes, df.schema)


def predict_forest_probabilities(
    trees_df: DataFrame,
    borders: Sequence[Sequence[float]],
    df: DataFrame,
    forest_sizes: Sequence[int],
) -> DataFrame:
    """Replace ``features`` with ``probabilities``: the mean vote of the first n trees, per n in ``forest_sizes``."""
    sc = df.sparkSession.sparkContext
    trees_per_pass = max(
        1, TREE_BYTES_PER_PASS // trees_df.agg(F.max(F.length("nodes"))).first()[0]
    )
    scored_df = df.withColumn("_votes", F.lit([0.0] * len(forest_sizes)))
    for start in range(0, max(forest_sizes), trees_per_pass):
        chunk_df = trees_df.filter(
            F.col("tree_no").between(start, start + trees_per_pass - 1)
        ).drop("open", "gains")
        broadcast_trees = sc.broadcast(
            chunk_df.toArrow().sort_by("tree_no").to_pylist()
        )
        scored_df = _add_votes(scored_df, broadcast_trees, borders, forest_sizes)
        if start + trees_per_pass < max(forest_sizes):
            scored_df = checkpoint_df(scored_df)
            broadcast_trees.unpersist()
    mean_votes = F.array(
        *(F.col("_votes")[i] / size for i, size in enumerate(forest_sizes))
    )
    return scored_df.withColumn("probabilities", mean_votes).drop("features", "_votes")
