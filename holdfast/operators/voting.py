"""Vote averaging for a forest trained in groups of trees.

Each group scores the rows with MLlib's ``transform`` and adds its votes to a running total, so scoring is one
pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ensembles import TreeGroup
from holdfast.operators.vectors import (
    VECTOR_COL,
    positive_part,
    replace_features_with_score,
    with_vector,
)
from holdfast.session import checkpoint_df

# Trees are serialized with the task that applies them. Above this node count (enough for 512 trees of depth 10),
# checkpoint the running totals and continue in new tasks to limit task size.
NODES_PER_TASK = 1 << 20


def _add_sort_barrier(df: DataFrame) -> DataFrame:
    """Sort each partition on a constant key, forcing a task to process all its rows before the next operator.

    This keeps one group's trees in the CPU cache, which is twice as fast as applying the whole forest row by row.
    """
    return (
        df.withColumn("_task", F.spark_partition_id())
        .sortWithinPartitions("_task")
        .drop("_task")
    )


def average_tree_votes(
    groups: Sequence[TreeGroup], df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute ``probabilities``, the mean vote of the first n trees for each n in ``sizes``. Each n must be a group boundary."""
    scored_df = with_vector(df).withColumn("_total", F.lit(0.0))
    n_trees = 0
    n_nodes = 0
    for group in groups:
        if n_nodes and n_nodes + group.totalNumNodes > NODES_PER_TASK:
            scored_df, n_nodes = checkpoint_df(scored_df), 0
        elif n_nodes:
            scored_df = _add_sort_barrier(scored_df)
        n_trees = n_trees + group.getNumTrees
        n_nodes = n_nodes + group.totalNumNodes
        group.setFeaturesCol(VECTOR_COL).setRawPredictionCol(
            "_votes"
        ).setProbabilityCol("").setPredictionCol("")
        scored_df = (
            group.transform(scored_df)
            .withColumn("_total", F.col("_total") + positive_part("_votes"))
            .drop("_votes")
        )
        if n_trees in sizes:
            scored_df = scored_df.withColumn(
                f"_mean_{n_trees}", F.least(F.col("_total") / n_trees, F.lit(1.0))
            )
    mean_columns = [f"_mean_{size}" for size in sizes]
    return replace_features_with_score(
        scored_df, F.array(*mean_columns).alias("probabilities")
    ).drop("_total", *mean_columns)
