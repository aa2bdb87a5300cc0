"""A multi-index join of signatures under Hamming distance (Norouzi, Punjani and Fleet, 2012).

A signature is a list of chunks, and a chunk packs several symbols of ``bits`` bits. If two signatures differ in
fewer than ``chunks x (chunk_errors + 1)`` symbols, some chunk differs in at most ``chunk_errors``, by the
pigeonhole principle. Each chunk is therefore filed under every way of blanking that many of its symbols, and
all pairs within the radius meet in at least one bucket.

The join serves clustering, so it need not list a pair that is already known to be connected. Members are
compared with one leader per bucket first, and in full only with those of other components.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    lengths_to_offsets,
    list_lengths,
    map_batches,
    lists_to_matrix,
    slice_by_total_length,
    concat_ranges,
    split_batches,
)
from holdfast.llm.scratch import ScratchDirectory
from holdfast.session import task_count

TILE_SIZE = 2048

_PAIR_BATCH_SIZE = 1 << 12

# Given the members of the two sides, a test that tells which pairs of their positions are worth reporting.
PairFilter = Callable[
    [pa.StructArray, pa.StructArray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


@dataclass(frozen=True)
class SignatureLayout:
    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 <= self.chunk_errors < self.chunk_symbols
            or self.chunk_symbols * self.bits > 62
        ):
            raise ValueError(
                "a chunk must have more symbols than errors, and no more than 62 bits"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def chance_beyond_radius(self, symbol_differs: float) -> float:
        """For two signatures whose symbols differ independently, each with this probability."""
        return sum(
            math.comb(self.symbols, count)
            * symbol_differs**count
            * (1 - symbol_differs) ** (self.symbols - count)
            for count in range(self.radius + 1, self.symbols + 1)
        )

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Signatures from the lowest bits of a matrix with one column per symbol."""
        symbols = (
            (values & (1 << self.bits) - 1)
            .astype(np.int64)
            .reshape(len(values), self.chunks, self.chunk_symbols)
        )
        return (symbols << self.bits * np.arange(self.chunk_symbols)).sum(axis=2)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Adding ``lower`` carries any difference in a symbol's lower bits into its top bit, which is counted."""
        lower = self._in_each_symbol((1 << self.bits - 1) - 1)
        top = self._in_each_symbol(1 << self.bits - 1)
        differences = left ^ right
        return np.bitwise_count(
            ((differences & lower) + lower | differences) & top
        ).sum(axis=1)

    def distance(self, left: str, right: str) -> Column:
        """``distances`` for two columns."""
        lower = self._in_each_symbol((1 << self.bits - 1) - 1)
        top = self._in_each_symbol(1 << self.bits - 1)
        differences = f"zip_with({left}, {right}, (a, b) -> a ^ b)"
        return F.expr(
            f"reduce({differences}, 0, (n, d) -> n + bit_count((((d & {lower}L) + {lower}L) | d) & {top}L))"
        )

    def filed(self, signatures: DataFrame) -> DataFrame:
        """``bucket`` and ``node`` for each chunk of each ``signature`` and each choice of blanked symbols."""
        kept = itertools.combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        masks = [
            sum((1 << self.bits) - 1 << self.bits * place for place in places)
            for places in kept
        ]
        chunks = signatures.select(
            "node", F.posexplode("signature").alias("number", "chunk")
        )
        bucket = F.xxhash64("number", "mask", F.col("chunk").bitwiseAND(F.col("mask")))
        return chunks.withColumn("mask", F.explode(F.lit(masks))).select(
            bucket.alias("bucket"), "node"
        )

    def _in_each_symbol(self, pattern: int) -> int:
        return sum(pattern << self.bits * place for place in range(self.chunk_symbols))


class HammingJoin:
    """The buckets that may still hold an unknown link. ``members`` has ``bucket``, ``node`` and ``leader``.

    A bucket is crowded if it has more members outside its ``main`` component, the largest, than a tile has rows.
    Bucket figures are stored before they are joined back, so adaptive execution can split a hot bucket.
    """

    def __init__(
        self,
        signatures: DataFrame,
        layout: SignatureLayout,
        scratch: ScratchDirectory,
        tile_side: int = TILE_SIZE,
    ):
        self._layout = layout
        self._scratch = scratch
        self._tile_side = tile_side
        self._is_crowded = F.col("outsiders") > tile_side
        # A signature gives about a hundred keys, far too many for the few tasks that would read so small a table.
        filed = layout.filed(
            signatures.repartition(task_count(signatures.sparkSession), "node")
        )
        buckets = filed.groupBy("bucket").agg(
            F.min("node").alias("leader"), F.max("node").alias("last")
        )
        shared = scratch.store(buckets.filter("leader < last").drop("last"))
        self.members = scratch.store(filed.join(shared, "bucket")).withColumn(
            "merit", F.lit(0.0)
        )

    def leader_pairs(self, nodes: DataFrame) -> DataFrame:
        """``(node, other)`` for the members within the radius of their leader, who thereby leaves the bucket."""
        self.members = self.members.filter("node != leader")
        pairs = self.members.select("node", F.col("leader").alias("other")).distinct()
        signatures = nodes.select("node", "signature")
        compared = pairs.join(signatures, "node").join(
            signatures.toDF("other", "other_signature"), "other"
        )
        close = (
            self._layout.distance("signature", "other_signature") <= self._layout.radius
        )
        return compared.filter(close).select("node", "other")

    def settle(self, roots: DataFrame) -> float:
        """Drop the buckets that lie in one component, and let the members of greatest ``merit`` lead the others.

        Returns how many comparisons ``remaining_pairs`` would make in crowded buckets.
        """
        placed = self.members.select("bucket", "node", "merit").join(
            roots, "node", "left"
        )
        placed = self._scratch.store(
            placed.withColumn("root", F.coalesce("root", "node"))
        )
        parts = placed.groupBy("bucket", "root").agg(
            F.count("*").alias("n"),
            F.max_by("node", "merit").alias("node"),
            F.max("merit").alias("merit"),
        )
        buckets = parts.groupBy("bucket").agg(
            F.max_by("node", "merit").alias("leader"),
            F.sum("n").alias("size"),
            F.max_by("root", "n").alias("main"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
        )
        buckets = self._scratch.store(buckets.filter("outsiders > 0"))
        self.members = placed.join(buckets, "bucket")
        comparisons = F.sum(F.col("outsiders").cast("double") * F.col("size"))
        return buckets.filter(self._is_crowded).agg(comparisons).first()[0] or 0.0

    def crowd(self) -> DataFrame:
        """After ``settle``: ``node`` and ``root`` of all members of crowded buckets."""
        return self.members.filter(self._is_crowded).select("node", "root").distinct()

    def thin_crowd(self, staying: DataFrame) -> None:
        """Leave only the nodes ``staying``, with their new ``merit``, in crowded buckets. Settle again then."""
        thinned = (
            self.members.filter(self._is_crowded).drop("merit").join(staying, "node")
        )
        self.members = self.members.filter(~self._is_crowded).unionByName(thinned)

    def pool_crowd(self) -> None:
        """Unite the crowded buckets of one main component, which hold much the same pairs. Settle again then."""
        bucket = F.when(self._is_crowded, F.xxhash64("main")).otherwise(F.col("bucket"))
        self.members = self.members.select(
            bucket.alias("bucket"), "node", "merit"
        ).distinct()

    def remaining_pairs(self, nodes: DataFrame, worthwhile: PairFilter) -> DataFrame:
        """After ``settle``: all ``(node, other)`` within the radius and in different components, if ``worthwhile``.

        Those outside a bucket's largest component meet all its members, in tiles of bounded size.
        """
        rows, columns = (
            F.ceil(F.col(count) / self._tile_side) for count in ("outsiders", "size")
        )
        row = F.when(
            F.col("root") != F.col("main"),
            F.pmod(F.xxhash64("node", F.lit("row")), rows),
        )
        column = F.pmod(F.xxhash64("node", F.lit("column")), columns)
        down = F.sequence(column, rows * columns - 1, columns)
        across = F.coalesce(
            F.sequence(row * columns, (row + 1) * columns - 1), F.array()
        )
        placed = self.members.join(nodes, "node").withColumn(
            "tile", F.explode(F.array_union(down, across))
        )
        member = F.struct("root", *nodes.columns)
        tiles = placed.groupBy("bucket", "tile").agg(
            F.collect_list(
                F.when(F.floor(F.col("tile") / columns) == row, member)
            ).alias("lefts"),
            F.collect_list(F.when(F.col("tile") % columns == column, member)).alias(
                "rights"
            ),
        )
        layout = self._layout
        filled = tiles.filter("size(lefts) > 0 AND size(rights) > 0").select(
            "lefts", "rights"
        )
        pairs = map_batches(
            filled,
            lambda batches: _tile_pairs(batches, layout, worthwhile),
            "node long, other long",
        )
        return pairs.distinct()


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], layout: SignatureLayout, worthwhile: PairFilter
) -> Iterator[Sequence]:
    for batch in split_batches(batches, "rights", 1 << 14):
        lefts = batch["lefts"].flatten()
        rights = batch["rights"].flatten()
        left_nodes = lefts.field("node").to_numpy()
        right_nodes = rights.field("node").to_numpy()
        left_roots, right_roots = (
            lefts.field("root").to_numpy(),
            rights.field("root").to_numpy(),
        )
        left_signatures, right_signatures = lists_to_matrix(
            lefts.field("signature")
        ), lists_to_matrix(rights.field("signature"))
        tests = (
            lambda i, j: left_roots[i] != right_roots[j],
            lambda i, j: layout.distances(left_signatures[i], right_signatures[j])
            <= layout.radius,
            worthwhile(lefts, rights),
        )
        heights = list_lengths(batch["lefts"])
        widths = list_lengths(batch["rights"])
        partners = np.repeat(widths, heights)
        first_partner = np.repeat(lengths_to_offsets(widths)[:-1], heights)
        for part in slice_by_total_length(partners, _PAIR_BATCH_SIZE):
            i = np.repeat(np.arange(part.start, part.stop), partners[part])
            j = concat_ranges(first_partner[part], partners[part])
            for test in tests:
                passed = test(i, j)
                i, j = i[passed], j[passed]
            if len(i):
                yield np.maximum(left_nodes[i], right_nodes[j]), np.minimum(
                    left_nodes[i], right_nodes[j]
                )
