"""Document quality classifier based on supervised subword embeddings (see ``subwords``).

Training runs stochastic gradient descent (SGD) in parallel on shards of bounded size and averages their weights
after each epoch. Only training may sample the data, using at most ``max_training_rows`` labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import split_batches, sanitise_text, with_computed_columns
from holdfast.llm.subwords import SubwordFeatureHasher, Network, softmax
from holdfast.llm.sums import summed_matrices
from holdfast.session import checkpoint_df

MAX_TRAINING_ROWS = 24_000
BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 3
LEARNING_RATE = 0.1
THRESHOLD = 0.3

SHARD_ROWS = 2000
# Minimum SGD steps per shard per epoch. Shards with fewer rows reuse their examples.
MIN_STEPS = 2000

_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    network: Network

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, the probability of label 1 given ``text``, and ``predicted`` (``score >= threshold``).

        Null and empty texts have no features and are scored from the bias alone. Features are averaged over the full
        text. Rows are scored independently, including duplicates, without a shuffle. Existing columns with the output
        names are replaced; all others pass through unchanged. Empty input returns an empty result.
        """
        # The output layer is linear, so it can be applied to each bucket's embedding before averaging.
        logits = (self.network.vectors @ self.network.output).astype(float)
        bias = self.network.bias.astype(float)

        def predict_proba(texts: pa.Array) -> list[np.ndarray]:
            return [
                softmax(SubwordFeatureHasher(texts, len(logits)).means(logits) + bias)[
                    :, 1
                ]
            ]

        scored = with_computed_columns(
            documents, sanitise_text(), lambda: predict_proba, "score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_shards(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample labelled documents by lowest hash and checkpoint ``label`` and ``text`` with one partition per shard.

    Only the sampled texts are shuffled, and only once. Shard assignment and row order depend only on the ids, so
    task retries are deterministic.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .distinct()
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    matched_labels = checkpoint_df(
        matched_labels.withColumn("draw", F.xxhash64("doc_id", "label", F.lit(seed)))
    )
    num_labelled = max(matched_labels.count(), 1)
    # Hashes are uniform, so this limits the final sort to about twice the sample size regardless of the label count.
    prefilter = F.col("draw") / 2.0**64 + 0.5 <= (2 * max_rows + 100) / num_labelled
    sampled_labels = matched_labels.filter(prefilter).orderBy("draw").limit(max_rows)
    num_shards = math.ceil(min(num_labelled, max_rows) / SHARD_ROWS)
    return checkpoint_df(
        documents.select("doc_id", sanitise_text().alias("text"))
        .join(
            (
                F.broadcast(sampled_labels)
                if max_rows <= _BROADCAST_LABELS
                else sampled_labels
            ),
            "doc_id",
        )
        .withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "draw", "label")
        .agg(F.min("text").alias("text"))
        .sortWithinPartitions("draw")
    )


def _train_epoch(
    shards: DataFrame, num_rows: int, network: Network, lr_range: np.ndarray, seed: int
) -> Network:
    """Run SGD from ``network`` on each shard, decaying the learning rate over ``lr_range``, and average the updates."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        examples = [
            example
            for batch in split_batches(batches)
            for example in zip(
                SubwordFeatureHasher(batch["text"], network.buckets).bags(),
                batch["label"].to_pylist(),
            )
        ]
        if examples:
            local_network = replace(network, weights=network.weights.copy())
            num_steps = max(len(examples), MIN_STEPS)
            order = np.random.default_rng(seed).permutation(num_steps) % len(examples)
            for example_idx, lr in zip(
                order, np.linspace(*lr_range, num_steps).tolist()
            ):
                local_network.descend(*examples[example_idx], lr)
            yield (local_network.weights - network.weights) * (len(examples) / num_rows)

    weight_delta = summed_matrices(
        shards, train_shard, network.weights.shape, np.float32
    )
    return replace(network, weights=network.weights + weight_delta.astype(np.float32))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    buckets: int = BUCKETS,
    dimensions: int = DIMENSIONS,
    epochs: int = EPOCHS,
    learning_rate: float = LEARNING_RATE,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from the full document text, joined on ``doc_id``.

    Labelled documents are downsampled to at most ``max_training_rows`` by a seeded hash of their ids. Null ids and
    labels other than 0 and 1 are skipped. Rows are deduplicated, an id with both labels counts once per label,
    and an id with several texts uses the minimum text. With no labelled documents, every text scores 0.5.
    """
    shards = _sample_training_shards(documents, labels, max_training_rows, seed)
    network = Network.initial(buckets, dimensions, seed)
    if num_rows := shards.count():
        lr_schedule = np.linspace(learning_rate, 0, epochs + 1)
        for epoch in range(epochs):
            network = _train_epoch(
                shards, num_rows, network, lr_schedule[epoch : epoch + 2], seed + epoch
            )
    return QualityModel(network)
