"""Exactly-once streaming writes to tables.

Spark replays the last micro-batch after a restart. To make writes idempotent, each one is tagged with
its batch ID, and a table skips any batch it has already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.latest import latest_per_key
from holdfast.sources.outputs import Table
from holdfast.streaming.tables import MergeOnReadTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. A job processes the available data and stops, unless given an ``interval`` such as '1 minute'."""

    interval: str | None = None
    files_per_batch: int | None = None


def batch_tag(batch_id: int) -> str:
    return f"batch-{batch_id}"


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    job_name: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run the stream, calling ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    Checkpoints are stored under ``job_name``, so several streams can share a ``job_dir``.
    """
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger_options)
    )
    query = writer.option(
        "checkpointLocation", f"{job_dir}/progress/{job_name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stateful_batch(
    table: MergeOnReadTable, changes: DataFrame, batch_id: int
) -> None:
    if table.has(batch_tag(batch_id)):
        # Consume the replayed batch anyway: Spark commits a batch's state only once it has been fully read.
        changes.write.format("noop").mode("append").save()
    else:
        table.upsert(changes, batch_tag(batch_id))


def read_or_empty(table: Table, template_df: DataFrame) -> DataFrame:
    """Read the columns of ``template_df`` from the table, or return an empty DataFrame if it does not exist yet."""
    return (
        table.read().select(*template_df.columns)
        if table.exists()
        else table.spark.createDataFrame([], template_df.schema)
    )


def make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums all non-key columns per key, to accumulate counts across batches."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )


def upsert_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    job_dir: str,
    job_name: str,
    table_name: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Materialize a streaming aggregate as ``table_name`` by upserting the rows that each batch changes."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per_key(df, keys, ["batch_no"])

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        upsert_stateful_batch(
            table,
            changes.withColumn("batch_no", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    table = MergeOnReadTable(
        aggregate.sparkSession, f"{job_dir}/{table_name}", get_latest_records
    )
    run_batches(aggregate, upsert_batch, job_dir, job_name, trigger_config)
    return read_or_empty(table, aggregate)
