"""Stream deduplication with no limit on how late a duplicate can arrive.

``dropDuplicates`` on a stream shuffles every copy of a row to one task. Partial aggregation avoids that skew:
however often a faulty producer resends a row, each task shuffles only one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit distinct rows not seen in earlier batches, in update mode. Rows stay in the state store, so keep them narrow."""
    batch_time = F.col("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_first"))
        .filter("_is_first")
        .drop("_is_first")
    )
