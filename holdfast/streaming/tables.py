"""Sink tables for streaming jobs. The cost of a batch does not depend on the number of earlier batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.latest import latest_per_key
from holdfast.sources import files
from holdfast.sources.outputs import Commit, Table

PARTS_PER_MERGE = 8
ROWS_PER_FILE = 1_000_000

_LOOKUP_RANGES = 64


class StreamTable(Table):
    """A single-writer table that lists its commits once, then caches the live and most recent tagged commits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._known = super().commits()

    def commits(self) -> list[Commit]:
        return self._known

    def publish(
        self, write: Callable[[str], None], tag: str = "", kind: str = "full"
    ) -> Commit | None:
        if commit := super().publish(write, tag, kind):
            self._known = [*self._known, commit]
            # Spark replays only the latest batch, so a few recent tags are enough to detect a replay.
            recent_tagged = [cached for cached in self._known if cached.tag][
                -PARTS_PER_MERGE:
            ]
            self._known = sorted({*self.live(), *recent_tagged})
        return commit


class MergeOnReadTable(StreamTable):
    """A merge-on-read table whose upserts write only the changed rows.

    Changes are appended, and ``merge`` reduces them to one row per key at read time. ``merge`` must accept its
    own output. Once the table has more than ``max_parts`` parts, it is compacted by rewriting the merged rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        super().__init__(spark, path)
        self.merge = merge
        self.max_parts = max_parts

    def upsert(self, changes: DataFrame, tag: str = "") -> MergeOnReadTable:
        self.append(changes, tag)
        if len(self.folders()) > self.max_parts:
            self.replace(self.read())
        return self

    def read(self, as_of: str = "") -> DataFrame:
        df = super().read(as_of)
        return self.merge(df).select(*df.columns)


class DeduplicatedTable(StreamTable):
    """A table deduplicated on the numeric key ``serial``, however late duplicates arrive. It needs no streaming state.

    Files are sorted by key, and each part indexes their min/max keys, so lookups skip files that do not overlap
    the batch's key ranges. Compaction is tiered: every ``PARTS_PER_MERGE`` parts of one generation are merged into
    one part of the next. This keeps the part count low and rewrites each row only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        serial: str,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(spark, path)
        self.serial = serial
        self.rows_per_file = rows_per_file
        self._indexes: dict[str, dict] = {}

    def add(self, batch_df: DataFrame, tag: str) -> None:
        if not self.has(tag):
            new_rows = latest_per_key(batch_df, [self.serial], [self.serial])
            if paths := self.files_touched_by(batch_df):
                existing_keys = batch_df.sparkSession.read.schema(
                    batch_df.select(self.serial).schema
                ).parquet(*paths)
                new_rows = new_rows.join(existing_keys, self.serial, "anti")
            self.publish(
                lambda part_dir: self._write_part(new_rows, part_dir, 0), tag, "part"
            )
        while len(latest_commits := self.live()[-PARTS_PER_MERGE:]) == PARTS_PER_MERGE:
            part_dirs = [self.folder_of(commit) for commit in latest_commits]
            generation = self._index(part_dirs[-1])["generation"]
            if self._index(part_dirs[0])["generation"] != generation:
                break
            merged = self.read_folders(part_dirs)
            self.publish(
                lambda part_dir: self._write_part(merged, part_dir, generation + 1),
                kind=latest_commits[0].number,
            )
            self._indexes = {
                part_dir: self._index(part_dir) for part_dir in self.folders()
            }

    def files_touched_by(self, batch_df: DataFrame) -> list[str]:
        """Return the data files whose min/max range could contain any of the batch's keys."""
        if not self.exists():
            return []
        file_ranges = [
            (f"{part_dir}/{file_name}", low, high)
            for part_dir in self.folders()
            for file_name, low, high in self._index(part_dir)["files"]
        ]
        # Bucket keys by log distance from the highest stored key, so late-arriving keys get their own ranges.
        distance = F.lit(
            float(max((high for _, _, high in file_ranges), default=0))
        ) - F.col(self.serial)
        bucket = F.when(distance >= 0, F.floor(F.log2(distance + 1) * _LOOKUP_RANGES))
        batch_ranges = (
            batch_df.dropna(subset=self.serial)
            .groupBy(bucket)
            .agg(F.min(self.serial), F.max(self.serial))
            .collect()
        )
        return [
            path
            for path, low, high in file_ranges
            if any(
                low <= batch_high and batch_low <= high
                for _, batch_low, batch_high in batch_ranges
            )
        ]

    def _index(self, part_dir: str) -> dict:
        if part_dir not in self._indexes:
            self._indexes[part_dir] = files.read_json(
                self.spark, f"{part_dir}/_index.json"
            )
        return self._indexes[part_dir]

    def _write_part(self, df: DataFrame, part_dir: str, generation: int) -> None:
        self._write(
            df.orderBy(self.serial), part_dir, maxRecordsPerFile=self.rows_per_file
        )
        file_ranges = (
            self.read_folders([part_dir])
            .groupBy("_metadata.file_name")
            .agg(F.min(self.serial), F.max(self.serial))
        )
        index = {"generation": generation, "files": file_ranges.dropna().collect()}
        files.write_json(self.spark, f"{part_dir}/_index.json", index)
