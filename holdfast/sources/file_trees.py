"""List, read and write directory trees of many small text files on the executors.

Spark's file listing collects every path on the driver and skips empty files and names that start with ``_``
or ``.``. Tasks use Arrow filesystems instead, which support local and mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import checkpoint_df, task_count
from holdfast.sources import files

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    scheme, _, location = files.qualify_path(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"


def _open_filesystem(uri: str) -> fs.FileSystem:
    filesystem, root = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(root, filesystem)


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative ``file_path`` and ``file_text`` of every file under ``root``, regardless of name or size.

    The tree is listed breadth-first. Paths are repartitioned after each level to spread large directories across tasks.
    """
    uri = _to_arrow_uri(spark, root)
    num_partitions = task_count(spark)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _open_filesystem(uri)
        schema = pa.schema({"file_path": pa.string(), "is_folder": pa.bool_()})
        for batch in batches:
            selectors = map(fs.FileSelector, batch[0].to_pylist())
            entries = [
                entry
                for selector in selectors
                for entry in filesystem.get_file_info(selector)
            ]
            is_folder = [entry.type == fs.FileType.Directory for entry in entries]
            yield pa.record_batch(
                [[entry.path for entry in entries], is_folder], schema
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _open_filesystem(uri)
        for batch in batches:
            contents = []
            for path in batch[0].to_pylist():
                with filesystem.open_input_stream(path, compression=None) as stream:
                    contents.append(stream.read())
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    levels = []
    while not levels or not levels[-1].filter("is_folder").isEmpty():
        levels.append(
            checkpoint_df(
                folders_df.mapInArrow(
                    list_folders, "file_path string, is_folder boolean"
                )
            )
        )
        folders_df = (
            levels[-1]
            .filter("is_folder")
            .select("file_path")
            .repartition(num_partitions, "file_path")
        )
    paths_df = (
        reduce(DataFrame.union, levels)
        .filter("NOT is_folder")
        .select("file_path")
        .repartition(num_partitions, "file_path")
    )
    contents_df = paths_df.mapInArrow(read_files, "file_path string, content binary")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    # Checkpoint because opening many small files is slow and jobs scan them more than once.
    return checkpoint_df(contents_df.select("file_path", text.alias("file_text")))


def write_file_tree(files_df: DataFrame, root: str) -> None:
    """Write each ``file_text`` to its relative ``file_path`` under the new directory ``root``.

    Task retries are idempotent. The write fails if a file path is also a parent directory of another file.
    """
    uri = _to_arrow_uri(files_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _open_filesystem(uri)
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            if traversal_paths := [path for path in paths if ".." in path.split("/")]:
                raise ValueError(f"{traversal_paths[0]!r} leads out of the tree")
            for folder in set(map(posixpath.dirname, paths)) - {""}:
                filesystem.create_dir(folder)
            for path, text in zip(paths, batch["file_text"].to_pylist()):
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(text.encode())
            yield batch.select(["file_path"])

    files.make_dirs(files_df.sparkSession, root)
    written_df = files_df.select("file_path", "file_text").mapInArrow(
        write_files, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()
