"""Versioned job outputs with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failure can lose data. Here each
write goes to a new numbered subdirectory, which becomes visible only once an empty marker file of the same name
exists in ``_commits``. Readers never see a partially written version, and nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Commit(NamedTuple):
    """A commit log entry.

    ``kind`` specifies which earlier versions it supersedes: all ('full'), none ('part'), or those from
    a given version number onward.
    """

    number: str
    kind: str
    nonce: str
    tag: str = ""

    @property
    def name(self) -> str:
        return "-".join(filter(None, self))


class VersionStore:
    """A directory of committed versions. A write's ``tag`` acts as its idempotency key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> list[Commit]:
        return [
            Commit(*name.split("-", 3))
            for name in files.list_names(self.spark, f"{self.path}/_commits")
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, tag: str) -> bool:
        return any(commit.tag == tag for commit in self.commits())

    def live(self, as_of: str = "") -> list[Commit]:
        """Return the commits that have not been superseded, optionally as of the commit tagged ``as_of``."""
        commits = self.commits()
        if as_of:
            commits = commits[: [commit.tag for commit in commits].index(as_of) + 1]
        active = []
        for commit in commits:
            if commit.kind != "part":
                active = (
                    []
                    if commit.kind == "full"
                    else [prior for prior in active if prior.number < commit.kind]
                )
            active.append(commit)
        return active

    def folder_of(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def folders(self, as_of: str = "") -> list[str]:
        if not (active := self.live(as_of)):
            raise FileNotFoundError(f"nothing has been committed under {self.path}")
        return [self.folder_of(commit) for commit in active]

    def publish(
        self, write_fn: Callable[[str], None], tag: str = "", kind: str = "full"
    ) -> Commit | None:
        """Write a new version with ``write_fn`` and commit it. Return None if ``tag`` is already committed."""
        if not re.fullmatch(r"[\w.=-]*", tag):
            raise ValueError(f"tag {tag!r} cannot be part of a folder name")
        commits = self.commits()
        if tag and any(commit.tag == tag for commit in commits):
            return None
        version = int(commits[-1].number) + 1 if commits else 1
        commit = Commit(f"{version:09d}", kind, uuid.uuid4().hex[:8], tag)
        write_fn(f"{self.path}/{commit.name}")
        files.create(self.spark, f"{self.path}/_commits/{commit.name}")
        return commit


class PublishedVersionStore(VersionStore):
    """A version store that exposes its latest version to external tools as the plain directory ``PARENT/NAME``.

    Older versions and the commit log are stored in ``PARENT/_NAME``. A version is moved to the published path
    on commit and moved back on the next commit. Existing DataFrames that read from it do not track the move.
    """

    def __init__(self, spark: SparkSession, path: str, *args: str):
        self.open_path = path.rstrip("/")
        parent, slash, name = self.open_path.rpartition("/")
        super().__init__(spark, f"{parent}{slash}_{name}", *args)

    def folder_of(self, commit: Commit) -> str:
        return self.open_path if commit == self._shown() else super().folder_of(commit)

    def _shown(self) -> Commit | None:
        """Return the published commit: the latest one whose directory is no longer under ``self.path``."""
        moved = (
            commit
            for commit in reversed(self.commits())
            if not files.exists(self.spark, f"{self.path}/{commit.name}")
        )
        return next(moved, None)

    def publish(
        self, write_fn: Callable[[str], None], tag: str = "", kind: str = "full"
    ) -> Commit | None:
        if kind != "full":
            raise ValueError("an open folder can only be replaced as a whole")
        published_commit = self._shown()
        path_exists = files.exists(self.spark, self.open_path)
        if path_exists and published_commit is None:
            raise FileExistsError(
                f"{self.open_path} exists, and was not written as this output"
            )
        if commit := super().publish(write_fn, tag):
            if path_exists:
                files.rename(
                    self.spark, self.open_path, super().folder_of(published_commit)
                )
            files.rename(self.spark, super().folder_of(commit), self.open_path)
        return commit


class JsonDocument(VersionStore):
    """A small versioned JSON document, such as fitted rules."""

    def write(self, value: Any, tag: str = "") -> None:
        self.publish(
            lambda folder: files.write_json(
                self.spark, f"{folder}/content.json", value
            ),
            tag,
        )

    def read(self) -> Any:
        return files.read_json(self.spark, f"{self.folders()[-1]}/content.json")


class Table(VersionStore):
    """A versioned Parquet or CSV table, read in the format of its latest write.

    Concurrent appends are safe; replacing the contents requires exclusive access.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        separator: str = ",",
    ):
        super().__init__(spark, path)
        self.file_format = file_format
        self._options = (
            {**_CSV_OPTIONS, "sep": separator} if file_format == "csv" else {}
        )

    def replace(self, df: DataFrame, tag: str = "", notes: Any = None) -> Table:
        """Overwrite the table. ``notes`` is JSON metadata committed with the data, such as the rules applied to it."""
        self.publish(lambda folder: self._write(df, folder, notes), tag)
        return self

    def append(self, df: DataFrame, tag: str = "") -> Table:
        self.publish(lambda folder: self._write(df, folder), tag, "part")
        return self

    def seed(self, df: DataFrame) -> Table:
        """Initialize the table with ``df`` if it has no commits yet."""
        return self if self.exists() else self.replace(df)

    def read(self, as_of: str = "") -> DataFrame:
        """Read a snapshot using the schema saved at write time. Later commits do not affect the DataFrame."""
        return self.read_folders(self.folders(as_of))

    def read_folders(self, folders: list[str]) -> DataFrame:
        metadata = self._description(folders[-1])
        schema = StructType.fromJson(metadata["schema"])
        reader = (
            self.spark.read.format(metadata["format"])
            .schema(schema)
            .options(**metadata["options"])
        )
        if metadata["format"] == "csv":
            # Only string columns can contain line breaks; without them, large files can be split across tasks.
            has_strings = any(field.dataType.typeName() == "string" for field in schema)
            # Empty fields are null with any nullValue; the default would also turn quoted empty strings into null.
            reader = reader.options(
                mode="FAILFAST", multiLine=has_strings, nullValue=uuid.uuid4().hex
            )
        return reader.load(folders)

    def notes(self) -> Any:
        return self._description(self.folders()[0])["notes"]

    def _description(self, folder: str) -> dict:
        defaults = {"format": self.file_format, "options": self._options}
        return defaults | files.read_json(self.spark, f"{folder}/_table.json")

    def _write(
        self, df: DataFrame, folder: str, notes: Any = None, **writer_options: Any
    ) -> None:
        df.write.format(self.file_format).options(
            **self._options, **writer_options
        ).save(folder)
        metadata = {
            "format": self.file_format,
            "options": self._options,
            "schema": df.schema.jsonValue(),
        }
        files.write_json(
            self.spark, f"{folder}/_table.json", metadata | {"notes": notes}
        )


class PublishedTable(PublishedVersionStore, Table):
    """A table whose path contains only the latest version, so any Parquet or CSV reader can load it directly."""
