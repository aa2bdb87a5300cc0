"""Track training runs in append-only tables of experiments, runs, parameters and metrics.

The tables use the schemas that the run reports expect, so the reports can read this log directly.
"""

from __future__ import annotations

import getpass
import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.latest import latest_per_key
from holdfast.operators.reshape import create_local_df
from holdfast.schema import FAILED, FINISHED, RUNNING, TABLE_SCHEMAS
from holdfast.sources.outputs import Table


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _iter_source_files(folder: Traversable) -> Iterator[str]:
    for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
        if entry.is_dir():
            yield from _iter_source_files(entry)
        elif entry.name.endswith(".py"):
            yield entry.read_text("utf-8")


@cache
def code_version() -> str:
    """Hash the package source. Unlike a Git commit hash, this works for installed copies and reflects local edits."""
    return _digest("\0".join(_iter_source_files(resources.files("holdfast"))))[:40]


def run_id_for(experiment: str, run_name: str) -> str:
    """Derive a deterministic ID from the experiment and run name, so a resumed run is not logged twice."""
    return _digest(f"{experiment}\n{run_name}")[:32]


class RunLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _append(self, table_name: str, rows: Iterable[Sequence], tag: str = "") -> None:
        df = create_local_df(self.spark, rows, TABLE_SCHEMAS[table_name])
        Table(self.spark, f"{self.folder}/{table_name}").append(df.coalesce(1), tag)

    def exists(self) -> bool:
        return Table(self.spark, f"{self.folder}/tracked_runs").exists()

    def read(self, table_name: str) -> DataFrame:
        """Read one of the four log tables. Runs have one row per status change; only the latest is returned."""
        table = Table(self.spark, f"{self.folder}/{table_name}")
        df = (
            table.read()
            if table.exists()
            else create_local_df(self.spark, [], TABLE_SCHEMAS[table_name])
        )
        return (
            latest_per_key(df, ["run_id"], ["start_time", "end_time"])
            if table_name == "tracked_runs"
            else df
        )

    def is_finished(self, run_id: str) -> bool:
        return Table(self.spark, f"{self.folder}/tracked_runs").has(run_id)

    @contextmanager
    def run(self, experiment: str, run_name: str) -> Iterator[str]:
        """Start a run and yield its ID. Mark it as finished on exit, or as failed if the block raises."""
        run_id = run_id_for(experiment, run_name)
        experiment_id = int(_digest(experiment)[:14], 16)
        start_time = datetime.now(UTC)
        self._append(
            "experiments",
            [(experiment_id, experiment, "active", start_time)],
            tag=str(experiment_id),
        )

        def log_status(status: int, tag: str = "") -> None:
            end_time = None if status == RUNNING else datetime.now(UTC)
            row = (
                run_id,
                experiment_id,
                run_name,
                getpass.getuser(),
                status,
                "active",
                start_time,
                end_time,
                code_version(),
            )
            self._append("tracked_runs", [row], tag)

        log_status(RUNNING)
        try:
            yield run_id
        except Exception:
            log_status(FAILED)
            raise
        log_status(FINISHED, tag=run_id)

    def log_params(self, run_id: str, params: Mapping[str, object]) -> None:
        """Append a run's parameters, unless the run has already logged parameters."""
        self._append(
            "run_params",
            [(run_id, name, str(value)) for name, value in params.items()],
            tag=run_id,
        )

    def log_metrics(
        self, run_id: str, metrics: Mapping[str, float | None], step: int = 0
    ) -> None:
        """Append metrics, storing None as NaN. Idempotent per run, step and set of metric names."""
        now = datetime.now(UTC)
        rows = [
            (run_id, now, name, float("nan") if value is None else value, step)
            for name, value in metrics.items()
        ]
        self._append(
            "run_metrics",
            rows,
            tag=f"{run_id}.{step}.{_digest(','.join(sorted(metrics)))[:8]}",
        )
