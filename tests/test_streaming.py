"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.jobs import JOBS
from holdfast.sources import files
from holdfast.sources.outputs import Table
from holdfast.streaming import arrivals_sql, monitoring_sql, tables
from holdfast.streaming.sinks import TriggerConfig, batch_tag
from holdfast.streaming.tables import DeduplicatedTable, StreamTable
from tests.brute_force import logistic_probability, fit_logistic_weights, robust_scale
from tests.support import (
    assert_same_table,
    make_df,
    read_pandas,
    run_sql,
    to_pandas,
    write_table,
)


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Return a runner that crashes a streaming job and restarts it.

    The job processes the second half of its feed and fails after writing that batch but before committing it
    to the checkpoint. The first half of the feed is added before the restart.
    """

    def run_with_restart(job: str, source_dir: str, feed: str):
        data_dir = tmp_path / "data"
        work_dir = f"{tmp_path}/work"
        rows = pq.read_table(f"{source_dir}/{feed}.parquet")
        shutil.copytree(
            Path(source_dir, "subscribers.parquet"), data_dir / "subscribers.parquet"
        )
        write_table(data_dir, feed, rows[len(rows) // 2 :])
        original_publish = StreamTable.publish

        def publish_and_fail(table, write, tag="", kind="full"):
            assert tag == batch_tag(0)
            original_publish(table, write, tag, kind)
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ConnectionError"
        ):
            patch.setattr(StreamTable, "publish", publish_and_fail)
            JOBS[job](spark, str(data_dir), work_dir)
        write_table(data_dir, feed, rows[: len(rows) // 2])
        # Add an invalid label so the job fails if it refits on restart.
        write_table(data_dir, "subscribers", [{"customer_id": 0, "churn": 5}])
        return JOBS[job](
            spark, str(data_dir), work_dir, TriggerConfig(files_per_batch=1)
        )

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "feed", "sql"),
    [
        ("stream_export_intake", "export_lines", arrivals_sql.STREAM_EXPORT_INTAKE),
        (
            "stream_clean_updates",
            "subscriber_updates",
            arrivals_sql.STREAM_CLEAN_UPDATES,
        ),
        (
            "stream_daily_null_rates",
            "subscriber_updates",
            monitoring_sql.STREAM_DAILY_NULL_RATES,
        ),
        (
            "stream_daily_model_quality",
            "model_scores",
            monitoring_sql.STREAM_DAILY_MODEL_QUALITY,
        ),
        ("stream_latest_metrics", "run_metrics", monitoring_sql.STREAM_LATEST_METRICS),
    ],
    ids=["intake", "cleaning", "null_rates", "model_quality", "latest_metrics"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    interrupted, awkward_data, job, feed, sql
):
    assert_same_table(
        interrupted(job, awkward_data, feed).toArrow(), run_sql(awkward_data, sql)
    )


def test_customer_risk_uses_latest_snapshot(spark, interrupted, awkward_data, tmp_path):
    result = to_pandas(
        interrupted("stream_customer_risk", awkward_data, "subscriber_updates"),
        "customer_id",
    )
    customers, updates = (
        read_pandas(awkward_data, name)
        for name in ("subscribers", "subscriber_updates")
    )
    latest = run_sql(
        awkward_data,
        """SELECT DISTINCT ON (customer_id) * FROM subscriber_updates WHERE customer_id IS NOT NULL
        ORDER BY customer_id, snapshot_at DESC NULLS LAST, update_id DESC""",
    ).to_pandas()
    weights = fit_logistic_weights(robust_scale(customers, customers), customers.churn)
    assert result.update_id.tolist() == latest.update_id.tolist()
    np.testing.assert_allclose(
        result.probability,
        logistic_probability(robust_scale(latest, customers), weights),
        atol=1e-6,
    )
    assert (
        Table(spark, f"{tmp_path}/work/anonymous_updates").read().count()
        == updates.customer_id.isna().sum()
    )


def test_streams_on_same_feed_can_share_work_dir(spark, small_data, tmp_path):
    updates = read_pandas(small_data, "subscriber_updates")
    cleaned = JOBS["stream_clean_updates"](spark, small_data, str(tmp_path))
    assert cleaned.select("update_id").distinct().count() == updates.update_id.nunique()
    assert (
        JOBS["stream_customer_risk"](spark, small_data, str(tmp_path)).count()
        == updates.customer_id.nunique()
    )


def test_rows_scanned_for_late_batch_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    table = DeduplicatedTable(spark, str(tmp_path), "id", rows_per_file=10)
    rows_scanned = {}
    with monkeypatch.context() as patch:
        patch.setattr(files, "list_names", None)
        for batch_id in range(20):
            table.add(
                make_df(spark, id=[3, *range(10 * batch_id, 10 * batch_id + 10)]),
                batch_tag(batch_id),
            )
            if batch_id in (1, 19):
                late_df = make_df(spark, id=[3, 10 * batch_id + 5, 10 * batch_id + 15])
                rows_scanned[batch_id] = spark.read.parquet(
                    *table.files_touched_by(late_df)
                ).count()
    assert rows_scanned == {1: 20, 19: 20}

    reopened = DeduplicatedTable(spark, str(tmp_path), "id")
    reopened.add(make_df(spark, id=[-1]), batch_tag(19))
    assert len(reopened.folders()) == 4 and len(table.commits()) <= 5
    assert sorted(
        row.id for row in Table(spark, str(tmp_path)).read().collect()
    ) == list(range(200))
