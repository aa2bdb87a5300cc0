"""Test that merges are idempotent and give the same result when run incrementally."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from holdfast.plans import runs, runs_sql
from holdfast.sources.outputs import Table
from tests.support import assert_same_table, run_sql, write_table


@pytest.mark.parametrize(
    ("job", "changed", "side_table", "side_rows"),
    [
        (runs.import_run_metrics, "is_new", "invalid_metric_lines", 6),
        (runs.import_run_params, "outcome = 'inserted'", "parameter_conflicts", 1),
        (runs.merge_store_runs, "outcome <> 'unchanged'", "unusable_run_files", 3),
    ],
)
def test_run_store_import_is_idempotent(
    spark, awkward_data, tmp_path, job, changed, side_table, side_rows
):
    first_df, second_df = (job(spark, awkward_data, str(tmp_path)) for _ in range(2))
    assert (
        not first_df.filter(changed).isEmpty() and second_df.filter(changed).isEmpty()
    )
    assert first_df.count() == second_df.count()
    assert Table(spark, f"{tmp_path}/{side_table}").read().count() == side_rows


def test_holdout_metrics_are_appended_once(spark, awkward_data, tmp_path):
    appended = runs.log_holdout_metrics(spark, awkward_data, str(tmp_path)).toArrow()
    assert_same_table(
        appended.drop_columns("logged_at"),
        run_sql(awkward_data, runs_sql.UNLOGGED_HOLDOUT_METRICS),
    )
    assert appended["logged_at"].null_count == 0
    assert runs.log_holdout_metrics(spark, awkward_data, str(tmp_path)).isEmpty()
    existing = pq.read_table(f"{awkward_data}/run_metrics.parquet")
    assert Table(spark, f"{tmp_path}/run_metrics").read().count() == len(
        existing
    ) + len(appended)
