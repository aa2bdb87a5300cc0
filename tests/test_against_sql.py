"""Check every job that has a SQL equivalent against its reference query, on both typical and edge-case data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from holdfast.jobs import JOBS
from holdfast.plans import (
    cleaning_sql,
    dashboard_sql,
    dependence_sql,
    evaluation_sql,
    features_sql,
    intake_sql,
    profiling_sql,
    runs_sql,
    search_sql,
)
from holdfast.streaming import arrivals_sql, monitoring_sql
from tests.support import assert_same_table, run_sql

SQL_MODULES = (
    intake_sql,
    profiling_sql,
    dependence_sql,
    dashboard_sql,
    cleaning_sql,
    features_sql,
    evaluation_sql,
    search_sql,
    runs_sql,
    arrivals_sql,
    monitoring_sql,
)
STATEMENTS = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Start the selected jobs concurrently before their tests, since a single job on small data leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str, data_dir: str):
        return JOBS[job](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(request, results, job, data):
    assert_same_table(
        results[job, data].result(),
        run_sql(request.getfixturevalue(data), STATEMENTS[job]),
    )
