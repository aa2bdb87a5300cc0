from __future__ import annotations

import inspect

import pytest

from holdfast import cli
from holdfast.jobs import JOBS

PARSER = cli.build_parser()


def parse_job_settings(job: str, options: str = "") -> dict:
    return cli.get_job_kwargs(
        PARSER.parse_args([job, "--data-dir", "tables", *options.split()])
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_uses_defaults_when_options_are_omitted(job):
    parameters = list(inspect.signature(JOBS[job]).parameters.values())[2:]
    assert parse_job_settings(job) == {
        parameter.name: parameter.default for parameter in parameters
    }


def test_cli_prints_and_writes_job_result(
    spark, small_data, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    cli.main(
        ["churn_share", "--data-dir", small_data, "--result", f"{tmp_path}/shares"]
    )
    assert "n_customers" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/shares").count() == 2
