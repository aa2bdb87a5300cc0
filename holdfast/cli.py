"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from holdfast.jobs import JOBS, Job
from holdfast.session import build_session

# Help text, only for options whose names are not self-explanatory.
_MEANINGS = {
    "work_dir": "the folder for outputs and progress, else a new one under spark.checkpoint.dir",
    "null_pct": "drop columns with a higher percentage of missing values",
    "target_corr": "drop incomplete numeric columns that correlate less with churn",
    "p_value": "drop incomplete text columns whose chi-square test against churn gives a higher p-value",
    "fence_rate": "outliers lie this many interquartile ranges beyond the quartiles",
    "rate": "outliers lie this many interquartile ranges beyond the quartiles",
    "collinearity": "drop columns that correlate more with an earlier one",
    "keep_text": "keep the categorical columns through cleaning, so that models can use their levels",
    "csv_path": "a customer file, or a folder of them, from any tool; it takes the place of the customer table",
    "export_path": "a semicolon-separated file, or a folder of them, to read instead of the export",
    "max_fit_rows": "deep forests and neighbour voting learn from a stratified sample of at most so many rows",
    "true_share": "the least share of neighbours that must be as near as the true k-th",
    "store_dir": "the folder that holds run_store/ or run_files, if it is not the data folder",
    "as_tree": "write run_store/, a tree of small files, instead of the table run_files",
    "incumbent": "the run_id of the model in use, else the run that scored most customers",
    "retry_delay": "seconds to wait before a failed task is tried again",
    "run_date": "the day of the run, as YYYY-MM-DD",
    "grid": "JSON: the values to try by family and parameter",
    "interval": "keep running, with a batch every so often, such as '1 minute'",
    "files_per_batch": "the most input files to take into one batch",
}


def _get_job_defaults(job: Job) -> dict[str, Any]:
    """Return the job's optional parameters and their default values."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    default: Any,
    converter: Callable | None = None,
) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+", "type": type(default[0])}
    elif isinstance(default, Mapping):
        kwargs = {"type": json.loads}
    else:
        kwargs = {"type": converter or (str if default is None else type(default))}
    help_text = _MEANINGS.get(name, "") + (
        "" if default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        "--" + name.replace("_", "-"), default=default, help=help_text, **kwargs
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run one of these jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not name one"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--result", help="a new folder to receive the returned rows as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many returned rows to print"
        )
        for param, default in _get_job_defaults(job).items():
            if dataclasses.is_dataclass(default):
                for field, value in dataclasses.asdict(default).items():
                    _add_option(
                        subparser,
                        field,
                        value,
                        getattr(default, "parsers", {}).get(field),
                    )
            else:
                _add_option(subparser, param, default)
    return parser


def get_job_kwargs(
    args: argparse.Namespace, jobs: Mapping[str, Job] = JOBS
) -> dict[str, Any]:
    """Return keyword arguments for the selected job, rebuilding dataclass parameters from their flattened options."""
    options = vars(args)

    def resolve_value(param: str, default: Any) -> Any:
        if not dataclasses.is_dataclass(default):
            return options[param]
        return dataclasses.replace(
            default, **{field: options[field] for field in dataclasses.asdict(default)}
        )

    return {
        param: resolve_value(param, default)
        for param, default in _get_job_defaults(jobs[args.job]).items()
    }


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    job_kwargs = get_job_kwargs(args, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session(args.master, dict(entry.split("=", 1) for entry in args.conf))
    result = jobs[args.job](spark, args.data_dir, **job_kwargs)
    if args.result:
        result.write.parquet(args.result)
        result = spark.read.parquet(args.result)
    if args.show:
        result.show(args.show, truncate=60)
