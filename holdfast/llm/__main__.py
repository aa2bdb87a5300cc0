"""Command-line entry point for the corpus jobs."""

from holdfast.cli import main
from holdfast.jobs import discover_jobs
from holdfast.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
