"""Pipeline that turns raw documents into token ids for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.cli import main
from holdfast.llm import stages

STAGES = [
    ("language_id", stages.identify_language),
    ("near_duplicates", stages.remove_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.remove_contaminated),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in a data directory, saving stage outputs to ``work_dir`` if provided."""
    return stages.run_stages(spark, sf_dir, STAGES, work_dir)


if __name__ == "__main__":
    main(jobs={"run": run})
