"""Command-line interface for training data jobs: ``python -m reeltally.llm JOB --data FOLDER --save PATH``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reeltally.llm import jobs
from reeltally.sources.scratch import scratch_scope

JOBS = (
    jobs.extract_articles,
    jobs.score_toxicity,
    jobs.score_quality,
    jobs.group_near_duplicates,
    jobs.group_embeddings,
    jobs.find_neighbours,
    jobs.format_chats,
    jobs.mix_sources,
    jobs.pack_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("reeltally").getOrCreate()
    with scratch_scope():
        arguments.job(spark, arguments.data).write.parquet(arguments.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m reeltally.llm", description="Prepare data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="folder with the Parquet tables",
        )
        job_parser.add_argument(
            "--save",
            required=True,
            metavar="PATH",
            help="a new Parquet table for the result",
        )
    return parser


if __name__ == "__main__":
    main()
