"""Command-line interface: ``python -m reeltally COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from reeltally.feeds import FEEDS, KEY_FIELD, TOPIC_PARTITIONS
from reeltally.operators.ranking import DEFAULT_TOP_N
from reeltally.operators.totals import MIN_COUNT
from reeltally.plans.registry import JOBS
from reeltally.plans.reports.jobs import full_report_run
from reeltally.sources.filesystem import write_table
from reeltally.sources.inputs import Inputs
from reeltally.sources.synthetic import SyntheticData
from reeltally.sources.topics import Topics, open_topics
from reeltally.transfer import publish_files

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    arguments.command(arguments)


def _run_generate(arguments: argparse.Namespace) -> None:
    data = SyntheticData(
        arguments.movies,
        arguments.users,
        arguments.ratings,
        arguments.tags,
        arguments.seed,
    )
    data.write(_get_spark_session(), arguments.output)


def _run_publish(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    publish_files(
        spark,
        arguments.input,
        _open_topics_from_args(spark, arguments),
        arguments.partitions,
        arguments.key_field,
    )


def _run_report(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    reports_df = full_report_run(
        spark,
        Inputs(spark, live_topics=_open_topics_from_args(spark, arguments)),
        output_dir=arguments.output,
        min_count=arguments.min_count,
        places=arguments.places,
        single_file=arguments.single_file,
    )
    reports_df.show(PREVIEW_ROWS, truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_kwargs = {name: _parse_literal(value) for name, value in arguments.set}
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(job_kwargs.keys() - accepted_params):
        accepted_names = ", ".join(accepted_params) or "none"
        raise SystemExit(
            f"{arguments.job} has no setting {', '.join(unknown_params)}. It has: {accepted_names}."
        )
    spark = _get_spark_session()
    topics = _open_topics_from_args(spark, arguments) if arguments.topics else None
    io_kwargs = {
        "topics": topics,
        "partitions": arguments.partitions,
        "output_dir": arguments.output,
    }
    job_kwargs = {
        name: value for name, value in io_kwargs.items() if name in accepted_params
    } | job_kwargs
    inputs = Inputs(
        spark, arguments.data, topics, stream_options=dict(arguments.topic_option)
    )
    result_df = job(spark, inputs, **job_kwargs)
    if arguments.save:
        result_df = write_table(result_df, arguments.save)
    result_df.show(PREVIEW_ROWS, truncate=60)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _get_spark_session() -> SparkSession:
    """Get or create the session, leaving the master and other config to ``spark-submit`` and ``spark-defaults.conf``."""
    return SparkSession.builder.appName("reeltally").getOrCreate()


def _open_topics_from_args(
    spark: SparkSession, arguments: argparse.Namespace
) -> Topics:
    topic_names = {
        feed.name: getattr(arguments, f"{feed.name}_topic") for feed in FEEDS
    }
    return open_topics(
        spark,
        arguments.topics,
        topic_names,
        dict(arguments.topic_option),
        arguments.partitions,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_literal(text: str) -> Any:
    """Parse ``text`` as JSON (e.g. a number, list or boolean), falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _add_topic_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--topics", required=required, help="kafka://host:port[,host:port], or a folder"
    )
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed.name}-topic",
            default=feed.name,
            metavar="NAME",
            help="default: %(default)s",
        )
    parser.add_argument(
        "--partitions",
        type=int,
        default=TOPIC_PARTITIONS,
        help="partitions of each topic",
    )
    _add_key_value_argument(
        parser, "--topic-option", "an option for Spark's Kafka connector or file stream"
    )


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Spark jobs for movie ratings and tags."
    )
    subparsers = parser.add_subparsers(required=True)

    generate = subparsers.add_parser("generate", help="write synthetic CSV files")
    generate.set_defaults(command=_run_generate)
    generate.add_argument(
        "--output",
        required=True,
        help="folder for movies.csv, ratings.csv and tags.csv",
    )
    generate.add_argument("--movies", type=int, default=SyntheticData.movie_count)
    generate.add_argument("--users", type=int, default=SyntheticData.user_count)
    generate.add_argument("--ratings", type=int, default=SyntheticData.rating_count)
    generate.add_argument("--tags", type=int, default=SyntheticData.tag_count)
    generate.add_argument("--seed", type=int, default=SyntheticData.seed)

    publish = subparsers.add_parser(
        "publish", help="send CSV files to the three topics"
    )
    publish.set_defaults(command=_run_publish)
    publish.add_argument(
        "--input",
        required=True,
        help="folder with movies.csv, ratings.csv and tags.csv",
    )
    _add_topic_arguments(publish, required=True)
    key_group = publish.add_mutually_exclusive_group()
    key_group.add_argument(
        "--key-field",
        default=KEY_FIELD,
        help="the field that keys a message; default: %(default)s",
    )
    key_group.add_argument(
        "--no-key",
        dest="key_field",
        action="store_const",
        const=None,
        help="spread messages evenly",
    )

    report = subparsers.add_parser(
        "report", help="write the samples and reports from the topics"
    )
    report.set_defaults(command=_run_report)
    _add_topic_arguments(report, required=True)
    report.add_argument(
        "--output", required=True, help="folder for the six CSV folders"
    )
    report.add_argument(
        "--min-count",
        type=int,
        default=MIN_COUNT,
        help="rank only what has more ratings than this",
    )
    report.add_argument(
        "--places", type=int, default=DEFAULT_TOP_N, help="length of the two rankings"
    )
    report.add_argument(
        "--single-file",
        action="store_true",
        help="write the breakdown by movie as one file too",
    )

    run = subparsers.add_parser("run", help="run any job by name")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", help="folder with the Parquet tables")
    _add_topic_arguments(run, required=False)
    run.add_argument(
        "--output", help="folder for what the job saves, and from which it resumes"
    )
    run.add_argument(
        "--save", metavar="PATH", help="also write the returned rows as a Parquet table"
    )
    _add_key_value_argument(
        run, "--set", "a keyword argument of the job, such as min_count=30"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
