"""Jobs for individual samples and reports, and pipelines that write all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.concurrency import map_concurrently, run_concurrently
from reeltally.feeds import FEEDS, KEY_FIELD, MOVIES, RATINGS, TAGS, Feed
from reeltally.functions.epochs import utc_day
from reeltally.operators.joins import union_by_name, union_with_label
from reeltally.operators.messages import decode, validate_records, is_valid
from reeltally.operators.ranking import DEFAULT_TOP_N
from reeltally.operators.report_history import (
    get_daily_top_titles,
    get_daily_worst_tags,
)
from reeltally.operators.reports import (
    get_top_titles,
    build_tag_breakdown,
    get_worst_tags,
)
from reeltally.operators.totals import (
    MIN_COUNT,
    count_tag_uses,
    compute_pair_totals,
    compute_exact_tag_movie_totals,
    aggregate_ratings,
    with_exact_sum,
)
from reeltally.plans.reports.folder import (
    MOVIES_OF_WORST_TAGS,
    SAMPLE_ROWS,
    TOP_RATED_MOVIES,
    WORST_RATED_TAGS,
    ReportWriter,
)
from reeltally.plans.topics.publishing import publish_all_topics
from reeltally.sources.filesystem import write_table
from reeltally.sources.inputs import Inputs, Source, open_inputs
from reeltally.sources.scratch import (
    ScratchTable,
    materialize,
    resolve_output_path,
    scratch_scope,
)
from reeltally.sources.topics import Topics, create_scratch_topics
from reeltally.transfer import store_decoded


def sample_movies(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Write a CSV sample of decoded movies to preview the topic."""
    return ReportWriter(spark, output_dir).save_sample(
        MOVIES, _read_decoded_topic(spark, source, MOVIES), size
    )


def sample_ratings(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Write a CSV sample of decoded ratings to preview the topic."""
    return ReportWriter(spark, output_dir).save_sample(
        RATINGS, _read_decoded_topic(spark, source, RATINGS), size
    )


def sample_tags(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Write a CSV sample of decoded tags to preview the topic."""
    return ReportWriter(spark, output_dir).save_sample(
        TAGS, _read_decoded_topic(spark, source, TAGS), size
    )


def top_rated_movies(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Read the topics and write the top-rated movies among those with more than ``min_count`` ratings.

    Ties are broken by ascending movie id. A movie that was published twice occupies two ranks.
    """
    totals = aggregate_ratings(_read_decoded_topic(spark, source, RATINGS), "movie_id")
    report = get_top_titles(
        totals, _read_decoded_topic(spark, source, MOVIES), min_count, places
    )
    return ReportWriter(spark, output_dir).save_top_movies(report)


def worst_rated_tags(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Read the topics and write the lowest-rated tags among those with more than ``min_count`` ratings.

    A tag applied to a movie k times counts each of that movie's ratings k times. Ties are broken by ascending tag.
    """
    tag_movie_totals = compute_exact_tag_movie_totals(
        _read_decoded_topic(spark, source, RATINGS),
        _read_decoded_topic(spark, source, TAGS),
    )
    return ReportWriter(spark, output_dir).save_worst_tags(
        get_worst_tags(tag_movie_totals, min_count, places)
    )


@scratch_scope()
def movies_of_worst_tags(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    places: int = DEFAULT_TOP_N,
    single_file: bool = False,
) -> DataFrame:
    """Read the topics and write the per-movie rating count and mean for each of the lowest-rated tags."""
    tag_movie_totals, titles = run_concurrently(
        spark,
        lambda: materialize(
            compute_exact_tag_movie_totals(
                _read_decoded_topic(spark, source, RATINGS),
                _read_decoded_topic(spark, source, TAGS),
            )
        ),
        lambda: materialize(_read_decoded_topic(spark, source, MOVIES).drop("genres")),
    )
    report = build_tag_breakdown(
        tag_movie_totals, get_worst_tags(tag_movie_totals, min_count, places), titles
    )
    return ReportWriter(spark, output_dir).save_breakdown(report, single_file)


@scratch_scope()
def full_report_run(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    places: int = DEFAULT_TOP_N,
    single_file: bool = False,
) -> DataFrame:
    """Write the three samples and the three reports, and return the union of the reports.

    Each topic is read once into a snapshot, so all six outputs are consistent even while new records arrive.
    To read your own topics, pass ``Inputs(spark, live_topics=open_topics(spark, location, names))`` as the source.
    """
    inputs = open_inputs(spark, source)
    writer = ReportWriter(spark, output_dir)

    def snapshot_and_sample(feed: Feed) -> DataFrame:
        snapshot, _ = store_decoded(inputs.topic(feed).read(), feed, materialize)
        writer.save_sample(feed, snapshot, SAMPLE_ROWS)
        return snapshot

    snapshots = map_concurrently(spark, FEEDS, snapshot_and_sample)
    movie_totals = materialize(aggregate_ratings(snapshots[RATINGS], "movie_id"))

    def write_movie_reports() -> dict[str, DataFrame]:
        return {
            TOP_RATED_MOVIES: writer.save_top_movies(
                get_top_titles(movie_totals, snapshots[MOVIES], min_count, places)
            )
        }

    def write_tag_reports() -> dict[str, DataFrame]:
        tag_movie_totals = compute_pair_totals(
            count_tag_uses(snapshots[TAGS]), with_exact_sum(movie_totals)
        )
        worst_tags = writer.save_worst_tags(
            get_worst_tags(tag_movie_totals, min_count, places)
        )
        breakdown = writer.save_breakdown(
            build_tag_breakdown(tag_movie_totals, worst_tags, snapshots[MOVIES]),
            single_file,
        )
        return {WORST_RATED_TAGS: worst_tags, MOVIES_OF_WORST_TAGS: breakdown}

    movie_reports, tag_reports = run_concurrently(
        spark, write_movie_reports, write_tag_reports
    )
    reports = union_with_label("report", movie_reports | tag_reports)
    return reports.select(
        "report", "tag", "movie_id", "title", "rating_count", "avg_rating"
    )


def files_to_report(
    spark: SparkSession,
    source: Source,
    *,
    topics: Topics | None = None,
    output_dir: str | None = None,
    csv_folder: str | None = None,
    key_field: str | None = KEY_FIELD,
) -> DataFrame:
    """Publish the source's CSV lines, or the files in ``csv_folder``, to the topics, then write all six outputs."""
    topics = topics or create_scratch_topics(spark)
    publish_all_topics(
        spark, source, topics=topics, csv_folder=csv_folder, key_field=key_field
    )
    return full_report_run(
        spark, Inputs(spark, live_topics=topics), output_dir=output_dir
    )


@scratch_scope()
def backfill_ranking_history(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Backfill the end-of-day rankings of top movies and worst tags, which are lost when reports are overwritten.

    Covers every UTC day on which a record was sent, using all records sent through that day. Each topic is read once.
    """
    inputs = open_inputs(spark, source)
    report_day = utc_day(F.unix_seconds("msg_time")).alias("report_day")

    def snapshot_topic(feed: Feed) -> DataFrame:
        return materialize(
            validate_records(inputs.topic(feed).read(), feed).select(
                report_day, *feed.columns, "reason"
            )
        )

    snapshots = map_concurrently(spark, FEEDS, snapshot_topic).values()
    # There is only one row per day, so the unpartitioned window below stays small.
    dates = union_by_name(*(df.select("report_day") for df in snapshots)).distinct()
    day_index = ScratchTable(
        dates.withColumn("day", F.rank().over(Window.orderBy("report_day"))),
        last=F.count("*"),
    )
    days = F.broadcast(day_index.rows)
    ranking_args = (day_index.metrics["last"], min_count, places)
    movies, ratings, tags = (
        df.filter(is_valid()).join(days, "report_day") for df in snapshots
    )
    reports = {
        TOP_RATED_MOVIES: get_daily_top_titles(ratings, movies, *ranking_args),
        WORST_RATED_TAGS: get_daily_worst_tags(ratings, tags, *ranking_args),
    }
    history = union_with_label("report", reports).join(days, "day")
    columns = (
        "report_day",
        "report",
        "place",
        "tag",
        "movie_id",
        "title",
        "rating_count",
        "avg_rating",
    )
    return write_table(
        history.select(*columns),
        resolve_output_path(spark, output_dir, "ranking_history"),
    )


def _read_decoded_topic(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    return decode(open_inputs(spark, source).topic(feed).read(), feed)
