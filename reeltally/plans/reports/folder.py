"""Output layout for the reporting jobs: directory names, sort order and file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.feeds import Feed
from reeltally.operators.reports import top_title_order, worst_tag_order
from reeltally.sources.csv_files import write_csv
from reeltally.sources.scratch import new_scratch_path

SAMPLE_ROWS = 20

TOP_RATED_MOVIES = "top_rated_movies"
WORST_RATED_TAGS = "worst_rated_tags"
MOVIES_OF_WORST_TAGS = "movies_of_worst_tags"


class ReportWriter:
    """Write samples and reports as CSV. Each method overwrites one directory and returns the saved rows."""

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.path = output_dir or new_scratch_path(spark, "output")

    def save_sample(self, feed: Feed, df: DataFrame, size: int) -> DataFrame:
        return write_csv(
            df.limit(size), f"{self.path}/{feed.name}_sample", single_file=True
        )

    def save_top_movies(self, report: DataFrame) -> DataFrame:
        return write_csv(
            report,
            f"{self.path}/{TOP_RATED_MOVIES}",
            order=top_title_order(),
            single_file=True,
        )

    def save_worst_tags(self, report: DataFrame) -> DataFrame:
        sorted_report = report.repartition(1).sortWithinPartitions(*worst_tag_order())
        return write_csv(
            sorted_report.drop("exact_mean"), f"{self.path}/{WORST_RATED_TAGS}"
        )

    def save_breakdown(self, report: DataFrame, single_file: bool) -> DataFrame:
        """Write the per-movie tag breakdown. It grows with the catalog, so single-file output is opt-in."""
        order = ["tag", *top_title_order()]
        return write_csv(
            report,
            f"{self.path}/{MOVIES_OF_WORST_TAGS}",
            order=order,
            single_file=single_file,
        )
