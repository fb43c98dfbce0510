"""Predict a movie's main genre from its tags with naive Bayes. The model is a table of counts by tag and genre."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import round_score
from reeltally.operators.joins import skew_join
from reeltally.operators.ranking import top_n_per_group
from reeltally.sources.scratch import ScratchTable, materialize

SMOOTHING = 0.3


@dataclass(frozen=True)
class GenreAccuracy:
    """Accuracy of the model and the majority-class baseline on labelled movies, or None if none are labelled."""

    movies: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class GenreModel:
    """A naive Bayes genre classifier.

    ``evidence`` holds each tag's contribution to a genre's log-likelihood, relative to the ``unseen_tag`` term in
    ``genres``.
    """

    evidence: DataFrame
    genres: DataFrame
    commonest_genre: str | None

    @classmethod
    def fit(
        cls, movies: DataFrame, tags: DataFrame, smoothing: float = SMOOTHING
    ) -> GenreModel:
        """Fit the model on ``movies`` with a ``known_genre`` and distinct (``movie_id``, ``tag``) pairs."""
        labels = movies.select("movie_id", F.col("known_genre").alias("genre"))
        counts = materialize(
            skew_join(tags, labels, "movie_id").groupBy("tag", "genre").count()
        )
        vocab_size = counts.agg(F.count_distinct("tag")).scalar()
        tag_totals = counts.groupBy("genre").agg(F.sum("count").alias("mentions"))
        genres = materialize(
            labels.groupBy("genre")
            .agg(F.count("*").alias("movie_count"))
            .join(tag_totals, "genre", "left")
            .select(
                "genre",
                "movie_count",
                (-F.log(F.col("mentions") + smoothing * vocab_size)).alias(
                    "unseen_tag"
                ),
            )
        )
        most_common = genres.orderBy(F.desc("movie_count"), "genre").first()
        evidence = counts.select(
            "tag", "genre", F.log1p(F.col("count") / smoothing).alias("evidence")
        )
        return cls(evidence, genres, most_common["genre"] if most_common else None)

    def predict(self, movies: DataFrame, tags: DataFrame) -> DataFrame:
        """Add ``predicted_genre``, the most likely genre among those seen with any of the movie's tags.

        Movies with no known tags fall back to the most common genre. An empty model returns no rows.
        """
        movie_tags = skew_join(tags, movies, "movie_id", "left_semi")
        known_tags = materialize(
            skew_join(
                movie_tags, self.evidence.select("tag").distinct(), "tag", "left_semi"
            )
        )
        tag_counts = known_tags.groupBy("movie_id").agg(F.count("*").alias("tag_count"))
        evidence_sums = (
            skew_join(known_tags, self.evidence, "tag")
            .groupBy("movie_id", "genre")
            .sum("evidence")
        )
        log_posterior = (
            F.log("movie_count")
            + F.col("tag_count") * F.col("unseen_tag")
            + F.col("sum(evidence)")
        )
        candidates = skew_join(
            skew_join(evidence_sums, tag_counts, "movie_id"), self.genres, "genre"
        )
        best = top_n_per_group(
            candidates, ["movie_id"], [round_score(log_posterior).desc(), "genre"], 1
        )
        predicted = F.coalesce("genre", F.lit(self.commonest_genre)).alias(
            "predicted_genre"
        )
        return (
            movies.join(best, "movie_id", "left")
            .select(*movies.columns, predicted)
            .dropna(subset="predicted_genre")
        )

    def evaluate(
        self, movies: DataFrame, tags: DataFrame
    ) -> tuple[DataFrame, GenreAccuracy]:
        """Return predictions for held-out movies and the accuracy on those with a ``known_genre``."""
        label = F.col("known_genre")
        scored = ScratchTable(
            self.predict(movies, tags),
            movies=F.count(label),
            model=F.avg((label == F.col("predicted_genre")).cast("int")),
            baseline=F.avg((label == F.lit(self.commonest_genre)).cast("int")),
        )
        return scored.rows, GenreAccuracy(**scored.metrics)
