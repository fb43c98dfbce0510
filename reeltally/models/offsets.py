"""Bias model that predicts a rating as the global mean plus a movie bias and a user bias."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import skew_join
from reeltally.operators.link_blocks import Arrays, Block, LinkBlocks
from reeltally.operators.totals import aggregate_ratings
from reeltally.sources.scratch import ScratchTable

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0

_BIAS_SCHEMA = "offset double, rating_count bigint, rating_sum double"


@dataclass(frozen=True)
class RatingErrors:
    """RMSE of the model and of the movie-mean baseline. Both are None if there are no test ratings."""

    ratings: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class BiasModel:
    """A fitted model. ``movies`` and ``users`` hold each bias (``offset``) and the training rating count and sum."""

    mean: float | None
    movies: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, damping: float, sweeps: int) -> BiasModel:
        """Fit movie and user biases by alternating updates, starting with the movies.

        Each bias is the mean residual of its ratings, regularised by ``damping`` pseudo-ratings with zero residual.
        """
        totals = aggregate_ratings(ratings, "user_id", "movie_id")
        edges = ScratchTable(
            totals, mean=F.sum("rating_sum") / F.sum("rating_count"), count=F.count("*")
        )
        mean = edges.metrics["mean"]

        def compute_residuals(
            block: Block, other_biases: np.ndarray | float
        ) -> np.ndarray:
            return block.weights["rating_sum"] - block.weights["rating_count"] * (
                other_biases + mean
            )

        def fit_biases(block: Block, residuals: np.ndarray) -> np.ndarray:
            return block.by_node(residuals) / (
                block.by_node(block.weights["rating_count"]) + damping
            )

        def init_movie_biases(movies: Block) -> np.ndarray:
            return fit_biases(movies, compute_residuals(movies, 0.0))

        def fit_user_biases(users: Block, movie_biases: np.ndarray) -> np.ndarray:
            return fit_biases(
                users, compute_residuals(users, movie_biases[users.slots])
            )

        def compute_edge_residuals(
            users: Block, movie_biases: np.ndarray
        ) -> np.ndarray:
            return compute_residuals(
                users, fit_user_biases(users, movie_biases)[users.nodes]
            )

        def build_columns(id_col: str, block: Block, biases: np.ndarray) -> Arrays:
            count, total = (
                block.by_node(block.weights[name])
                for name in ("rating_count", "rating_sum")
            )
            return {
                id_col: block.ids,
                "offset": biases,
                "rating_count": count.astype(np.int64),
                "rating_sum": total,
            }

        def build_user_columns(users: Block, movie_biases: np.ndarray) -> Arrays:
            return build_columns("user_id", users, fit_user_biases(users, movie_biases))

        with LinkBlocks(
            edges.rows, edges.metrics["count"], "user_id", "movie_id"
        ) as graph:
            state = graph.propagate(
                init_movie_biases, compute_edge_residuals, fit_biases, sweeps - 1
            )
            movies = graph.away_table(
                state,
                partial(build_columns, "movie_id"),
                f"movie_id bigint, {_BIAS_SCHEMA}",
            )
            users = graph.home_table(
                state, build_user_columns, f"user_id bigint, {_BIAS_SCHEMA}"
            )
            return cls(mean, movies, users)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` and the movie's mean as ``baseline_rating``. An empty model returns no rows.

        Users and movies not seen in training get a bias of zero.
        """
        mean = F.lit(self.mean).cast("double")
        movie_mean = (F.col("rating_sum") / F.col("rating_count")).alias("_movie_mean")
        movies = self.movies.select(
            "movie_id", F.col("offset").alias("_movie_offset"), movie_mean
        )
        users = self.users.select("user_id", F.col("offset").alias("_user_offset"))
        prediction = mean + F.zeroifnull("_movie_offset") + F.zeroifnull("_user_offset")
        joined = skew_join(
            skew_join(df, movies, "movie_id", "left"), users, "user_id", "left"
        )
        return joined.filter(mean.isNotNull()).select(
            *df.columns,
            F.least(
                F.greatest(prediction, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
            ).alias("predicted_rating"),
            F.coalesce("_movie_mean", mean).alias("baseline_rating"),
        )

    def evaluate(self, ratings: DataFrame) -> tuple[DataFrame, RatingErrors]:
        """Return one prediction per user and movie in the held-out ratings, and the RMSEs over those ratings."""

        def rmse(prediction_col: str) -> Column:
            return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("rating"), 2)))

        scored = ScratchTable(
            self.predict(ratings),
            ratings=F.count("*"),
            model=rmse("predicted_rating"),
            baseline=rmse("baseline_rating"),
        )
        return scored.rows.select(
            "user_id", "movie_id", "predicted_rating"
        ).distinct(), RatingErrors(**scored.metrics)
