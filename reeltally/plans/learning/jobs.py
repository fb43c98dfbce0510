"""Prediction, recommendation, clustering and topic modelling jobs. Jobs that evaluate on a holdout set log metrics."""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.models.genres import GenreModel
from reeltally.models.offsets import BiasModel
from reeltally.models.recommender import NUM_NEIGHBOURS, recommend
from reeltally.models.segments import taste_segments
from reeltally.models.tag_effects import fit_tag_effects
from reeltally.models.themes import NUM_ITERATIONS, fit_theme_mixtures
from reeltally.operators.catalog import primary_genres, movie_genres
from reeltally.operators.partitioning import spread
from reeltally.operators.selection import (
    filter_finite_ratings,
    get_user_movie_pairs,
    split_by_time,
    filter_valid_tags,
    filter_user_ratings,
)
from reeltally.operators.tag_stats import normalize_tags
from reeltally.operators.totals import MIN_COUNT
from reeltally.operators.user_stats import count_user_movies_per_genre
from reeltally.sources.filesystem import write_table
from reeltally.sources.inputs import Source, open_inputs
from reeltally.sources.scratch import materialize, resolve_output_path, scratch_scope

log = logging.getLogger(__name__)

# 22 July 2023. Ratings at or after this time are held out from training.
CUTOFF_EPOCH = 1_690_000_000


def predict_ratings(
    spark: SparkSession,
    source: Source,
    *,
    cutoff_epoch: int = CUTOFF_EPOCH,
    damping: float = 3,
    sweeps: int = 3,
) -> DataFrame:
    """Predict ratings at or after ``cutoff_epoch`` using movie and user biases fitted on earlier ratings.

    Returns one row per (user, movie) in the test set. Test rating values are used only to log the error.
    """
    train_ratings, test_ratings = split_by_time(
        filter_user_ratings(open_inputs(spark, source).ratings), cutoff_epoch
    )
    predictions, errors = BiasModel.fit(train_ratings, damping, sweeps).evaluate(
        test_ratings
    )
    log.info("Error on %d held-out ratings: model %s, movie means %s", *astuple(errors))
    return predictions


@scratch_scope()
def recommend_movies(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    cutoff_epoch: int = CUTOFF_EPOCH,
    places: int = 10,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Recommend unrated movies to each user with item-based collaborative filtering and save the results.

    Only ratings before ``cutoff_epoch`` are used, leaving later ones for evaluation. Each rated movie contributes
    at most ``neighbours`` candidates.
    """
    train_ratings, _ = split_by_time(
        filter_user_ratings(open_inputs(spark, source).ratings), cutoff_epoch
    )
    return write_table(
        recommend(train_ratings, places, neighbours),
        resolve_output_path(spark, output_dir, "recommendations"),
    )


def tag_effect_model(
    spark: SparkSession,
    source: Source,
    *,
    min_count: int = MIN_COUNT,
    penalty: float = 10,
) -> DataFrame:
    """Separate the effects of co-occurring tags using ridge regression of mean movie ratings on tags.

    A tag's ``weight`` is in rating points, relative to the average movie.
    """
    inputs = open_inputs(spark, source)
    return fit_tag_effects(
        filter_finite_ratings(inputs.ratings),
        filter_valid_tags(inputs.tags),
        min_count,
        penalty,
    )


def predict_genre_from_tags(
    spark: SparkSession, source: Source, *, hold_out_every: int = 5
) -> DataFrame:
    """Predict missing primary genres from movie tags with a naive Bayes classifier.

    Movies whose id is a multiple of ``hold_out_every`` are held out from training and also scored, for evaluation.
    """
    inputs = open_inputs(spark, source)
    tags = filter_valid_tags(inputs.tags)
    labels = primary_genres(inputs.movies).withColumnRenamed("genre", "known_genre")
    movies = materialize(
        tags.select("movie_id").distinct().join(labels, "movie_id", "left")
    )
    features = materialize(normalize_tags(tags))
    is_training = F.col("known_genre").isNotNull() & (
        F.col("movie_id") % hold_out_every != 0
    )
    model = GenreModel.fit(movies.filter(is_training), features)
    predictions, accuracy = model.evaluate(movies.filter(~is_training), features)
    log.info(
        "Accuracy on %d held-out movies: model %s, commonest genre %s",
        *astuple(accuracy),
    )
    return predictions


def user_taste_segments(
    spark: SparkSession, source: Source, *, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster users with k-means on the genre distribution of the movies they rated.

    ``distance`` is the distance from a user to the centroid of their ``segment``.
    """
    inputs = open_inputs(spark, source)
    user_movies = materialize(
        get_user_movie_pairs(
            spread(inputs.ratings, inputs.ratings.count(), "user_id", "movie_id")
        )
    )
    return taste_segments(
        count_user_movies_per_genre(user_movies, movie_genres(inputs.movies)),
        segments,
        seed,
    )


def learn_tag_themes(
    spark: SparkSession,
    source: Source,
    *,
    themes: int = 12,
    seed: int = 0,
    passes: int = NUM_ITERATIONS,
) -> DataFrame:
    """Fit a topic model on tags and return the theme weights of each tagged movie.

    A movie's weights sum to 1. ``theme_tags`` labels a theme with its most probable tags. ``passes`` is the number of
    iterations, each of which scans every (movie, tag) pair.
    """
    return fit_theme_mixtures(
        normalize_tags(filter_valid_tags(open_inputs(spark, source).tags)),
        themes,
        seed,
        passes,
    )
