"""Ridge regression of movies' mean ratings on their tags.

The tag vocabulary is unbounded, so the weights are stored in a table instead of a broadcast vector. The solver is
conjugate gradient with a diagonal preconditioner, and each matrix-vector product takes two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.bipartite import BipartiteGraph
from reeltally.operators.joins import skew_join
from reeltally.operators.totals import (
    aggregate_ratings,
    sum_columns,
    filter_by_rating_count,
    with_mean,
)
from reeltally.sources.scratch import ScratchTable, materialize


def fit_tag_effects(
    ratings: DataFrame,
    tags: DataFrame,
    min_count: int,
    penalty: float,
    tolerance: float = 0.002,
) -> DataFrame:
    """Fit a ``weight`` for each tag on more than ``min_count`` movies that have more than ``min_count`` ratings.

    The loss is the squared error of each movie's centred mean plus ``penalty`` times the squared weights. The
    solver stops once the loss is guaranteed to be within a relative ``tolerance`` of its minimum.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be positive.")
    movies = ScratchTable(
        with_mean(
            filter_by_rating_count(aggregate_ratings(ratings, "movie_id"), min_count)
        ),
        centre=F.avg("avg_rating"),
        loss=F.var_pop("avg_rating") * F.count("*"),
    )
    targets = movies.rows.select(
        "movie_id",
        (F.col("avg_rating") - F.lit(movies.metrics["centre"])).alias("target"),
    )
    tagged = materialize(
        skew_join(tags.select("tag", "movie_id").distinct(), targets, "movie_id")
    )
    features = materialize(
        tagged.groupBy("tag")
        .agg(F.count("*").alias("movie_count"), F.sum("target").alias("residual"))
        .filter(F.col("movie_count") > min_count)
    )
    design_matrix = materialize(
        skew_join(tagged.select("tag", "movie_id"), features, "tag", "left_semi")
    )
    with BipartiteGraph(design_matrix, "tag", "movie_id") as graph:
        return _solve(
            graph, features, movies.metrics["loss"] or 0.0, penalty, tolerance
        )


def _solve(
    graph: BipartiteGraph,
    features: DataFrame,
    loss: float,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    diagonal = F.col("movie_count") + penalty
    # Every aggregate that an iteration needs is collected while its state is written.
    metrics = {
        "room": F.zeroifnull(F.sum(residual * residual)) / penalty,
        "curvature": F.sum(direction * product),
        "norm": F.sum(residual * residual / diagonal),
        "cross": F.sum(residual * product / diagonal),
        "product_norm": F.sum(product * product / diagonal),
    }

    def with_product(state: DataFrame) -> DataFrame:
        aggs = sum_columns("change")
        by_movie = (
            graph.send(state.select("tag", direction.alias("change")), "tag")
            .groupBy("movie_id")
            .agg(*aggs)
        )
        by_tag = graph.send(by_movie, "movie_id").groupBy("tag").agg(*aggs)
        return (
            state.join(by_tag, "tag")
            .withColumn("product", F.col("change") + penalty * direction)
            .drop("change")
        )

    initial_state = features.withColumns(
        {"weight": F.lit(0.0), "direction": residual / diagonal}
    )
    table = ScratchTable(with_product(initial_state), **metrics)
    # The "room" metric is an upper bound on how much the loss can still decrease.
    while loss > 0 and table.metrics["room"] > tolerance * max(
        loss - table.metrics["room"], 0.0
    ):
        norm = table.metrics["norm"]
        step = norm / table.metrics["curvature"]
        next_norm = (
            norm
            - 2 * step * table.metrics["cross"]
            + step**2 * table.metrics["product_norm"]
        )
        loss -= step * norm
        state = (
            table.rows.withColumn("weight", F.col("weight") + step * direction)
            .withColumn("residual", residual - step * product)
            .withColumn("direction", residual / diagonal + next_norm / norm * direction)
        )
        table = table.replace(with_product(state), **metrics)
    return table.rows.select("tag", "movie_count", "weight")
