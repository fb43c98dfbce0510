import random

import pytest
from pyspark.sql import functions as F

from reeltally.operators import bipartite
from reeltally.operators.bipartite import BipartiteGraph
from tests.support import assert_same_rows, create_df, collect_rows

LINK_SCHEMA = "user_id bigint, movie_id bigint"


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"]
)
def test_send_joins_values_to_edges_and_spreads_hot_keys_across_partitions(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(bipartite, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(bipartite, "MIN_LINKS_PER_TASK", 10)
    edges = [edge for i in range(1, 300) for edge in ((0, i), (i, 0), (i, i))]
    values_df = spark.range(299).select(
        F.col("id").alias("movie_id"), (F.col("id") * 2).alias("value")
    )
    with BipartiteGraph(
        create_df(spark, LINK_SCHEMA, edges), "user_id", "movie_id"
    ) as graph:
        messages = graph.send(values_df, "movie_id").select(
            "user_id", "movie_id", "value", F.spark_partition_id()
        )
        messages = collect_rows(messages)
    assert_same_rows(
        [row[:3] for row in messages],
        [(user, movie, movie * 2) for user, movie in edges if movie < 299],
    )
    assert len({partition_id for user, *_, partition_id in messages if user == 0}) > 2
    assert (
        len({partition_id for _, movie, _, partition_id in messages if movie == 0}) > 2
    )
