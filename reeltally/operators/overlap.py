"""Exact co-occurrence counts between items: movies that share raters, or tags that share movies.

Each holder (a rater or a tagged movie) contributes one to every pair of its items. Skew is handled without
dropping any links:

* A pair with at least ``min_common`` holders must have one outside the ``min_common - 1`` highest-degree holders.
  Those are therefore excluded from pair generation and added back to the counts through a per-item bitmask.
  Items with too few holders are also excluded.
* A low-degree holder's items fit in one bounded array, whose pairs are counted in the task that collects it.
* A high-degree holder's items are hashed into blocks of that size. Block pairs are partitioned by holder and
  block, so even a single holder's work is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import round_score
from reeltally.operators.joins import skew_join
from reeltally.operators.ranking import top_n_per_group
from reeltally.sources.scratch import ScratchTable, materialize

ITEMS_PER_BLOCK = 256
PAIRS_PER_TASK = 20_000_000
MIN_COMMON_USERS = 3

_MASK_BITS = 62
_MAX_TASKS = 200_000


def count_cooccurrences(
    links: DataFrame,
    item_col: str,
    holder_col: str,
    min_common: int,
    *,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return item pairs that share at least ``min_common`` holders, with the shared count in ``common``.

    ``links`` must be distinct, non-null and cheap to scan repeatedly. Each pair appears once, as structs ``a`` and
    ``b`` with ``a.item < b.item``. Each struct's ``size`` is the item's holder count.
    """
    links = links.select(
        F.col(item_col).alias("item"), F.col(holder_col).alias("holder")
    )
    degrees = ScratchTable(
        links.groupBy("holder").count(), pairs=F.sum(F.pow("count", 2))
    )
    top_holders = degrees.rows.orderBy(F.desc("count"), "holder").take(
        min(min_common - 1, _MASK_BITS)
    )
    holder_bits = (
        F.when(F.col("holder") == row["holder"], 1 << bit)
        for bit, row in enumerate(top_holders)
    )
    flagged = links.withColumn("bit", F.coalesce(*holder_bits, F.lit(0)).cast("bigint"))
    item_stats = flagged.groupBy("item").agg(
        F.count("*").alias("size"), F.bit_or("bit").alias("mask")
    )
    items = materialize(item_stats.filter(F.col("size") >= min_common))
    members = skew_join(flagged.filter(F.col("bit") == 0), items, "item").withColumn(
        "member", F.struct("item", "mask")
    )

    pair_count = (degrees.metrics["pairs"] or 0) - sum(
        row["count"] ** 2 for row in top_holders
    )
    shuffle_partitions = int(
        links.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tasks = max(
        shuffle_partitions, min(int(pair_count / 2 / PAIRS_PER_TASK), _MAX_TASKS)
    )
    pairs = _count_pairs(
        build_block_pairs(members, degrees.rows, items_per_block, tasks)
    ).filter(F.col("common") >= min_common)
    for side in ("a", "b"):
        item_sizes = items.select(
            F.col("item").alias(f"{side}_item"), F.struct("item", "size").alias(side)
        )
        pairs = skew_join(pairs, item_sizes, f"{side}_item")
    return pairs.select("a", "b", "common")


def build_block_pairs(
    members: DataFrame, degrees: DataFrame, items_per_block: int, tasks: int
) -> DataFrame:
    """Return one row per ``holder`` and block pair, with the member arrays ``left`` and ``right``.

    ``is_square`` marks a block paired with itself.
    """
    num_blocks = F.ceil(F.col("count") / items_per_block).alias("blocks")
    high_degree_holders = materialize(
        degrees.filter(F.col("count") > items_per_block).select("holder", num_blocks)
    )
    with_blocks = skew_join(members, high_degree_holders, "holder", "left").withColumn(
        "block", F.pmod(F.xxhash64("member"), "blocks")
    )

    def collect_blocks(df: DataFrame) -> DataFrame:
        grouped = df.repartition(tasks, "holder", "block").groupBy(
            "holder", "block", "blocks"
        )
        return grouped.agg(F.collect_list("member").alias("list"))

    low_degree_pairs = collect_blocks(with_blocks.filter(F.isnull("blocks"))).select(
        "holder", F.lit(True), "list", "list"
    )
    replicated = collect_blocks(with_blocks.filter(F.isnotnull("blocks"))).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pair_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    member_arrays = (
        F.first(F.when(F.col("block") == F.col(side), F.col("list")), True).alias(
            f"{side}_list"
        )
        for side in pair_keys
    )
    block_pairs = (
        replicated.withColumns(pair_keys)
        .repartition(tasks, "holder", *pair_keys)
        .groupBy("holder", *pair_keys)
        .agg(*member_arrays)
    )
    high_degree_pairs = block_pairs.select(
        "holder", F.col("low") == F.col("high"), "low_list", "high_list"
    )
    output_cols = ("holder", "is_square", "left", "right")
    return low_degree_pairs.toDF(*output_cols).union(
        high_degree_pairs.toDF(*output_cols)
    )


def find_similar_movies(
    links: DataFrame, places: int, min_common: int = MIN_COMMON_USERS
) -> DataFrame:
    """Return each movie's top ``places`` neighbours by cosine similarity, given distinct user-movie pairs."""
    pairs = count_cooccurrences(links, "movie_id", "user_id", min_common)
    similarity = F.col("common") / F.sqrt(
        F.col("a.size").cast("double") * F.col("b.size")
    )
    directed_pairs = pairs.select(
        explode_symmetric_pair(F.col("a.item"), F.col("b.item")),
        F.col("common").alias("common_users"),
        similarity.alias("similarity"),
    )
    ranked = top_n_per_group(
        directed_pairs,
        ["movie_id"],
        [round_score("similarity").desc(), "similar_id"],
        places,
    )
    return ranked.select(
        "movie_id", "place", "similar_id", "common_users", "similarity"
    )


def explode_symmetric_pair(first: Column, second: Column) -> Column:
    """Explode a movie pair into two rows of ``movie_id`` and ``similar_id``, one per direction."""
    directions = ((first, second), (second, first))
    return F.inline(
        F.array(
            *(
                F.struct(src.alias("movie_id"), dst.alias("similar_id"))
                for src, dst in directions
            )
        )
    )


def _count_pairs(block_pairs: DataFrame) -> DataFrame:
    left_item = F.col("one.item")
    right_item = F.col("other.item")
    shared_top_holder_count = F.bit_count(
        F.col("one.mask").bitwiseAND(F.col("other.mask"))
    ).alias("masked")
    return (
        block_pairs.withColumn("one", F.explode("left"))
        .withColumn("other", F.explode("right"))
        .filter(~F.col("is_square") | (left_item < right_item))
        .groupBy(
            F.least(left_item, right_item).alias("a_item"),
            F.greatest(left_item, right_item).alias("b_item"),
            shared_top_holder_count,
        )
        .count()
        .select("a_item", "b_item", (F.col("count") + F.col("masked")).alias("common"))
    )
