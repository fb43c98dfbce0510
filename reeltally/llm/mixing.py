"""Mixing sources to target weights, by repeating or thinning their documents. Only built-in functions are used.

A source's rate is its target over its size. Each of its documents is emitted as often as the whole part of the rate,
and once more if a hash of the document falls below the fraction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.staging import StagedTable
from reeltally.llm.words import WORD_PATTERN
from reeltally.operators.joins import skew_join
from reeltally.operators.ranking import add_global_row_number

MAX_SAMPLING_RATE = 3
NUM_SEEDS = 16

# Adds a ``weight`` to a table with one row for each ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weights by the name of the source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """The weights of ``cycle`` over and over, given to the sources in code point order, with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = add_global_row_number(
            sources.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"]
        )
        weight = F.lit([float(weight) for weight in cycle])[
            ((F.col("place") - 1) % len(cycle)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return weigh


class SourceMixture:
    """How often each document is taken, so that sources share ``scale`` times the corpus's words by their weights.

    No target exceeds ``max_rate`` times its source; what a source cannot supply is shared among the others by weight.
    A few long documents can carry a draw far from its target, so each source uses the best of ``seeds`` hash seeds.
    Reruns agree, however the rows are partitioned.

    A null source is a source like any other. A null or blank text has size 0, and a source without words is left
    out. Repeated rows each count, and share one draw, as do rows of equal source and length that have no id.
    An empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        scale: float = 1.0,
        max_rate: int = MAX_SAMPLING_RATE,
        seeds: int = NUM_SEEDS,
    ) -> None:
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        )
        self._docs = docs
        self._sizes = StagedTable(
            docs.select(
                "doc_id", "source", size.alias("size"), _sampling_key(docs).alias("lot")
            )
        ).rows
        totals = self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = StagedTable(totals, words=F.sum("source_size"))
        targets = _allocate_word_budget(
            StagedTable(weighting(sources.rows)).rows,
            scale * (sources.metrics["words"] or 0),
            max_rate,
        )
        self._sources = StagedTable(
            _with_best_seed(self._sizes, StagedTable(targets), seeds)
        )

    @property
    def sources(self) -> DataFrame:
        """``source``, ``source_size``, ``target``, ``rate`` and ``seed``."""
        return self._sources.rows

    def shares(self) -> DataFrame:
        """For each row: ``doc_id``, its ``size`` in words, the figures of its source and its number of ``copies``."""
        joined = skew_join(self._sizes, self._sources.lookup, "source")
        return joined.withColumn(
            "copies", _num_copies(F.col("lot"), F.col("rate"), F.col("seed"))
        ).drop("lot")

    def documents(self) -> DataFrame:
        """The mixed corpus: each row, with all its columns whatever their names, once for each copy."""
        docs, sources = self._docs, self._sources.lookup
        copies = _num_copies(_sampling_key(docs), sources["rate"], sources["seed"])
        joined = docs.join(sources, docs["source"].eqNullSafe(sources["source"]))
        return joined.select(F.inline(F.array_repeat(F.struct(docs["*"]), copies)))


def _sampling_key(docs: DataFrame) -> Column:
    """What a document's draw depends on."""
    return F.xxhash64(docs["doc_id"], docs["source"], F.octet_length(docs["text"]))


def _num_copies(lot: Column, rate: Column, seed: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(lot, seed), 11) / 2.0**53
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_rate: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not exhausted make up for those that are."""
    supply = F.col("source_size").cast("double") * max_rate
    weight = F.col("weight")
    level, exhausted = 0.0, -1
    while True:
        is_exhausted = weight * level > supply
        count, supplied, open_weight = sources.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, supply)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if count <= exhausted or not open_weight:
            break
        level = (budget - (supplied or 0)) / open_weight
        exhausted = count
    target = F.least(weight * level, supply)
    rate = F.zeroifnull(F.try_divide(target, F.col("source_size")))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_best_seed(sizes: DataFrame, targets: StagedTable, seeds: int) -> DataFrame:
    source = targets.rows.columns
    trials = skew_join(sizes, targets.lookup, "source").withColumn(
        "seed", F.explode(F.lit(list(range(seeds))))
    )
    taken = F.sum(
        F.col("size") * _num_copies(F.col("lot"), F.col("rate"), F.col("seed"))
    )
    misses = trials.groupBy(*source, "seed").agg(
        F.abs(taken - F.col("target")).alias("miss")
    )
    return misses.groupBy(*source).agg(
        F.min(F.struct("miss", "seed"))["seed"].alias("seed")
    )
