"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

Features are integer bin indices below ``NUM_BINS``. Rows with identical features are pre-aggregated. Each tree level
then needs one aggregation over those rows, producing a gradient histogram whose size is bounded by the hyperparameters.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.staging import StagedTable

NUM_BINS = 256
NUM_TREES = 10
MAX_DEPTH = 3
LEARNING_RATE = 0.6

_L2_PENALTY = 1.0
_MIN_GAIN = 1.0
_MAX_STEP = 4.0
_ROWS_PER_TASK = 200_000


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node ``n`` routes a row to ``2n`` if feature <= threshold, else to ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaf_sql(self, node: int = 1) -> str:
        return self._branch(node, self.leaf_sql) if node in self.splits else str(node)

    def value_sql(self, node: int = 1) -> str:
        return (
            self._branch(node, self.value_sql)
            if node in self.splits
            else f"{self.values[node]:.6f}D"
        )

    def _branch(self, node: int, child_sql: Callable[[int], str]) -> str:
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold}, {child_sql(2 * node)}, {child_sql(2 * node + 1)})"


@dataclass
class BoostedTrees:
    base_margin: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        trees: int = NUM_TREES,
        depth: int = MAX_DEPTH,
    ) -> BoostedTrees:
        """Minimise the logistic loss of a boolean ``label``, stopping early if no split reaches the minimum gain."""
        counts_df = train_df.groupBy(*features).agg(
            F.count("*").alias("rows"), F.count_if(label).alias("positives")
        )
        table = StagedTable(
            counts_df, total=F.sum("rows"), positives=F.sum("positives")
        )
        total = table.metrics["total"] or 0
        positives = table.metrics["positives"] or 0
        model = cls(math.log((positives + 0.5) / (total - positives + 0.5)), [])
        df = table.rows.coalesce(table.count // _ROWS_PER_TASK + 1)
        while (
            len(model.trees) < trees
            and (tree := _grow_tree(df, features, model.probability(), depth)).splits
        ):
            model.trees.append(tree)
        table.discard()
        return model

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        margin = " + ".join(
            [f"{self.base_margin:.6f}D", *(tree.value_sql() for tree in self.trees)]
        )
        return 1 / (1 + F.exp(-F.expr(margin)))


def _grow_tree(
    df: DataFrame, features: Sequence[str], probability: Column, depth: int
) -> Tree:
    prob_col = F.col("chance")
    residuals_df = df.withColumn("chance", probability).select(
        *features,
        (F.col("positives") - F.col("rows") * prob_col).alias("gradient"),
        (F.col("rows") * prob_col * (1 - prob_col)).alias("curvature"),
    )
    feature_bins = F.posexplode(F.array(*features)).alias("feature", "level")
    tree, frontier = Tree(), [1]
    while frontier and frontier[0] < 2**depth:
        frontier_df = residuals_df.withColumn("node", F.expr(tree.leaf_sql())).filter(
            F.col("node").isin(frontier)
        )
        sums_df = (
            frontier_df.select("*", feature_bins)
            .groupBy("node", "feature", "level")
            .sum("gradient", "curvature")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature, *bin_stats in sorted(sums_df.collect()):
            histograms[node][features[feature]].append(bin_stats)

        frontier = []
        for node, by_feature in histograms.items():
            candidates = (
                candidate
                for feature, bins in by_feature.items()
                for candidate in _candidate_splits(feature, bins)
            )
            gain, split, leaf_values = max(
                candidates,
                key=lambda candidate: candidate[0],
                default=(0.0, None, None),
            )
            if gain >= _MIN_GAIN:
                tree.splits[node] = split
                tree.values[2 * node], tree.values[2 * node + 1] = leaf_values
                frontier += [2 * node, 2 * node + 1]
    return tree


def _candidate_splits(
    feature: str, bins: list[list]
) -> Iterable[tuple[float, tuple[str, int], list[float]]]:
    """Yield the gain, split and two leaf values for each boundary between sorted (index, gradient, hessian) bins."""
    total_gradient, total_hessian = (
        sum(bin_stats[i] for bin_stats in bins) for i in (1, 2)
    )
    left_gradient = left_hessian = 0.0
    for (bin_index, gradient, hessian), (next_bin_index, _, _) in pairwise(bins):
        left_gradient = left_gradient + gradient
        left_hessian = left_hessian + hessian
        children = (
            (left_gradient, left_hessian),
            (total_gradient - left_gradient, total_hessian - left_hessian),
        )
        gain = sum(
            g * g / (h + _L2_PENALTY) for g, h in children
        ) - total_gradient**2 / (total_hessian + _L2_PENALTY)
        leaf_values = [
            LEARNING_RATE * max(-_MAX_STEP, min(g / (h + _L2_PENALTY), _MAX_STEP))
            for g, h in children
        ]
        # Round the gain so that floating-point summation order does not break ties between splits.
        yield float(f"{gain:.9g}"), (
            feature,
            (bin_index + next_bin_index) // 2,
        ), leaf_values
