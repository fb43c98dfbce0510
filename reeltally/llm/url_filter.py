"""Allowing or blocking URLs, by rules and else by boosted trees on their spelling. Only built-in functions are used.

The trees see lengths, depths, the shares of digits, entropy and parameter counts, and how often the host's suffixes
are blocked among the labelled URLs. A URL's suffix statistics leave out its own fold of those, so that the trees
learn how far such statistics carry over to URLs that they have not seen.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.boosting import NUM_BINS, BoostedTrees
from reeltally.llm.staging import StagedTable
from reeltally.llm.urls import host_of, path_of, query_of

ALLOW, BLOCK = "allow", "block"
THRESHOLD = 0.5
SUFFIX_LABELS = (1, 2, 3)

_NUM_FOLDS = 5


class Rule(NamedTuple):
    """Fits the ``host`` and its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def match_rule(url: Column, rules: Iterable[Rule]) -> Column:
    """A struct of the ``name`` and ``verdict`` of the longest rule that fits, or null. A tie goes to blocking."""
    host = F.concat(F.lit("."), host_of(url))
    path = path_of(url)
    cases = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


class UrlFilter:
    """Trained on all rows of ``url`` and boolean ``blocked``, except those with a null. Without any, it allows all."""

    def __init__(self, labelled: DataFrame) -> None:
        examples = StagedTable(
            labelled.select("url", "blocked").dropna(), blocked=F.count_if("blocked")
        )
        self._blocked_share = examples.metrics["blocked"] / max(examples.count, 1)
        self._suffixes = StagedTable(_suffix_statistics(examples.rows))
        described, features = self._with_features(examples.rows)
        self.model = BoostedTrees.fit(described, features, "blocked")
        examples.discard()

    def judge(
        self, pages: DataFrame, rules: Iterable[Rule] = (), threshold: float = THRESHOLD
    ) -> DataFrame:
        """For each row, ``page_id``, ``host``, ``path``, the fitting ``rule``, ``verdict`` and ``block_score``.

        Without a rule, a URL is blocked if its score exceeds the threshold. A null URL counts as empty, and one
        without ``://`` has an empty host and path. URLs of any length are read whole, repeated rows are repeated,
        other columns are ignored, and an empty table gives an empty result.
        """
        described, _ = self._with_features(
            pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
        )
        rule = match_rule(F.col("url"), rules)
        score = self.model.probability()
        scored = described.select(
            "page_id", "host", "path", rule.alias("rule"), score.alias("block_score")
        )
        verdict = F.coalesce(
            "rule.verdict",
            F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW),
        )
        rule_name = F.col("rule.name").alias("rule")
        return scored.select(
            "page_id",
            "host",
            "path",
            rule_name,
            verdict.alias("verdict"),
            "block_score",
        )

    def _with_features(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """The rows with their features, and the names of those."""
        url = F.col("url")
        rows = rows.withColumns(
            {"host": host_of(url), "path": path_of(url), "query": query_of(url)}
        )
        features = _lexical_features(url, F.col("host"), F.col("path"), F.col("query"))
        for labels in SUFFIX_LABELS:
            key, seen, blocked = (
                f"{name}_{labels}" for name in ("key", "seen", "blocked")
            )
            keyed = rows.withColumn(
                key, F.xxhash64(_hash_suffix(F.col("host"), labels), _assign_fold(url))
            )
            rows = keyed.join(
                self._suffixes.lookup.toDF(key, seen, blocked), key, "left"
            )
            rate = (F.zeroifnull(blocked) + self._blocked_share) / (
                F.zeroifnull(seen) + 1
            )
            features |= {
                f"suffix_rate_{labels}": _bin_fraction(rate),
                f"suffix_count_{labels}": _bin_count(F.zeroifnull(seen)),
            }
        return rows.withColumns(features), list(features)


def entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters, in bits."""
    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    shares = F.transform(
        characters, lambda one: 1 - F.length(F.replace(text, one)) / F.length(text)
    )
    return F.aggregate(
        shares, F.lit(0.0), lambda bits, share: bits - share * F.log2(share)
    )


def _lexical_features(
    url: Column, host: Column, path: Column, query: Column
) -> dict[str, Column]:
    def occurrences(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return occurrences(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": _bin_count(F.length(url)),
        "host_length": _bin_count(F.length(host)),
        "path_length": _bin_count(F.length(path)),
        "host_depth": _bin_count(occurrences(host, "[^.]+")),
        "path_depth": _bin_count(occurrences(path, "[^/]+")),
        "host_hyphens": _bin_count(occurrences(host, "-")),
        "parameters": _bin_count(occurrences(query, "[^&;]+")),
        "extension_length": _bin_count(
            F.length(F.regexp_extract(path, r"\.([A-Za-z0-9]++)\z", 1))
        ),
        "url_digit_ratio": _bin_fraction(digit_ratio(url)),
        "host_digit_ratio": _bin_fraction(digit_ratio(host)),
        "url_entropy": _bin_fraction(entropy(url) / 8),
        "host_entropy": _bin_fraction(entropy(host) / 8),
    }


def _bin_count(count: Column) -> Column:
    """A count as a level, with eight levels for each doubling."""
    return F.least(F.floor(8 * F.log2(count + 1)), F.lit(NUM_BINS - 1)).cast("int")


def _bin_fraction(fraction: Column) -> Column:
    """A fraction as a level, in percent."""
    return F.least(F.floor(100 * fraction), F.lit(NUM_BINS - 1)).cast("int")


def _hash_suffix(host: Column, labels: int) -> Column:
    return F.xxhash64(F.lit(labels), F.substring_index(host, ".", -labels))


def _assign_fold(url: Column) -> Column:
    return F.pmod(F.hash(url), F.lit(_NUM_FOLDS))


def _suffix_statistics(examples: DataFrame) -> DataFrame:
    """For the ``key`` of each suffix and fold, the URLs ``seen`` and ``blocked`` in the other folds."""
    suffixes = F.array(
        *(_hash_suffix(host_of(F.col("url")), labels) for labels in SUFFIX_LABELS)
    )
    other_folds = F.array_remove(
        F.lit(list(range(_NUM_FOLDS))), _assign_fold(F.col("url"))
    )
    mentions = examples.withColumn("suffix", F.explode(suffixes)).withColumn(
        "fold", F.explode(other_folds)
    )
    by_key = mentions.groupBy(F.xxhash64("suffix", "fold").alias("key"))
    return by_key.agg(
        F.count("*").alias("seen"), F.count_if("blocked").alias("blocked")
    )
