"""Document-level toxicity scoring on deobfuscated text.

A few words can make a text of any length toxic, so the model is a noisy-OR: each *cue* in the text independently
makes it toxic with a learned probability. A cue is a whole word or a stem (a prefix of longer words). The first,
second and third distinct words matching a stem have separate probabilities, since one match may be harmless while
several are not. Cues are learned only from the labels, in whichever languages the labelled data covers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.deobfuscation import Deobfuscator
from reeltally.llm.labelled import sample_labels
from reeltally.llm.staging import StagedTable
from reeltally.llm.words import segment_bounds
from reeltally.operators.joins import skew_join

MAX_LABELLED = 20_000
THRESHOLD = 0.3
STEM_LENGTHS = range(3, 11)
WORDS_PER_STEM = 3

# Minimum log-likelihood gain to select a cue, measured on documents not yet explained by another cue.
MIN_GAIN = 12.0
# A cue without enough marginal gain is still selected if it has enough standalone gain, covers enough of the toxic
# documents, and does not overlap too heavily with any single selected cue.
MIN_STANDALONE_GAIN = 10.0
MIN_STANDALONE_SHARE = 0.01
MAX_OVERLAP = 0.9
# Minimum Jaccard similarity of word trigrams for two texts to count as near-duplicates.
DUPLICATE_SIMILARITY = 0.8

_NUM_DEDUP_HASHES = 4
_STEM_DISCOUNT = 0.7
_EM_STEPS = 30


class ToxicityModel:
    """A noisy-OR model fitted on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The deobfuscator's language model is trained on all documents. Cues are fitted on a deduplicated sample of at most
    ``max_labelled`` labelled documents. Null labels are skipped. If there are no toxic labels or the input is empty,
    every score is 0.
    """

    def __init__(
        self, docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> None:
        self.deobfuscator = Deobfuscator(docs)
        labelled = docs.select("doc_id", "text").join(
            sample_labels(docs, labels, "toxic", max_labelled), "doc_id"
        )
        texts = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        deobfuscated = texts.select(
            "label", self.deobfuscator.restore(F.col("text")).alias("text")
        )
        sample = _deduplicate_sample(deobfuscated)

        candidates = _find_candidate_cues(sample)
        cue_counts, is_toxic = _count_cues(sample.rows, candidates)
        sample.discard()
        selected = _select_cues(candidates, cue_counts, is_toxic)
        self.base_rate, weights = _fit_noisy_or(cue_counts.of(selected), is_toxic)
        # A trailing space marks a whole-word cue, which uses only its first weight.
        self.cues: dict[str, np.ndarray] = dict(
            zip((candidates[cue] for cue in selected), weights, strict=True)
        )

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text. Null or empty text gets the base rate."""
        cues, base_rate = list(self.cues), self.base_rate
        inhibition_probs = [np.cumprod(1 - weights) for weights in self.cues.values()]

        @F.arrow_udf("double")
        def noisy_or(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            find_cues = _make_cue_finder(cues)
            for texts in batches:
                matches = (find_cues(text.as_py()) for text in texts)
                clean_probs = np.array(
                    [
                        math.prod(inhibition_probs[cue][n - 1] for cue, n in pairs)
                        for pairs in matches
                    ]
                )
                yield pa.array(1 - (1 - base_rate) * clean_probs)

        return noisy_or(self.deobfuscator.restore(text))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns and duplicate rows."""
    return docs.filter(ToxicityModel(docs, labels).score(F.col("text")) < threshold)


def _deduplicate_sample(sample: DataFrame) -> StagedTable:
    """Drop near-duplicates within each label, so rare words in heavily duplicated text are not mistaken for cues.

    Texts are bucketed by MinHash. Sharing a bucket only makes them candidates: a text is dropped if Jaccard
    similarity confirms it is a near-duplicate of the representative (lowest key) of one of its buckets.
    """

    def minhash(seed: int) -> Column:
        return F.array_min(
            F.transform(
                "phrases", lambda trigram: F.xxhash64(trigram, "label", F.lit(seed))
            )
        )

    buckets = F.array(*map(minhash, range(_NUM_DEDUP_HASHES))).alias("families")
    key = F.xxhash64("label", "text").alias("key")
    texts = StagedTable(
        _with_trigram_hashes(sample.distinct()).select(key, "label", "text", buckets)
    )
    members = texts.rows.select("key", F.explode("families").alias("family"))
    min_keys = members.groupBy("family").agg(F.min("key").alias("first"))
    candidates = StagedTable(
        members.join(F.broadcast(min_keys), "family")
        .filter("key != first")
        .drop("family")
        .distinct()
    )

    trigrams = _with_trigram_hashes(texts.rows.join(candidates.lookup, "key")).select(
        "key", "first", F.col("phrases").alias("own")
    )
    originals = texts.rows.select(F.col("key").alias("first"), "text").join(
        candidates.lookup, "first", "left_semi"
    )
    pairs = skew_join(
        trigrams, _with_trigram_hashes(originals).select("first", "phrases"), "first"
    )
    similarity = F.size(F.array_intersect("own", "phrases")) / F.size(
        F.array_union("own", "phrases")
    )
    duplicates = F.broadcast(
        pairs.filter(similarity >= DUPLICATE_SIMILARITY).select("key")
    )
    deduped = StagedTable(
        texts.rows.join(duplicates, "key", "left_anti").select("label", "text"),
        toxic=F.count_if("label"),
    )
    texts.discard()
    candidates.discard()
    return deduped


def _with_trigram_hashes(texts: DataFrame) -> DataFrame:
    """Add ``phrases``, an array with the hash of the trigram starting at each word."""
    words = F.col("words")
    hashes = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return texts.withColumn("words", F.split("text", " ")).withColumn("phrases", hashes)


def _find_candidate_cues(sample: StagedTable) -> list[str]:
    """Return words and stems that occur in multiple toxic documents with lift above 1, strongest first."""
    tokenized = sample.rows.withColumn(
        "words", F.array_distinct(F.array_remove(F.split("text", " "), ""))
    )
    words = F.transform("words", lambda word: F.concat(word, F.lit(" ")))

    def stems(length: int) -> Column:
        return F.transform(
            F.filter("words", lambda word: F.length(word) > length),
            lambda word: word.substr(1, length),
        )

    cues = tokenized.select(
        "label",
        F.explode(F.array_distinct(F.concat(words, *map(stems, STEM_LENGTHS)))).alias(
            "cue"
        ),
    )
    counts = cues.groupBy("cue").agg(
        F.count_if("label").alias("toxic"), F.count("*").alias("seen")
    )
    lift = (
        F.col("toxic") / F.col("seen") * sample.count / max(sample.metrics["toxic"], 1)
    )
    candidates = counts.filter((F.col("toxic") > 1) & (lift > 1))
    ordered = candidates.orderBy(F.desc(F.col("toxic") * F.log(lift) ** 2), "cue")
    return ordered.select("cue").toArrow()["cue"].to_pylist()


def _make_cue_finder(cues: Sequence[str]) -> Callable[[str], list[tuple[int, int]]]:
    """Build a matcher that returns (cue index, distinct word count) pairs for a deobfuscated text.

    Counts are capped at ``WORDS_PER_STEM``.
    """
    if not cues:
        return lambda text: []
    automaton = ahocorasick.Automaton()
    for index, cue in enumerate(cues):
        automaton.add_word(f" {cue}", index)
    automaton.make_automaton()

    def find_cues(text: str) -> list[tuple[int, int]]:
        padded = f" {text} "
        suffixes = {
            (cue, padded[end : padded.index(" ", end)])
            for end, cue in automaton.iter(padded)
        }
        # A one-character suffix is just the stem's last character. Skip it, since stems only match longer words.
        counts = Counter(cue for cue, suffix in suffixes if len(suffix) != 1)
        return sorted(
            (cue, min(count, WORDS_PER_STEM)) for cue, count in counts.items()
        )

    return find_cues


@dataclass(frozen=True)
class _SparseCueCounts:
    """A sparse document-by-cue count matrix in CSR format.

    Document ``i`` contains ``cues[bounds[i]:bounds[i + 1]]``, with match counts in the same slice of ``words``.
    """

    cue_count: int
    cues: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    def of(self, cues: Sequence[int]) -> np.ndarray:
        """Return a dense cue-by-document matrix of matching word counts for the given cues."""
        counts = np.zeros((len(cues), len(self.bounds) - 1), np.uint8)
        for row, cue in zip(counts, cues, strict=True):
            indices = np.flatnonzero(self.cues == cue)
            row[np.searchsorted(self.bounds, indices, "right") - 1] = self.words[
                indices
            ]
        return counts

    def tally(self, doc_mask: np.ndarray) -> np.ndarray:
        """For each cue, count the selected documents with at least one matching word, at least two, and so on."""
        histogram = np.zeros((WORDS_PER_STEM, self.cue_count), np.int64)
        for doc_index in np.flatnonzero(doc_mask):
            doc_slice = slice(self.bounds[doc_index], self.bounds[doc_index + 1])
            histogram[self.words[doc_slice] - 1, self.cues[doc_slice]] += 1
        return histogram[::-1].cumsum(axis=0)[::-1]


def _count_cues(
    sample: DataFrame, cues: Sequence[str]
) -> tuple[_SparseCueCounts, np.ndarray]:
    """Return the cue counts and labels of the sampled documents."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_cues = _make_cue_finder(cues)
        for batch in batches:
            matches = [
                np.array(find_cues(text.as_py()), np.int32).reshape(-1, 2)
                for text in batch["text"]
            ]
            cue_ids = pa.array([pairs[:, 0] for pairs in matches], pa.list_(pa.int32()))
            word_counts = pa.array(
                [pairs[:, 1].astype(np.int8) for pairs in matches], pa.list_(pa.int8())
            )
            yield pa.record_batch(
                {"label": batch["label"], "cues": cue_ids, "words": word_counts}
            )

    table = sample.mapInArrow(
        count_matches, "label boolean, cues array<int>, words array<tinyint>"
    ).toArrow()
    cue_ids, word_counts = (table[name].combine_chunks() for name in ("cues", "words"))
    bounds = segment_bounds(cue_ids.value_lengths())
    cue_counts = _SparseCueCounts(
        len(cues),
        cue_ids.flatten().to_numpy(),
        word_counts.flatten().to_numpy(),
        bounds,
    )
    return cue_counts, table["label"].to_numpy()


def _log_likelihood_gains(
    toxic: np.ndarray, clean: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain from splitting off each subset, given its toxic and clean document counts.

    The gain is 0 unless the subset's toxic rate exceeds the overall rate.
    """

    def log_lik(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(toxic + clean, 1))
            for count in (toxic, clean)
        )

    total_toxic = is_toxic.sum()
    total_clean = (~is_toxic).sum()
    gains = (
        log_lik(toxic, clean)
        + log_lik(total_toxic - toxic, total_clean - clean)
        - log_lik(total_toxic, total_clean)
    )
    return np.where(toxic * total_clean > clean * total_toxic, gains, 0.0)


def _select_cues(
    cues: Sequence[str], cue_counts: _SparseCueCounts, is_toxic: np.ndarray
) -> list[int]:
    """Greedily select cues that explain the toxic documents, then add those meeting the standalone thresholds."""
    if not cues:
        return []
    discount = np.array([1.0 if cue.endswith(" ") else _STEM_DISCOUNT for cue in cues])
    lengths = np.array([len(cue) for cue in cues])
    selected = []
    unexplained = np.ones(len(is_toxic), bool)

    def rank_candidates(gains: np.ndarray, min_gain: float) -> list[int]:
        eligible = np.setdiff1d(np.flatnonzero(gains >= min_gain), selected)
        return eligible[
            np.lexsort((-lengths[eligible], -gains[eligible] * discount[eligible]))
        ].tolist()

    toxic = cue_counts.tally(is_toxic)
    clean = cue_counts.tally(~is_toxic)
    standalone_gains = gains = _log_likelihood_gains(toxic, clean, is_toxic)
    while candidates := rank_candidates(gains.sum(axis=0), MIN_GAIN):
        selected.append(best := candidates[0])
        explained = unexplained & (cue_counts.of([best])[0] > gains[:, best].argmax())
        unexplained &= ~explained
        toxic -= cue_counts.tally(explained & is_toxic)
        clean -= cue_counts.tally(explained & ~is_toxic)
        gains = _log_likelihood_gains(toxic, clean, is_toxic[unexplained])

    covered = cue_counts.of(selected)[:, is_toxic] > 0
    for cue in rank_candidates(standalone_gains[0], MIN_STANDALONE_GAIN):
        has_cue = cue_counts.of([cue])[0, is_toxic] > 0
        if (
            has_cue.mean() >= MIN_STANDALONE_SHARE
            and covered[:, has_cue].mean(axis=1).max(initial=0) < MAX_OVERLAP
        ):
            selected.append(cue)
            covered = np.vstack([covered, has_cue])
    return selected


def _fit_noisy_or(
    cue_counts: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the base rate and each cue's per-match weights by expectation maximisation.

    The base rate is modelled as a feature present in every document. Each weight is capped at its feature's toxic
    rate, smoothed with one extra clean document.
    """
    features = np.vstack(
        [np.ones(len(is_toxic), bool), *(cue_counts > n for n in range(WORDS_PER_STEM))]
    )
    doc_counts = features.sum(axis=1)
    toxic_features = features[:, is_toxic].astype(float)
    weights = max_weights = toxic_features.sum(axis=1) / (doc_counts + 1)
    for _ in range(_EM_STEPS):
        toxic_probs = -np.expm1(np.log1p(-weights) @ toxic_features)
        weights = np.minimum(
            weights * (toxic_features @ (1 / toxic_probs)) / np.maximum(doc_counts, 1),
            max_weights,
        )
    # Round away floating-point differences caused by summation order.
    weights = weights.round(9)
    return float(weights[0]), weights[1:].reshape(WORDS_PER_STEM, len(cue_counts)).T
