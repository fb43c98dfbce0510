"""Restoring words that were disguised by leetspeak (``h3ll0``), spacing (``h e l l o``) or repetition (``heeello``).

The writer is modelled as a noisy channel. Each written character has a few readings at a cost, which makes a
lattice. The Viterbi algorithm finds the path that is cheapest under those costs and a character language model,
which is counted over the whole corpus.

Most words look plain, and skip the search. A single doubled letter (``helloo``) or a gap between two words (``hel lo``)
is searched only where the model finds the text far likelier to go on without it.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.words import (
    Words,
    segment_bounds,
    chunks,
    segment_positions,
    segment_sums,
    split_words,
)

NGRAM_ORDER = 5
BEAM_WIDTH = 12
MIN_SPACED_LETTERS = 3
# A character is out of place if the one after it is this many times as common in its stead.
INSERTION_ODDS = 20

# The letters for which a character stands in leetspeak.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
SEPARATORS = " .,-_*+|/~'\N{ZERO WIDTH SPACE}\N{SOFT HYPHEN}"

# The costs of the channel, as negative natural logarithms.
SUBSTITUTION_COST = 1.0
SEPARATOR_COST = 0.7
REPETITION_COST = 1.5
SYMBOL_COST = 7.0

# N-grams are hashed into a table of this prime size, so the model is as large for any corpus. Cell 0 has the total.
_NUM_HASH_BUCKETS = 4_194_301
_HASH_BASE = 65_599
_BACKOFF_COUNT = 5.0
_UNSEEN_PROBABILITY = 1e-3
_CACHE_SIZE = 100_000

_TRAILING_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("$@"))) + "”’»…"
_LEADING_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("$@!|+"))) + "“‘«¿¡"
_NON_WORD_PATTERN = re.compile(r"[\W_]+")
_OBFUSCATION_PATTERN = re.compile(
    rf"[{re.escape(''.join(LEETSPEAK) + SEPARATORS)}]|(.)\1"
)


class Deobfuscator:
    """Counts the character n-grams of every plainly spelled word in the ``text`` of all documents."""

    def __init__(self, docs: DataFrame) -> None:
        partial = docs.select("text").mapInArrow(
            _count_ngrams, "cell bigint, count bigint"
        )
        totals = partial.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        counts = np.zeros(_NUM_HASH_BUCKETS, np.float32)
        counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        self._counts = docs.sparkSession.sparkContext.broadcast(counts)

    def restore(self, text: Column) -> Column:
        """The restored words of a whole text in lower case, without punctuation. Null gives the empty text."""
        counts = self._counts

        @F.arrow_udf("string")
        def restored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(counts.value)
            for texts in batches:
                yield pa.concat_arrays(
                    [decoder.restore_texts(texts[rows]) for rows in chunks(texts)]
                )

        return restored(text)

    def decoder(self) -> Decoder:
        """For trying single words outside a job."""
        return Decoder(self._counts.value)


class Decoder:
    """Decodes inside a task, and remembers what it has decoded."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts
        self.surprise = lru_cache(_CACHE_SIZE)(self._surprise)
        self.restore_span = lru_cache(_CACHE_SIZE)(self._restore_span)

    def restore_texts(self, texts: pa.Array) -> pa.Array:
        words = _normalize_words(texts)
        spellings = _ObfuscationDetector(words.vocabulary, self._counts)
        is_plain = spellings.is_plain()
        words = _merge_words_across_gaps(
            words,
            np.union1d(
                _gaps_between_letters(words), spellings.gaps_within_words(words)
            ),
        )
        is_suspect = pa.array(
            ~np.pad(is_plain, (0, len(words.vocabulary) - len(is_plain)))
        )
        readings = [
            self.restore_span(span)
            for span in words.vocabulary.filter(is_suspect).to_pylist()
        ]
        vocabulary = pc.replace_with_mask(
            words.vocabulary, is_suspect, pa.array(readings, pa.string())
        )
        remains = pc.binary_length(vocabulary).to_numpy()[words.codes] > 0
        bounds = segment_bounds(segment_sums(remains, words.bounds))
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, vocabulary.take(words.codes[remains])), " "
        )

    def cheapest_path(self, span: str) -> str:
        """The Viterbi search. A state is the last letters of the current word, and a path is a linked list."""
        states: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
        for readings in build_lattice(span):
            reached: dict[str, tuple[float, tuple | None]] = {}
            for context, (cost, path) in states.items():
                for output, channel_cost in readings:
                    following, model_cost = self.step(context, output)
                    total = cost + channel_cost + model_cost
                    if following not in reached or total < reached[following][0]:
                        reached[following] = (total, (output, path))
            if len(reached) > BEAM_WIDTH:
                reached = dict(
                    nsmallest(
                        BEAM_WIDTH, reached.items(), key=lambda state: state[1][0]
                    )
                )
            states = reached
        _, path = states[" "]
        outputs = []
        while path:
            output, path = path
            outputs.append(output)
        return "".join(reversed(outputs))

    def step(self, context: str, output: str) -> tuple[str, float]:
        """The next state and the language model's cost. Anything but a letter ends the word."""
        if not output:
            return context, 0.0
        if output.isalpha():
            return (context + output)[1 - NGRAM_ORDER :], self.surprise(
                context + output
            )
        return " ", 0.0 if context == " " else self.surprise(context + " ")

    def _surprise(self, ngram: str) -> float:
        """The cost of the last character after the others. Each order is smoothed with the one below."""
        probability = _UNSEEN_PROBABILITY
        for start in reversed(range(len(ngram))):
            chances = float(self._counts[_hash_ngram(ngram[start:-1])])
            seen = min(float(self._counts[_hash_ngram(ngram[start:])]), chances)
            probability = (seen + _BACKOFF_COUNT * probability) / (
                chances + _BACKOFF_COUNT
            )
        return -math.log(probability)

    def _restore_span(self, span: str) -> str:
        if span.endswith(("$$$", "@@@")):
            span = span.rstrip("$@" + _TRAILING_PUNCTUATION)
        if _OBFUSCATION_PATTERN.search(span) and any(map(str.isalpha, span)):
            span = self.cheapest_path(span)
        return _NON_WORD_PATTERN.sub(" ", span).strip()


class _ObfuscationDetector:
    """Finds what is worth a search, in a whole vocabulary at once."""

    def __init__(self, vocabulary: pa.Array, counts: np.ndarray) -> None:
        self._counts = counts
        self._is_spelled = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        self._points, lengths = _code_points(vocabulary)
        self._bounds = segment_bounds(lengths)
        self._places = segment_positions(lengths)

    def is_plain(self) -> np.ndarray:
        """Letters only, of which none is tripled or doubled out of place, and at most two are doubled."""
        points = self._points
        doubled = (points == np.roll(points, 1)) & (points != ord(" "))
        stretched = doubled & np.roll(doubled, 1)
        at = np.flatnonzero(doubled)
        stretched[at] |= self._intrudes(self._contexts(at), points[at], points[at + 1])
        stretches, doubles = (
            segment_sums(marked, self._bounds) for marked in (stretched, doubled)
        )
        return self._is_spelled & (stretches == 0) & (doubles <= 2)

    def gaps_within_words(self, words: Words) -> np.ndarray:
        """The places in ``words.codes`` after which a word seems to be broken off. Two lone letters stay apart."""
        before, after = words.codes[:-1], words.codes[1:]
        endings = self._contexts(self._bounds[1:] - 1)
        initials = self._points[self._bounds[:-1]]
        gaps = np.flatnonzero(
            self._intrudes(endings[before], ord(" "), initials[after])
        )
        letters = np.diff(self._bounds) - 1
        is_piece = self._is_spelled[before[gaps]] & (
            np.maximum(letters[before[gaps]], letters[after[gaps]]) > 1
        )
        gaps = _drop_cross_text_gaps(words, gaps[is_piece])
        # A second piece that is shorter than the model's context cannot show whether the word ends with it.
        return np.union1d(
            gaps,
            _drop_cross_text_gaps(
                words, gaps[letters[after[gaps]] < NGRAM_ORDER - 1] + 1
            ),
        )

    def _intrudes(
        self, contexts: np.ndarray, written: np.ndarray | int, following: np.ndarray
    ) -> np.ndarray:
        with_it, without_it = (
            self._counts[(contexts * _HASH_BASE + last) % _NUM_HASH_BUCKETS]
            for last in (written, following)
        )
        return without_it > INSERTION_ODDS * with_it

    def _contexts(self, at: np.ndarray) -> np.ndarray:
        """The cells of the characters before these, as far back as the model looks and the word reaches."""
        cells = np.zeros(len(at), np.int64)
        reach = self._places[at] + 1
        for back in range(NGRAM_ORDER - 1, 0, -1):
            cells = (
                (cells * _HASH_BASE + self._points.take(at - back, mode="wrap"))
                % _NUM_HASH_BUCKETS
                * (back <= reach)
            )
        return cells


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """For each written character, and then for the end, what may have been meant and at what cost."""
    previous = None
    for character in span:
        readings = [
            (
                character,
                0.0 if character.isalpha() or character in SEPARATORS else SYMBOL_COST,
            )
        ]
        readings += [
            (letter, SUBSTITUTION_COST) for letter in LEETSPEAK.get(character, "")
        ]
        if character in SEPARATORS:
            readings.append(("", SEPARATOR_COST))
        else:
            readings += [("", REPETITION_COST)] if character == previous else []
            previous = character
        yield readings
    yield [(" ", 0.0)]


def _hash_ngram(ngram: str) -> int:
    cell = 0
    for character in ngram:
        cell = (cell * _HASH_BASE + ord(character)) % _NUM_HASH_BUCKETS
    return cell


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_HASH_BUCKETS, np.int64)
    for batch in batches:
        for rows in chunks(batch["text"]):
            words = _normalize_words(batch["text"][rows])
            is_spelled = pc.utf8_is_alpha(words.vocabulary).to_numpy(
                zero_copy_only=False
            )
            points, lengths = _code_points(words.vocabulary.filter(is_spelled))
            uses = np.repeat(
                np.bincount(words.codes, minlength=len(is_spelled))[is_spelled], lengths
            )
            places = segment_positions(lengths)
            counts[0] += uses.sum()
            cells = np.zeros(len(points), np.int64)
            for order in range(1, NGRAM_ORDER + 1):
                # The space after one word doubles as the space before the next, and no n-gram reaches past it.
                cells = (np.roll(cells, 1) * _HASH_BASE + points) % _NUM_HASH_BUCKETS
                np.add.at(counts, cells, uses * (order <= places + 2))
    filled = np.flatnonzero(counts)
    yield pa.record_batch({"cell": filled, "count": counts[filled]})


def _normalize_words(texts: pa.Array) -> Words:
    """The words in lower case and without the punctuation around them."""
    words = split_words(texts)
    bare = pc.utf8_ltrim(
        pc.utf8_rtrim(pc.utf8_lower(words.vocabulary), _TRAILING_PUNCTUATION),
        _LEADING_PUNCTUATION,
    )
    return Words(bare, words.codes, words.bounds)


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of the words with a space after each, and the lengths that this gives them."""
    text = " ".join([*words.to_numpy(zero_copy_only=False), ""])
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4"),
        pc.utf8_length(words).to_numpy() + 1,
    )


def _drop_cross_text_gaps(words: Words, gaps: np.ndarray) -> np.ndarray:
    """The gaps, less those between the last word of one text and the first of the next."""
    return gaps[~np.isin(gaps + 1, words.bounds)]


def _consecutive_runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first number and the length of each run of consecutive numbers."""
    firsts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return places[firsts], np.diff(firsts, append=len(places))


def _gaps_between_letters(words: Words) -> np.ndarray:
    """The gaps within each long enough run of one-character words."""
    is_single = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    gaps = _drop_cross_text_gaps(words, np.flatnonzero(is_single[:-1] & is_single[1:]))
    _, lengths = _consecutive_runs(gaps)
    return gaps[np.repeat(lengths + 1 >= MIN_SPACED_LETTERS, lengths)]


def _merge_words_across_gaps(words: Words, gaps: np.ndarray) -> Words:
    """Add one entry to the vocabulary for the words around each run of gaps, so that they are decoded as a whole."""
    starts, gap_counts = _consecutive_runs(gaps)
    lengths = gap_counts + 1
    joined = np.repeat(starts, lengths) + segment_positions(lengths)
    spans = pa.ListArray.from_arrays(
        segment_bounds(lengths), words.vocabulary.take(words.codes[joined])
    )
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pc.binary_join(spans, " "), pa.array([""])]
    )
    codes = words.codes.copy()
    codes[joined] = len(vocabulary) - 1
    codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    return Words(vocabulary, codes, words.bounds)
