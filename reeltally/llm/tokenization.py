"""Batch-encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reeltally.llm.words import segment_bounds, segment_sums, split_words

MAX_REMEMBERED_BYTES = 12 << 20

_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's  a\tprobe,\n\n12 3 \N{COMBINING ACUTE ACCENT}e ?! ' s the end .\r\n"


class TextEncoder:
    """A batch encoder that adds no special tokens and treats special token strings in the input as plain text.

    A tokenizer that drops whitespace encodes a word the same way in any context. When a probe string detects such a
    tokenizer, each distinct word is encoded only once, which is several times faster than encoding the full texts.
    Words and their ids are cached in flat arrays, and the cache is cleared when it exceeds ``MAX_REMEMBERED_BYTES``.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_white_space = self._ids(_PROBE_TEXT) == list(
            chain.from_iterable(map(self._ids, _PROBE_TEXT.split()))
        )
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._remembered = self._encode_words(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null texts have no tokens."""
        if not self._drops_white_space:
            ids = [
                np.array(self._ids(text or ""), self.id_type)
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

        words = split_words(texts)
        ids = self._word_ids(words.vocabulary).take(words.codes)
        return ids.flatten().to_numpy(), segment_sums(
            ids.value_lengths().to_numpy(), words.bounds
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids for each distinct word, encoding only cache misses."""
        if self._remembered.nbytes > MAX_REMEMBERED_BYTES:
            self._remembered = self._remembered[:0]
        cached = self._remembered.filter(pc.is_in(self._remembered["word"], vocabulary))
        new_entries = self._encode_words(
            vocabulary.filter(pc.invert(pc.is_in(vocabulary, cached["word"])))
        )
        self._remembered = pa.concat_tables(
            [self._remembered, new_entries]
        ).combine_chunks()
        entries = pa.concat_tables([cached, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(vocabulary, entries["word"]))
        )

    def _encode_words(self, vocabulary: pa.Array) -> pa.Table:
        """Encode words in space-joined batches, assigning each token to the word containing its start offset."""
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        word_starts = segment_bounds([len(word) + 1 for word in words])
        ids, token_starts = [], []
        for i in range(0, len(words), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                " ".join(words[i : i + _WORDS_PER_CALL]), add_special_tokens=False
            )
            batch_offset = int(word_starts[i])
            ids += encoding.ids
            token_starts += [batch_offset + start for start, _ in encoding.offsets]
        ids_per_word = pa.ListArray.from_arrays(
            np.searchsorted(token_starts, word_starts), np.array(ids, self.id_type)
        )
        return pa.table({"word": vocabulary, "ids": ids_per_word})


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return one shared encoder per Python worker, so its word cache is reused across tasks."""
    return TextEncoder(definition)
