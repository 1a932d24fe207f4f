"""Encode batches of texts as token ids and track the token offset at which each word ends."""

from collections.abc import Iterable
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from civitally.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from civitally.llm.words import TokenizedBatch

_PROBE_TEXT = "It's  one\ttest:\n(12 ways), isn't it? "
_WORD_CACHE_SIZE = 3_000_000
_WORDS_PER_CALL = 100


class Encoded(NamedTuple):
    """A batch's concatenated token ids, with the text offsets and the end offset of each word."""

    ids: np.ndarray
    text_offsets: np.ndarray
    word_ends: np.ndarray


class Encoder:
    """Encodes texts with a tokenizer given as JSON, without special tokens or truncation.

    If the tokenizer splits on whitespace and discards it, words can be encoded independently. Each
    distinct word is then encoded once and cached, which is about ten times as fast.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids = self._encode([_PROBE_TEXT])[0]
        per_word_ids = self._encode(_PROBE_TEXT.split())[0]
        self._splits_at_spaces = np.array_equal(full_text_ids, per_word_ids)
        self._forget()

    def encode(self, texts: pa.Array, words: TokenizedBatch) -> Encoded:
        """Encode ``texts``, which the caller has already split into ``words``."""
        if not self._splits_at_spaces:
            return self._encode_whole(texts, words)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._forget()
        dict_encoded = words.take(np.arange(len(words))).dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)
        dict_indices = dict_encoded.indices.to_numpy()
        starts = self._known_offsets[cache_indices]
        lengths = (self._known_offsets[cache_indices + 1] - starts)[dict_indices]
        offsets = lengths_to_offsets(lengths)
        ids = self._known_ids[concat_ranges(starts[dict_indices], lengths)]
        return Encoded(ids, offsets[words.offsets], offsets[1:])

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = np.empty(0, "<u4")
        self._known_offsets = np.zeros(1, np.int64)

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        positions = (
            pc.index_in(self._known, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))

        batch_offsets = np.append(
            np.arange(0, len(new_words), _WORDS_PER_CALL), len(new_words)
        )
        lines = pc.binary_join(to_list_array(new_words, batch_offsets), " ")
        encoded = self._encode_whole(lines, TokenizedBatch(lines))
        ends = len(self._known_ids) + encoded.word_ends
        self._known = pa.concat_arrays([self._known, new_words])
        self._known_offsets = np.append(self._known_offsets, ends)
        self._known_ids = np.append(self._known_ids, encoded.ids)
        return cache_indices

    def _encode_whole(self, texts: pa.Array, words: TokenizedBatch) -> Encoded:
        ids, token_starts, counts = self._encode(texts.to_pylist())
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)[:-1]
        word_ends = words.character_spans()[1] + text_starts[words.owners]
        token_starts += np.repeat(text_starts, counts)
        return Encoded(
            ids, lengths_to_offsets(counts), np.searchsorted(token_starts, word_ends)
        )

    def _encode(
        self, texts: Iterable[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, each token's character offset in its text, and token counts per text."""
        ids, starts, counts = [], [], []
        for text in texts:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            starts += map(itemgetter(0), encoding.offsets)
            counts.append(len(encoding))
        return (
            np.array(ids, "<u4"),
            np.array(starts, np.int64),
            np.array(counts, np.int64),
        )
