"""Lazily computed surface statistics for a single document."""

import operator
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from civitally.llm.arrays import coverage_mask, sliding_reduce

REPEAT_WORDS = 5

_SYMBOLS = b"#*$%&|<>"
_SPACES = string.whitespace.encode()
_NON_LETTERS = (string.punctuation + string.digits).encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics:
    """Metrics for a UTF-8 text. Words are split on ASCII whitespace and lines on line feeds."""

    def __init__(self, data: bytes):
        self.data = data

    @classmethod
    def of_texts(cls, texts: pa.Array) -> map:
        """Return an iterator with one ``TextMetrics`` per text."""
        return map(cls, texts.cast(pa.binary()).to_pylist())

    def count(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in ``characters``."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The words in document order."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.data) - self.count(_SPACES + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbol characters typical of markup and spam."""
        return self.count(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        """The number of uppercase ASCII letters."""
        return self.count(string.ascii_uppercase.encode())

    @cached_property
    def n_digits(self) -> int:
        """The number of ASCII digits."""
        return self.count(string.digits.encode())

    @cached_property
    def n_letterless_words(self) -> int:
        """The number of words containing only ASCII punctuation and digits."""
        return self.n_words - len(self.data.translate(None, _NON_LETTERS).split())

    @cached_property
    def n_short_words(self) -> int:
        """The number of words of up to three bytes, a language-agnostic proxy for stop words."""
        return int(
            np.count_nonzero(np.fromiter(map(len, self.words), int, self.n_words) <= 3)
        )

    @cached_property
    def n_echoed_words(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated 5-grams, including their first occurrence."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words), np.uint64, self.n_words
        )
        ngram_hashes = sliding_reduce(hashes, REPEAT_WORDS)
        sort_order = np.argsort(ngram_hashes)
        duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
        if not len(duplicate_indices):
            return 0
        starts = sort_order[np.append(duplicate_indices, duplicate_indices + 1)]
        return int(coverage_mask(starts, starts + REPEAT_WORDS, self.n_words).sum())
