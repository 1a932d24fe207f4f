"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from civitally.llm.arrays import (
    to_list_array,
    combine,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    sliding_reduce,
)

# Words longer than this many bytes are rare, so they are hashed individually.
_LONG_WORD = 40


def build_byte_mask(characters: str, negated: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps these ASCII characters to 1 and others to 0."""
    return bytes((chr(code) in characters) != negated for code in range(256))


# Byte masks for word characters: all but whitespace, or all but whitespace and punctuation.
NON_SPACE = build_byte_mask(string.whitespace, negated=True)
ALPHANUMERIC = build_byte_mask(string.whitespace + string.punctuation, negated=True)


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and normalize letters that do not round-trip through uppercase."""
    return pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )


class TokenizedBatch:
    """Non-null texts split into maximal runs of ``byte_mask`` bytes, indexed across the batch.

    ``data`` holds the concatenated UTF-8 texts, each followed by a space, and ``text_offsets``
    holds their byte offsets. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the
    words from ``offsets[t]`` up to but excluding ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, byte_mask: bytes = NON_SPACE):
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        byte_values, self.text_offsets = from_binary_array(padded_texts, np.uint8)
        self.data = byte_values.tobytes()
        self._edges = np.flatnonzero(np.diff(self.flags(byte_mask), prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, self.text_offsets) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def flags(self, byte_mask: bytes) -> np.ndarray:
        """Flag the bytes of ``data`` that match a mask from ``build_byte_mask``."""
        return np.frombuffer(self.data.translate(byte_mask), bool)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self._hash(self.ends - self.starts)

    def stem_hashes(self, n_chars: int) -> np.ndarray:
        """Hash each word's first ``n_chars`` characters, distinctly from whole-word hashes."""
        ends = self.starts
        byte_values = np.frombuffer(self.data, np.uint8)
        for _ in range(n_chars):
            lead_byte = byte_values[ends]
            width = (
                np.uint8(1)
                + (lead_byte >= 0xC0)
                + (lead_byte >= 0xE0)
                + (lead_byte >= 0xF0)
            )
            ends = np.minimum(ends + width, self.ends)
        return ~self._hash(ends - self.starts)

    def _hash(self, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def read_chunk(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)).view(
                np.uint64
            )

        hashes = combine(lengths, read_chunk(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = combine(
                hashes[pending], read_chunk(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``window_starts`` and the hash of each window."""
        starts = self.window_starts(width)
        return starts, sliding_reduce(self.hashes, width)[starts]

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        offsets_buffer = pa.py_buffer(
            np.append(self._edges, len(self.data)).astype(np.int32)
        )
        segments = pa.StringArray.from_buffers(
            len(self._edges), offsets_buffer, pa.py_buffer(self.data)
        )
        return segments.take(2 * indices)

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Split the words at ``indices`` into groups of ``lengths`` and join each with spaces."""
        return pc.binary_join(
            to_list_array(self.take(indices), lengths_to_offsets(lengths)), " "
        )

    def character_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and exclusive end within its text, in code points."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        text_starts = to_char_offsets(self.text_offsets)[self.owners]
        return (
            to_char_offsets(self.starts) - text_starts,
            to_char_offsets(self.ends) - text_starts,
        )


def deduplicate_keys_per_text(
    keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the keys within each text, and return them with updated offsets."""
    keys = keys.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        keys[start:end].sort()
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return keys[unique_indices], np.searchsorted(unique_indices, offsets)
