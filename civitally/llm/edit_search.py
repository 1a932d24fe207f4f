"""Approximate search for items in a word stream, allowing insertions, deletions and substitutions.

The CGK embedding (Chakraborty, Goldenberg and Koucký) is a random walk over a string in which a
hash of the step and the current symbol decides whether to advance. Walks over similar strings
realign after each edit, so a small edit distance becomes a small Hamming distance. Sampling a few
positions of the embedding gives a locality-sensitive hash (LSH). Hash tables are added until the
target recall is reached on simulated copies with the maximum number of edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from civitally.llm.arrays import combine, concat_ranges, run_offsets, sliding_reduce

_TABLES_PER_WALK, _SAMPLES_PER_TABLE = 4, 3
_TRIALS = 1000
_WALKS_PER_STEP, _MAX_WALKS = 8, 1024
# Approximate number of symbols plus hashes in each batch of windows to embed.
_SYMBOLS_PER_BATCH = 1 << 20
_TOP_BIT = np.uint64(63)


def infix_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to a slice of ``text`` (Myers, 1999)."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | (mask & ~(diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        v_pos = mask & (h_neg << 1 | ~(diag_zero | h_pos << 1))
        v_neg = mask & diag_zero & h_pos << 1
    return min_distance


class CGKEmbeddings:
    """Independent CGK embeddings of fixed-length strings, each with its own sampled positions."""

    def __init__(self, length: int, walk_ids: range):
        # A walk advances every other step on average, so beyond twice the length it is mostly padding.
        num_steps = 2 * length
        seeds = combine(np.full(len(walk_ids), length), np.array(walk_ids))
        self._coins = combine(seeds, np.arange(num_steps)[:, None]) | np.uint64(1)
        self._salts = combine(~seeds[:, None], np.arange(_TABLES_PER_WALK)).ravel()
        sampled = combine(
            self._salts[:, None], np.arange(_SAMPLES_PER_TABLE)
        ) % np.uint64(num_steps)
        self._tables_at = [
            np.flatnonzero((sampled == step).any(axis=1)) for step in range(num_steps)
        ]

    @property
    def tables(self) -> int:
        """The number of hash tables, each of which gives one hash per string."""
        return len(self._salts)

    def embed(self, strings: np.ndarray) -> Iterator[np.ndarray]:
        """For each step, yield the current symbol of every walk over every row of ``strings``."""
        # Pad with zero: it always hashes to a 0 bit, so a walk never advances past it.
        padded = np.column_stack([strings, np.zeros(len(strings), np.uint64)])
        positions = np.tile(
            np.arange(len(strings)) * padded.shape[1], (self._coins.shape[1], 1)
        )
        for multipliers in self._coins:
            symbols = padded.take(positions)
            yield symbols
            positions += (symbols * multipliers[:, None] >> _TOP_BIT).view(np.int64)

    def hashes(self, strings: np.ndarray) -> np.ndarray:
        """Hash each string's sampled symbols, returning one row per hash table."""
        hashes = np.repeat(self._salts[:, None], len(strings), axis=1)
        for tables, symbols in zip(self._tables_at, self.embed(strings)):
            if len(tables):
                hashes[tables] = combine(
                    hashes[tables], symbols[tables // _TABLES_PER_WALK]
                )
        return hashes


def _apply_random_edits(
    strings: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``edits`` random edits to each string, truncating or padding to the original length."""
    num_strings, length = strings.shape
    edit_types = np.zeros(strings.shape, np.int64)
    edit_types[:, :edits] = rng.integers(1, 4, (num_strings, edits))
    edit_types = rng.permuted(edit_types, axis=1)
    substituted = edit_types == 1
    inserted = edit_types == 2
    deleted = edit_types == 3
    source_positions = (
        np.arange(length) + np.cumsum(deleted, axis=1) - np.cumsum(inserted, axis=1)
    )
    copied = np.take_along_axis(strings, source_positions.clip(0, length - 1), axis=1)
    random_symbols = rng.integers(1, 1 << 63, strings.shape, np.uint64)
    return np.where(
        substituted | inserted | (source_positions >= length), random_symbols, copied
    )


class _LengthIndex:
    """LSH tables for all items of the same length."""

    def __init__(
        self, item_indices: np.ndarray, items: np.ndarray, edits: int, recall: float
    ):
        self.length, self.edits = items.shape[1], edits
        self.walks = CGKEmbeddings(
            self.length, range(self._walks_needed(items, recall))
        )
        hashes = self.walks.hashes(items).ravel()
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_indices[order % len(items)].astype(np.int32)

    def _walks_needed(self, items: np.ndarray, recall: float) -> int:
        rng = np.random.default_rng(self.length)
        originals = items[rng.integers(len(items), size=_TRIALS)]
        edited = _apply_random_edits(originals, self.edits, rng)
        for num_walks in range(_WALKS_PER_STEP, _MAX_WALKS + 1, _WALKS_PER_STEP):
            walks = CGKEmbeddings(
                self.length, range(num_walks - _WALKS_PER_STEP, num_walks)
            )
            missed = (walks.hashes(originals) != walks.hashes(edited)).all(axis=0)
            originals = originals[missed]
            edited = edited[missed]
            if len(edited) <= (1 - recall) * _TRIALS:
                return num_walks
        raise ValueError(
            f"{_MAX_WALKS} walks do not reach a recall of {recall}; allow fewer edits"
        )

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of ``item << 32 | start`` for the (item, window) pairs that share a hash.

        A window that extends past the end of its text is zero-padded.
        """
        batch_size = max(_SYMBOLS_PER_BATCH // (self.length + self.walks.tables), 1)
        for offset in range(0, len(starts), batch_size):
            positions = starts[offset : offset + batch_size, None] + np.arange(
                self.length
            )
            in_bounds = positions < text_ends[offset : offset + batch_size, None]
            hashes = self.walks.hashes(
                symbols.take(positions, mode="clip") * in_bounds
            ).ravel()
            bucket_starts = np.searchsorted(self._hashes, hashes)
            hits = np.flatnonzero(
                self._hashes.take(bucket_starts, mode="clip") == hashes
            )
            counts = (
                np.searchsorted(self._hashes, hashes[hits], "right")
                - bucket_starts[hits]
            )
            items = self._items[concat_ranges(bucket_starts[hits], counts)].astype(
                np.int64
            )
            yield np.unique(
                items << 32 | np.repeat(positions[hits % len(positions), 0], counts)
            )


class ItemIndex:
    """Index for finding text spans within edit distance ``edit_rate * len(item)`` of an item.

    Items are arrays of at least two well-mixed, non-zero 64-bit symbols. Exact copies are always
    found, and every reported match is verified.
    """

    def __init__(self, items: Sequence[np.ndarray], edit_rate: float, recall: float):
        self._items = items
        lengths = np.array([len(item) for item in items])
        self._by_length = []
        # Prefilter: map each hashed bigram to a bitmask of the lengths of the items containing it.
        self._slot_shift = np.uint64(64 - (8 * int(lengths.sum())).bit_length())
        self._pair_bits = np.zeros(1 << 64 - int(self._slot_shift), np.uint64)
        for length in np.unique(lengths).tolist():
            item_indices = np.flatnonzero(lengths == length)
            length_group = np.array([items[i] for i in item_indices])
            max_edits = int(edit_rate * length + 1e-9)
            self._by_length.append(
                _LengthIndex(item_indices, length_group, max_edits, recall)
            )
            slots = (
                combine(length_group[:, :-1], length_group[:, 1:]) >> self._slot_shift
            )
            self._pair_bits[slots] |= np.uint64(1 << length % 64)

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance per (text, item) match; ``offsets`` delimit the texts."""
        masks = self._pair_bits[
            (sliding_reduce(symbols, 2) >> self._slot_shift).view(np.int64)
        ]
        hits = np.flatnonzero(masks)
        masks = masks[hits]
        matches = {}
        for index in self._by_length:
            starts = _candidate_starts(
                hits[masks & np.uint64(1 << index.length % 64) != 0], index
            )
            if not len(starts):
                continue
            text_ends = offsets[np.searchsorted(offsets, starts, "right")]
            for candidates in index.candidates(symbols, starts, text_ends):
                for text_idx, item_idx, region in _candidate_regions(
                    candidates, offsets, index.length
                ):
                    edits = infix_distance(
                        self._items[item_idx].tolist(), symbols[region].tolist()
                    )
                    if edits <= matches.get((text_idx, item_idx), index.edits):
                        matches[text_idx, item_idx] = edits
        return matches


def _candidate_starts(bigram_positions: np.ndarray, index: _LengthIndex) -> np.ndarray:
    """Return the starts of the windows that share enough bigrams with items of this length.

    An edit changes at most two bigrams, so other windows cannot start a match and are not embedded.
    """
    min_bigrams = index.length - 1 - 2 * index.edits
    min_starts = bigram_positions[min_bigrams - 1 :] - (index.length - 2)
    feasible = np.flatnonzero(min_starts <= bigram_positions[: len(min_starts)])
    max_starts = bigram_positions[feasible]
    min_starts = np.maximum(min_starts[feasible], np.append(0, max_starts + 1)[:-1])
    return concat_ranges(min_starts, max_starts - min_starts + 1)


def _candidate_regions(
    candidates: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[int, int, slice]]:
    """Yield (text index, item index, slice to verify) per cluster of nearby candidate windows."""
    item_indices = candidates >> 32
    starts = candidates & 0xFFFFFFFF
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = (np.diff(candidates, prepend=0) > length) | (
        np.diff(text_indices, prepend=0) != 0
    )
    cluster_offsets = run_offsets(np.cumsum(is_boundary)).tolist()
    for cluster_start, cluster_end in zip(cluster_offsets[:-1], cluster_offsets[1:]):
        text_idx = int(text_indices[cluster_start])
        start = max(starts[cluster_start] - length, offsets[text_idx])
        end = min(starts[cluster_end - 1] + 2 * length, offsets[text_idx + 1])
        yield text_idx, int(item_indices[cluster_start]), slice(start, end)
