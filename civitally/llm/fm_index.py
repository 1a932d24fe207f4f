"""A compressed FM-index (Ferragina and Manzini) over one shard of passages.

The Burrows-Wheeler transform is stored in a wavelet tree shaped by a Shannon code, so its size is
within one bit per symbol of the symbols' entropy, plus rank counters. All searches of a shard are
vectorized and advance together, one tree level at a time.
"""

from typing import NamedTuple

import numpy as np

from civitally.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _Level(NamedTuple):
    """The nodes at one depth of a wavelet tree, concatenated into one bit vector."""

    first_symbol: int
    first_position: int
    first_child: int
    words: np.ndarray
    ones_before: np.ndarray
    child_offsets: np.ndarray

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in the bit vector."""
        word_indices = positions >> 6
        ones_in_word = np.bitwise_count(
            self.words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )
        return self.ones_before[word_indices] + ones_in_word

    def descend(
        self, children: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Map ``positions`` into the given child nodes, using their set-bit ``ranks``."""
        branch_ranks = np.where(children & 1, ranks, positions - ranks)
        return branch_ranks + self.child_offsets[children - self.first_child]


class WaveletTree:
    """Supports rank queries on a sequence of symbols numbered from 0 by descending frequency.

    Codes are canonical, so they preserve symbol order and the leaves at each depth are leftmost.
    Following a position down to its leaf therefore gives its index in the sorted sequence.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        sorted_starts = lengths_to_offsets(counts)
        code_lengths = np.frexp((len(symbols) - 1) // counts)[1].astype(np.int64)
        self._height = int(code_lengths.max())
        self._codes = lengths_to_offsets(1 << (self._height - code_lengths))[:-1]
        self._levels = []

        codes = self._codes[symbols].astype(np.int32)
        for depth in range(self._height):
            first_symbol = int(np.searchsorted(code_lengths, depth, "right"))
            first_position = int(sorted_starts[first_symbol])
            children = codes[first_position:] >> (self._height - depth - 1)
            bits = (children & 1).astype(bool)
            ranks = lengths_to_offsets(bits)
            nodes = self._codes[first_symbol:] >> (self._height - depth)
            bounds = sorted_starts[first_symbol + run_offsets(nodes)] - first_position
            child_offsets = np.column_stack(
                [ranks[bounds[:-1]], bounds[1:] - ranks[bounds[1:]]]
            )
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            level = _Level(
                first_symbol,
                first_position,
                2 * int(nodes[0]),
                np.packbits(padded, bitorder="little").view("<u8"),
                ranks[::64].astype(np.int32),
                child_offsets.ravel() + first_position,
            )
            self._levels.append(level)
            child_positions = level.descend(children, np.arange(len(bits)), ranks[:-1])
            codes[child_positions] = codes[first_position:].copy()

    @property
    def bits(self) -> int:
        """The total size of the bit vectors, in bits."""
        return sum(64 * len(level.words) for level in self._levels)

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its own occurrences before its position.

        ``symbols`` must be sorted ascending. ``positions`` may have several rows of that length.
        """
        positions = positions.copy()
        codes = self._codes[symbols]
        for depth, level in enumerate(self._levels):
            first_active = np.searchsorted(symbols, level.first_symbol)
            if first_active == len(symbols):
                break
            bit_offsets = positions[..., first_active:] - level.first_position
            children = codes[first_active:] >> (self._height - depth - 1)
            positions[..., first_active:] = level.descend(
                children, bit_offsets, level.rank(bit_offsets)
            )
        return positions


def _suffix_ranks(text: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling, treating each separator as unique."""
    ranks = lengths_to_offsets(np.bincount(text))[text]
    ranks[separators] += np.arange(len(separators))
    tied = np.delete(np.arange(len(text)), separators)
    prefix_length = 1
    while len(tied):
        keys = ranks[tied] << 32 | ranks[tied + prefix_length]
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old_bounds = run_offsets(keys >> 32)
        new_bounds = run_offsets(keys)
        sizes = np.diff(new_bounds)
        ranks[tied] = (
            (keys >> 32)
            + np.repeat(new_bounds[:-1], sizes)
            - np.repeat(old_bounds[:-1], np.diff(old_bounds))
        )
        tied = tied[np.repeat(sizes > 1, sizes)]
        prefix_length = 2 * prefix_length
    return ranks


class FMIndex:
    """Counts substring occurrences in the passages of ``symbols``; no match spans two passages.

    Symbols must be dense integer ids: every value from 0 to the maximum must occur.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.insert(symbols, offsets[1:], symbols.max() + 1)
        self._by_frequency = np.argsort(np.argsort(-np.bincount(text), kind="stable"))
        text = self._by_frequency[text]
        bwt = np.empty_like(text)
        bwt[_suffix_ranks(text, offsets[1:] + np.arange(len(offsets) - 1))] = np.roll(
            text, 1
        )
        self._size = len(text)
        self.tree = WaveletTree(bwt)

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_counts: np.ndarray,
    ) -> np.ndarray:
        """For each non-empty ``symbols[start:end]``, return the length of its longest suffix that
        occurs at least ``min_counts`` times in the index, using backward search."""
        symbols = self._by_frequency[symbols]
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        length = 0
        while len(active):
            length += 1
            preceding = symbols[ends[active] - length]
            order = np.argsort(preceding)
            active = active[order]
            intervals = self.tree.sorted_rank(
                preceding[order], intervals.take(order, axis=1)
            )
            matched = intervals[1] - intervals[0] >= min_counts[active]
            lengths[active[matched]] = length
            matched &= ends[active] - length > starts[active]
            active = active[matched]
            intervals = intervals.compress(matched, axis=1)
        return lengths

    def long_matches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        min_counts: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find maximal matches of at least ``min_length`` symbols that occur in the index at least
        ``min_counts[passage]`` times. Return ``passage, start, end``, with passage-relative offsets.

        Every passage must have at least ``min_length`` symbols.
        """
        starts, sizes = offsets[:-1], np.diff(offsets)
        suffix_lengths = self.matching_statistics(
            symbols, starts, offsets[1:], min_counts
        )

        # Skip the interior end positions of passages that match in full.
        num_interior_ends = np.where(suffix_lengths < sizes, sizes - min_length, 0)
        passages = np.repeat(np.arange(len(sizes)), num_interior_ends)
        ends = concat_ranges(starts + min_length, num_interior_ends)
        lengths = self.matching_statistics(
            symbols, starts[passages], ends, min_counts[passages]
        )

        insert_positions = lengths_to_offsets(num_interior_ends)[1:]
        passages = np.insert(passages, insert_positions, np.arange(len(sizes)))
        ends = np.insert(ends, insert_positions, offsets[1:])
        match_starts = ends - np.insert(lengths, insert_positions, suffix_lengths)
        maximal = run_offsets(match_starts)[1:] - 1
        selected = maximal[ends[maximal] - match_starts[maximal] >= min_length]
        return (
            passages[selected],
            match_starts[selected] - starts[passages[selected]],
            ends[selected] - starts[passages[selected]],
        )
