"""Exact substring deduplication: remove long word sequences that repeat anywhere in the corpus.

Querying every shard's index with every document would take quadratic time, so the corpus is
partitioned by content. A window's anchor is its minimizer (the short n-gram with the lowest hash),
and consecutive windows that share an anchor form a passage. Identical windows have the same anchor,
so a passage is only compared with passages that share its anchor, and is skipped if that anchor is
unique. Each shard builds an FM-index of its passages, queries it with those passages and emits the
matches that reach the minimum length. Hashes are only used for partitioning; the index compares
the actual words.

A hot anchor may have too many passages for one shard. To handle this skew, identical passages are
partitioned by the hash of their full text instead. One representative of each distinct passage is
also split into individual windows, so that partial matches are still found.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from civitally.llm.arrays import (
    to_list_array,
    combine,
    coverage_mask,
    concat_ranges,
    run_offsets,
    run_totals,
    sliding_reduce,
)
from civitally.llm.batches import rebatch_by_key, select_id_and_text
from civitally.llm.blocks import (
    Block,
    count_keys,
    join_to_blocks,
    map_blocks,
    materialize_wide_rows,
    materialize_blocks,
)
from civitally.llm.fm_index import FMIndex
from civitally.llm.words import TokenizedBatch
from civitally.operators.frames import union_all
from civitally.settings import IntSetting
from civitally.storage.scratch import scratch_folder, scratch_scope

# Target size of the text in one FM-index, in bytes.
SHARD_BYTES = IntSetting("spark.civitally.indexShardBytes", 4 << 20)
# An anchor with more passages than this is treated as a hot key.
PASSAGES_PER_ANCHOR = IntSetting("spark.civitally.passagesPerAnchor", 1000)
# Number of sequential search passes (waves). Only one wave uses shuffle space at a time.
SEARCH_WAVES = IntSetting("spark.civitally.searchWaves", 2)

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_PASSAGES_SCHEMA = "anchor long, block long, passage int, copies int, text string"
_MATCHES_SCHEMA = "block long, passage int, start int, end int"
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "removed array<struct<start: long, end: long>>"
)


class _Passages(NamedTuple):
    """Word spans in a block, each with a partition key (anchor) and a text hash (wording)."""

    anchors: np.ndarray
    wordings: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def take(self, selection: np.ndarray) -> "_Passages":
        return _Passages(*(column[selection] for column in self))


@dataclass(frozen=True)
class _SubstringSearch:
    """Executor-side steps of the search for duplicate windows of ``width`` words."""

    width: int
    passages_per_anchor: int
    shard_bytes: int
    waves: int

    def cut(self, words: TokenizedBatch) -> tuple[_Passages, np.ndarray]:
        """Split the words into passages, and also return the window hash at each position."""
        anchor_width = max(self.width // 4, 1)
        ngram_hashes = sliding_reduce(words.hashes, anchor_width)
        # Break ties by leftmost position, so identical windows never share an anchor occurrence.
        sort_keys = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        starts = words.window_starts(self.width)
        minimizers = sliding_reduce(
            sort_keys, self.width - anchor_width + 1, np.minimum
        )[starts]
        runs = run_offsets(minimizers)
        anchors = ngram_hashes[minimizers[runs[:-1]] & _POSITION_MASK]
        starts = starts[runs[:-1]]
        # A passage is shorter than two windows, so its first and last windows cover all of it.
        window_hashes = sliding_reduce(words.hashes, self.width)
        counts = np.diff(runs)
        text_hashes = combine(
            combine(window_hashes[starts], window_hashes[starts + counts - 1]), counts
        )
        return _Passages(anchors, text_hashes, starts, counts), window_hashes

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return the keys to count: all passage anchors, followed by all passage text hashes."""
        return np.concatenate(self.cut(TokenizedBatch(texts))[0][:2])

    def shared(
        self, block: Block, words: TokenizedBatch
    ) -> tuple[_Passages, np.ndarray, np.ndarray]:
        """Return candidate passages, with first-occurrence and inverse indices by text hash."""
        passages, window_hashes = self.cut(words)
        anchor_totals, text_totals = block.totals(np.concatenate(passages[:2])).reshape(
            2, -1
        )
        is_hot = anchor_totals // 2 > self.passages_per_anchor
        regular = passages.take(~is_hot & (anchor_totals // 2 > 1))
        duplicates = passages.take(is_hot & (text_totals // 2 > 1))
        representatives = passages.take(is_hot & (text_totals % 2 == 1))
        starts = concat_ranges(representatives.starts, representatives.windows)
        exploded = _Passages(
            window_hashes[starts], window_hashes[starts], starts, np.ones_like(starts)
        )
        groups = regular, duplicates._replace(anchors=duplicates.wordings), exploded
        passages = _Passages(*map(np.concatenate, zip(*groups)))
        return (
            passages,
            *np.unique(passages.wordings, return_index=True, return_inverse=True)[1:],
        )

    def send(self, wave: int, block: Block) -> pa.RecordBatch:
        """Emit one row for each of the block's distinct candidate passages in this wave."""
        words = TokenizedBatch(block.rows["text"])
        passages, first_indices, text_ids = self.shared(block, words)
        passage_ids = np.flatnonzero(
            passages.anchors[first_indices] % np.uint64(self.waves) == wave
        )
        passages = passages.take(first_indices[passage_ids])
        lengths = passages.windows + self.width - 1
        return pa.record_batch(
            {
                "anchor": passages.anchors.view(np.int64),
                "block": pa.repeat(block.columns["block"], len(passage_ids)),
                "passage": passage_ids.astype(np.int32),
                "copies": np.bincount(text_ids)[passage_ids].astype(np.int32),
                "text": words.joined(concat_ranges(passages.starts, lengths), lengths),
            }
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split anchor-sorted passages into shards and search each shard for duplicates."""
        carryover = []
        for batch in rebatch_by_key(batches, self.shard_bytes):
            shard = pa.concat_batches([*carryover, batch])
            yield self._search_shard(shard)
            # The last anchor may continue in the next shard, so carry its rows over. Only exact
            # duplicates can exceed the limit, and any one of them represents the rest.
            tail_size = len(shard) - run_offsets(shard["anchor"].to_numpy())[-2]
            carryover = [shard[-min(tail_size, self.passages_per_anchor) :]]

    def _search_shard(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        encoded_texts = shard["text"].dictionary_encode()
        text_ids = encoded_texts.indices.to_numpy()
        words = TokenizedBatch(encoded_texts.dictionary)
        token_ids = (
            words.take(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        # Duplicates are indexed once. A unique passage needs a match besides its self-match.
        min_counts = np.where(
            np.bincount(text_ids, shard["copies"].to_numpy()) > 1, 1, 2
        )
        index = FMIndex(token_ids, words.offsets)
        matched_ids, starts, ends = index.long_matches(
            token_ids, words.offsets, min_counts, self.width
        )
        row_indices, match_indices = _join_passages_to_matches(text_ids, matched_ids)
        return pa.record_batch(
            {
                "block": shard["block"].take(row_indices),
                "passage": shard["passage"].take(row_indices),
                "start": starts[match_indices].astype(np.int32),
                "end": ends[match_indices].astype(np.int32),
            }
        )

    def remove(self, block: Block) -> pa.RecordBatch:
        """Remove the words covered by the block's ``matches`` from its documents."""
        words = TokenizedBatch(block.rows["text"])
        is_removed = np.zeros(len(words), bool)
        if block.columns["matches"].is_valid:
            passages, _, text_ids = self.shared(block, words)
            fields = block.columns["matches"].values.flatten()
            matched_ids, starts, ends = (field.to_numpy() for field in fields)
            row_indices, match_indices = _join_passages_to_matches(
                text_ids, matched_ids
            )
            offsets = passages.starts[row_indices]
            is_removed = coverage_mask(
                offsets + starts[match_indices],
                offsets + ends[match_indices],
                len(words),
            )

        n_removed = run_totals(is_removed, words.offsets)
        bounds = np.union1d(run_offsets(is_removed), words.offsets)
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        ends = bounds[1:][is_removed[bounds[:-1]]]
        offsets = words.offsets[words.owners[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - offsets, ends - offsets], ["start", "end"]
        )
        return pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "kept_text": words.joined(
                    np.flatnonzero(~is_removed), words.counts - n_removed
                ),
                "removed": to_list_array(spans, np.searchsorted(starts, words.offsets)),
            }
        )


def _join_passages_to_matches(
    text_ids: np.ndarray, matched_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join passages to matches on text id and return the row indices for each side."""
    order = np.argsort(matched_ids, kind="stable")
    starts = np.searchsorted(matched_ids[order], text_ids)
    counts = np.searchsorted(matched_ids[order], text_ids, "right") - starts
    return (
        np.repeat(np.arange(len(text_ids)), counts),
        order[concat_ranges(starts, counts)],
    )


def remove_repeated_substrings(docs_df: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word that is part of a repeated sequence of ``min_words`` words.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, within and across documents, and every occurrence is removed. Duplicate
    rows therefore lose all their words, unless they have fewer than ``min_words``. Nothing is
    removed from shorter, empty or null texts.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the
    remaining words, joined by single spaces) and ``removed`` (word spans with exclusive ends).
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs_df.sparkSession
    search = _SubstringSearch(
        min_words,
        PASSAGES_PER_ANCHOR.get(spark),
        SHARD_BYTES.get(spark),
        SEARCH_WAVES.get(spark),
    )
    outer_scratch = scratch_folder(spark)
    with scratch_scope():
        blocks_df = materialize_blocks(select_id_and_text(docs_df))
        totals_df = count_keys(
            blocks_df, search.keys, bytes_per_key=min_words + 3, elect=True
        )
        counted_df = materialize_wide_rows(
            join_to_blocks(blocks_df, totals_df.select("block", "totals")),
            outer_scratch,
        )

    def find_matches(wave: int) -> DataFrame:
        passages_df = map_blocks(
            counted_df, partial(search.send, wave), _PASSAGES_SCHEMA
        )
        partitioned_df = passages_df.repartition("anchor").sortWithinPartitions(
            "anchor"
        )
        return materialize_wide_rows(
            partitioned_df.mapInArrow(search.search, _MATCHES_SCHEMA)
        )

    grouped_matches = union_all(map(find_matches, range(search.waves))).groupBy("block")
    matches_df = grouped_matches.agg(
        collect_list(struct("passage", "start", "end")).alias("matches")
    )
    return map_blocks(
        join_to_blocks(counted_df, matches_df), search.remove, _CLEANED_SCHEMA
    )
