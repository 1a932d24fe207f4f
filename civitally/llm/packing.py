"""Pack documents, in order, into training sequences that end at natural boundaries.

The sorted corpus is range-partitioned into equal-sized spans, one per task. Each task streams
through its span and chooses split points by dynamic programming, trading off unused capacity
against the penalty for splitting a document or sentence.
"""

import math
import sys
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    rand,
    spark_partition_id,
    xxhash64,
)

from civitally.llm.arrays import to_binary_array, concat_ranges
from civitally.llm.batches import rebatch_by_key, select_id_and_text, split_batches
from civitally.llm.encoding import Encoder
from civitally.llm.words import TokenizedBatch
from civitally.settings import IntSetting

# Bytes of text packed per task. The last sequence in each span may be short.
SPAN_BYTES = IntSetting("spark.civitally.packingSpanBytes", 64 << 20)
# Bytes of text over which split points are optimised at once.
HORIZON_BYTES = IntSetting("spark.civitally.packingHorizonBytes", 4 << 20)

_MAX_SPANS = 100_000
_SAMPLES_PER_SPAN = 40
# Number of trailing sequences in each horizon that are re-optimised with the next horizon.
_LOOKAHEAD_SEQUENCES = 16
_SENTENCE_MARKS = list(b".!?")
_CLOSERS = list(b"\"')]")
_LINE_BREAKS = list(b"\r\n")
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "padding long, ids binary"
)


@dataclass(frozen=True)
class Packing:
    """Sequence settings and split penalties, with penalties measured in tokens of unused capacity.

    Splitting after a document is free, and splitting after a sentence costs ``sentence_penalty``.
    Sentences longer than ``long_sentence`` tokens may also be split at each multiple of that
    length, at a cost of ``fragment_penalty``, so that any text can be packed.
    """

    end_id: int
    max_tokens: int = 4096
    sentence_penalty: int = 24
    fragment_penalty: int = 96
    long_sentence: int = 64

    def __post_init__(self):
        if min(self.max_tokens, self.long_sentence) < 1:
            raise ValueError("max_tokens and long_sentence must be positive")


def choose_split_points(
    positions: list[int], penalties: list[int], max_tokens: int, open_end: bool = False
) -> list[int]:
    """Choose the minimum-cost split points from ascending ``positions``, always including the last.

    A sequence costs its unused capacity plus the penalty of its split point. Splitting at ``p``
    after a split at ``q`` costs ``best(q) + q + max_tokens - p``, so the optimal ``q`` within range
    minimises ``best(q) + q``. A monotonic queue finds it in constant time. Set ``open_end`` when
    more tokens will follow; the last sequence's unused capacity is then ignored.
    """
    # Each entry is (best cost + position, position, backpointer to the previous split's entry).
    queue = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        entry = (queue[0][0] + max_tokens + penalty, position, queue[0])
        while queue[-1][0] >= entry[0]:
            queue.pop()
        queue.append(entry)

    entry = queue.pop()
    splits = [entry[1]]
    entry = (
        min(queue, key=lambda candidate: candidate[0] - candidate[1])
        if open_end
        else entry[2]
    )
    while entry[2]:
        splits.append(entry[1])
        entry = entry[2]
    return splits[::-1]


def _ends_sentence(words: TokenizedBatch) -> np.ndarray:
    text_bytes = np.frombuffer(words.data, np.uint8)
    last_bytes = text_bytes[words.ends - 1]
    end_marks = np.where(
        np.isin(last_bytes, _CLOSERS), text_bytes[words.ends - 2], last_bytes
    )
    return np.isin(end_marks, _SENTENCE_MARKS) | np.isin(
        text_bytes[words.ends], _LINE_BREAKS
    )


class _Packer:
    """Buffer of a span's tokens that await packing, with their document and sentence boundaries."""

    def __init__(self, config: Packing, encoder: Encoder, first_sequence_id: int):
        self._packing = config
        self._encoder = encoder
        self._next_sequence = first_sequence_id
        self._ids = np.empty(0, "<u4")
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = self._doc_tokens = self._sentence_ends = np.empty(0, np.int64)

    def add(self, docs: pa.RecordBatch) -> None:
        """Append documents in chunks to keep intermediate arrays small."""
        for chunk in split_batches([docs]):
            self._append(chunk)

    def _append(self, docs: pa.RecordBatch) -> None:
        words = TokenizedBatch(docs["text"])
        token_ids, offsets, word_ends = self._encoder.encode(docs["text"], words)
        sentence_ends = (word_ends + words.owners)[_ends_sentence(words)]
        doc_tokens = np.diff(offsets) + 1
        self._sentence_ends = np.append(
            self._sentence_ends, len(self._ids) + sentence_ends
        )
        self._doc_ends = np.append(
            self._doc_ends, len(self._ids) + np.cumsum(doc_tokens)
        )
        self._doc_tokens = np.append(self._doc_tokens, doc_tokens)
        self._doc_ids = pa.concat_arrays([self._doc_ids, docs["doc_id"]])
        self._ids = np.append(
            self._ids, np.insert(token_ids, offsets[1:], self._packing.end_id)
        )

    def settle(self, more_to_come: bool) -> Iterator[pa.RecordBatch]:
        """Yield the segments of all finalised sequences and drop their tokens from the buffer."""
        if not len(self._ids):
            return
        splits = choose_split_points(
            *self._possible_cuts(), self._packing.max_tokens, more_to_come
        )
        splits = splits[:-_LOOKAHEAD_SEQUENCES] if more_to_come else splits
        if not splits:
            return
        yield self._pieces(np.array([0, *splits]))
        n_packed_tokens = splits[-1]
        n_packed_docs = np.searchsorted(self._doc_ends, n_packed_tokens, "right")
        self._next_sequence += len(splits)
        self._ids = self._ids[n_packed_tokens:]
        self._sentence_ends = (
            self._sentence_ends[self._sentence_ends > n_packed_tokens] - n_packed_tokens
        )
        self._doc_ends = self._doc_ends[n_packed_docs:] - n_packed_tokens
        self._doc_tokens, self._doc_ids = (
            self._doc_tokens[n_packed_docs:],
            self._doc_ids[n_packed_docs:],
        )

    def _possible_cuts(self) -> tuple[list[int], list[int]]:
        config, no_split = self._packing, sys.maxsize
        penalties = np.full(len(self._ids) + 1, no_split)
        penalties[self._sentence_ends] = config.sentence_penalty
        # Keep the end token with its document's last sentence.
        penalties[self._doc_ends - 1] = no_split
        penalties[self._doc_ends] = penalties[0] = 0

        boundaries = np.flatnonzero(penalties < no_split)
        stride = min(config.long_sentence, config.max_tokens)
        split_counts = (np.diff(boundaries) - 1) // stride
        fragment_ends = np.repeat(
            boundaries[:-1], split_counts
        ) + stride * concat_ranges(np.ones_like(split_counts), split_counts)
        penalties[fragment_ends] = config.fragment_penalty
        positions = np.flatnonzero(penalties < no_split)[1:]
        return positions.tolist(), penalties[positions].tolist()

    def _pieces(self, splits: np.ndarray) -> pa.RecordBatch:
        boundaries = np.union1d(splits, self._doc_ends[self._doc_ends < splits[-1]])
        starts = boundaries[:-1]
        doc_indices = np.searchsorted(self._doc_ends, starts, "right")
        seq_indices = np.searchsorted(splits, starts, "right") - 1
        seq_lengths = np.diff(splits)
        padding = np.where(
            seq_lengths & (seq_lengths - 1), self._packing.max_tokens - seq_lengths, 0
        )
        return pa.record_batch(
            {
                "doc_id": self._doc_ids.take(doc_indices),
                "start": starts - (self._doc_ends - self._doc_tokens)[doc_indices],
                "length": np.diff(boundaries),
                "doc_tokens": self._doc_tokens[doc_indices],
                "sequence_id": self._next_sequence + seq_indices,
                "offset": starts - splits[seq_indices],
                "padding": np.where(
                    boundaries[1:] == splits[seq_indices + 1], padding[seq_indices], 0
                ),
                "ids": to_binary_array(self._ids, boundaries),
            }
        )


def pack_documents(docs: DataFrame, tokenizer_json: str, config: Packing) -> DataFrame:
    """Tokenise the documents and pack them into sequences in id order.

    ``tokenizer_json`` is the content of a ``tokenizers`` JSON file. Each row contributes its token
    ids followed by ``config.end_id``, so an empty or null text is one token. Duplicate rows are
    each packed. Null ids sort first, and ties are broken by a hash of the text.

    Returns one row per document segment: ``doc_id``; ``start`` and ``length`` within the document's
    ``doc_tokens``; ``sequence_id`` (increasing but not consecutive) and ``offset`` within that
    sequence; the ``padding`` after the segment; and ``ids`` as little-endian unsigned 32-bit
    integers. A sequence is padded to ``max_tokens`` unless its length is a power of two.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    horizon_bytes = HORIZON_BYTES.get(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in rebatch_by_key(batches, horizon_bytes):
            if packer is None:
                packer = _Packer(
                    config,
                    Encoder(tokenizer_broadcast.value),
                    batch["span"][0].as_py() << 36,
                )
            yield from packer.settle(more_to_come=True)
            packer.add(batch)
        if packer is not None:
            yield from packer.settle(more_to_come=False)

    return _partition_by_span(select_id_and_text(docs)).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def _partition_by_span(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the documents, with one ``span`` per partition.

    Spark's built-in range partitioning balances rows instead of bytes and resamples its bounds for
    each action, so two actions on the same result would produce different sequences.
    """
    spark = docs.sparkSession
    row_bytes = octet_length("text").cast("long") + 1
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
    n_spans = min(math.ceil(total_bytes / SPAN_BYTES.get(spark)), _MAX_SPANS)
    # Use the input partition id as the last key so large runs of identical rows can be split.
    keys = {
        "id_key": coalesce("doc_id", lit(-(2**63))),
        "text_key": xxhash64("text"),
        "origin": spark_partition_id().cast("long"),
    }
    keyed = docs.withColumns(keys)
    sampled = keyed.filter(
        rand(0) * (total_bytes / n_spans / _SAMPLES_PER_SPAN) < row_bytes
    )
    sample_keys = np.sort(_sort_keys(*sampled.select(*keys).toArrow().columns))
    quantile_indices = (
        np.arange(1, n_spans if len(sample_keys) else 0) * len(sample_keys) // n_spans
    )
    bounds = spark.sparkContext.broadcast(sample_keys[quantile_indices])

    @arrow_udf("int")
    def assign_span(*columns: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds.value, _sort_keys(*columns), "right"), pa.int32()
        )

    partitioned = keyed.withColumn("span", assign_span(*keys)).repartitionById(
        n_spans, "span"
    )
    return partitioned.sortWithinPartitions("id_key", "text_key").select(
        "span", "doc_id", "text"
    )


def _sort_keys(*columns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode each row of the bigint columns as an order-preserving byte string."""
    signed_keys = np.column_stack([column.to_numpy() for column in columns])
    return (
        (signed_keys ^ np.int64(-(2**63)))
        .astype(">i8")
        .view(f"S{8 * len(columns)}")
        .ravel()
    )
