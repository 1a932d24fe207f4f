"""Detect and remove documents that contain an exact or approximate copy of a benchmark item.

The benchmark is indexed in blocks of bounded size, and each block's index is sent to the tasks that
read the documents. The search itself therefore needs no shuffle, and duplicates cannot cause skew.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from civitally.llm.batches import (
    select_id_and_text,
    apply_text_udf,
    split_batches,
    text_digest,
    row_as_struct,
    to_valid_text,
)
from civitally.llm.edit_search import ItemIndex
from civitally.llm.words import ALPHANUMERIC, TokenizedBatch, fold_case
from civitally.operators.frames import union_all
from civitally.operators.joins import join_lookup
from civitally.settings import IntSetting
from civitally.storage.scratch import materialize

# Bytes of benchmark text per index. The index takes about thirty times as much memory.
BENCHMARK_BYTES = IntSetting("spark.civitally.benchmarkBytes", 4 << 20)

_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "edits": pa.int64(),
        "digest": pa.binary(),
    }
)
_MATCH_SCHEMA = "doc_id long, item_id long, edits long, digest binary"
_CLOSEST_ARROW_TYPE = pa.struct({"edits": pa.int64(), "item_id": pa.int64()})
_CLOSEST_SCHEMA = "edits long, item_id long"


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item. Case and ASCII punctuation are always ignored.

    Up to ``edit_rate`` of an item's words may be inserted, deleted or replaced. Copies with that
    many random edits are found with probability ``recall``; exact copies are always found. Items
    shorter than ``min_words`` words are skipped because they occur in clean texts by chance.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 5

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 1 / 3 and 0 < self.recall < 1 and self.min_words >= 2
        ):
            raise ValueError(
                "need 0 <= edit_rate < 1/3, 0 < recall < 1 and min_words >= 2"
            )


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(fold_case(texts), ALPHANUMERIC)


class _IndexedItems:
    """Search index for one benchmark block, built on the driver and queried in tasks."""

    def __init__(self, block: DataFrame, tolerance: MatchTolerance):
        items = block.toArrow().sort_by("text")
        words = _tokenize(items["text"].combine_chunks())
        eligible_rows = np.flatnonzero(words.counts >= tolerance.min_words)
        sequences = [
            words.hashes[words.offsets[i] : words.offsets[i + 1]] for i in eligible_rows
        ]
        self._index = (
            ItemIndex(sequences, tolerance.edit_rate, tolerance.recall)
            if sequences
            else None
        )
        self._ids = items["item_id"].take(eligible_rows).to_pylist()

    def _search(self, texts: pa.Array) -> list[tuple[int, int | None, int]]:
        if self._index is None:
            return []
        words = _tokenize(texts)
        matches = self._index.search(words.hashes, words.offsets)
        return [(row, self._ids[item], edits) for (row, item), edits in matches.items()]

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per matching (document, item) pair."""
        for batch in split_batches(batches):
            rows = [
                {
                    "doc_id": batch["doc_id"][row].as_py(),
                    "item_id": item_id,
                    "edits": edits,
                    "digest": hashlib.sha256(batch["text"][row].as_buffer()).digest(),
                }
                for row, item_id, edits in self._search(batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(rows, _MATCH_ARROW_SCHEMA)

    def closest(self, texts: pa.Array) -> pa.Array:
        """Return each text's minimum ``(edits, item_id)``, null ids first, or null if unmatched."""
        best_matches = [None] * len(texts)
        matches = sorted(
            self._search(texts), key=lambda hit: (hit[2], hit[1] is not None, hit[1])
        )
        for row, item_id, edits in reversed(matches):
            best_matches[row] = edits, item_id
        return pa.array(best_matches, _CLOSEST_ARROW_TYPE)


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks that fit one index."""
    items = benchmark.select(
        col("item_id").cast("long"), to_valid_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BENCHMARK_BYTES.get(benchmark.sparkSession))
    block_id_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [items.filter(block_id_col == block_id) for block_id in range(num_blocks)]


def _find_matches(
    docs: DataFrame, blocks: list[DataFrame], tolerance: MatchTolerance
) -> DataFrame:
    indexes = (_IndexedItems(block, tolerance) for block in blocks)
    texts = select_id_and_text(docs)
    return union_all(
        materialize(texts.mapInArrow(i.matches, _MATCH_SCHEMA)) for i in indexes
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per matching (document row, item) pair: ``doc_id``, ``item_id``, the minimum
    word-level edit distance ``edits``, and the ``digest`` of the document's text.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column; its rows are deduplicated.
    """
    return _find_matches(docs, _split_benchmark(benchmark), tolerance)


def _with_closest_match(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``closest`` match (``edits``, ``item_id``).

    A single block needs only a map-side pass, however many rows are contaminated. With multiple
    blocks, the matches are aggregated and joined back on the text digest.
    """
    blocks = _split_benchmark(benchmark)
    if len(blocks) == 1:
        closest = apply_text_udf(
            _IndexedItems(blocks[0], tolerance).closest, _CLOSEST_SCHEMA
        )
        return docs.select(row_as_struct(), closest.alias("closest"))
    matches_by_digest = _find_matches(docs, blocks, tolerance).groupBy("digest")
    closest = matches_by_digest.agg(F.min(struct("edits", "item_id")).alias("closest"))
    return join_lookup(
        docs.select(row_as_struct(), text_digest()), closest, ["digest"], "left"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``contaminated``, and the ``item_id`` and ``edits``
    of the closest match (null if there is none). Ties are broken by the lowest item id.

    Null and empty texts are never flagged, and an empty benchmark flags no rows.
    """
    return _with_closest_match(docs, benchmark, tolerance).select(
        col("doc.doc_id").cast("long").alias("doc_id"),
        col("closest.edits").isNotNull().alias("contaminated"),
        "closest.item_id",
        "closest.edits",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    return (
        _with_closest_match(docs, benchmark, tolerance)
        .filter("closest.edits IS NULL")
        .select("doc.*")
    )
