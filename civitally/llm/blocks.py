"""Corpus-wide counts for high-cardinality keys, with roughly one key per word.

Exploding n-grams into rows, counting them and joining the counts back would shuffle about twenty
times the corpus size. Instead, documents are stored in blocks of a few megabytes. Each block
pre-aggregates its keys and sends one sorted run to each shard of the key space. The shard returns
the totals in the same order, so keys are shuffled once and positions are never shuffled. Even a
hot key reaches its shard only once per block, which limits skew.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from civitally.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
)
from civitally.llm.batches import rebatch_by_key, release_memory
from civitally.settings import IntSetting
from civitally.storage.paths import SharedPath
from civitally.storage.scratch import materialize

# Bytes of text per block and keys per shard. These settings bound per-task memory usage.
BLOCK_BYTES = IntSetting("spark.civitally.blockBytes", 6 << 20)
KEYS_PER_SHARD = IntSetting("spark.civitally.keysPerShard", 1 << 19)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = Lock()
# By default Parquet buffers 100 rows, however large, before checking the row group size.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled": "false",
}
_REQUEST_SCHEMA = (
    "shard long, block long, set_aside boolean, keys binary, counts binary"
)
_REPLY_SCHEMA = (
    "shard long, block long, totals binary, other_totals binary, distinct_keys long"
)
_TOTALS_SCHEMA = "block long, totals binary, other_totals binary, distinct_keys long"


class Block(NamedTuple):
    """A block's documents and the scalar values of its block-level columns."""

    rows: pa.RecordBatch
    columns: dict[str, pa.Scalar]

    def totals(self, keys: np.ndarray, column: str = "totals") -> np.ndarray:
        """Return each key's corpus-wide count. ``keys`` must be this block's keys in ``count_keys``."""
        if not len(keys):
            return np.zeros(0, np.int64)
        return _decompress_counts(self.columns[column].as_py())[
            np.unique(keys, return_inverse=True)[1]
        ]


def materialize_wide_rows(
    df: DataFrame, directory: SharedPath | None = None
) -> DataFrame:
    """Call ``materialize`` with options for wide rows, and clean up its shuffle files immediately."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df, directory, **_WIDE_ROW_PARQUET_OPTIONS)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. With concurrent jobs, only the one that enabled it resets it."""
    with _SHUFFLE_CLEANUP_LOCK:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            with _SHUFFLE_CLEANUP_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_blocks(docs_df: DataFrame, by: str | None = None) -> DataFrame:
    """Store rows with a ``text`` column as compressed blocks: ``block, n_rows, n_bytes, rows``.

    Each row gets a unique ID in ``row``, and a block takes the ID of its first row. If ``by`` is
    set, each block holds a single value of that string column, which is also stored in ``part``.
    """
    block_bytes = BLOCK_BYTES.get(docs_df.sparkSession)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in rebatch_by_key(batches, block_bytes, by):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {
                    "block": batch["row"][:1],
                    "part": batch[by][:1] if by else [""],
                    "n_rows": [len(batch)],
                    "n_bytes": [batch.nbytes],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )

    indexed_df = docs_df.withColumn("row", monotonically_increasing_id())
    schema = "block long, part string, n_rows long, n_bytes long, rows binary"
    return materialize_wide_rows(indexed_df.mapInArrow(compress, schema))


def join_to_blocks(blocks_df: DataFrame, per_block_df: DataFrame) -> DataFrame:
    """Left join the blocks to ``per_block_df``, which must have at most one row per block.

    Its rows are compressed and grow with the corpus, so a sort-merge join is forced to stop Spark
    from underestimating their size and broadcasting them.
    """
    return blocks_df.join(per_block_df.hint("merge"), "block", "left")


def map_blocks(
    blocks_df: DataFrame,
    func: Callable[[Block], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each block. Each task decompresses one block at a time."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                columns = {name: batch[name][index] for name in batch.column_names}
                rows = pa.ipc.open_stream(
                    columns.pop("rows").as_buffer()
                ).read_next_batch()
                yield func(Block(rows, columns))
                release_memory()

    return blocks_df.mapInArrow(apply, schema)


def count_keys(
    blocks_df: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    bytes_per_key: int,
    lookup_only_part: str | None = None,
    holdout_part: str | None = None,
    elect: bool = False,
) -> DataFrame:
    """Count the keys returned by ``extract_keys`` across all blocks.

    Keys must be uniformly distributed 64-bit hashes. Pass the materialized result to
    ``join_to_blocks`` and read it with ``Block.totals``. Its ``distinct_keys`` column sums to the
    number of distinct keys counted. ``bytes_per_key`` estimates the bytes of text per distinct key
    in a block and determines the number of shards.

    Blocks whose ``part`` is ``lookup_only_part`` receive the totals without contributing to them.
    Blocks in ``holdout_part`` also receive counts that exclude that part, in ``other_totals``. With
    ``elect``, totals are doubled and the low bit flags the first block that contains the key.
    """
    corpus_bytes = blocks_df.agg(F.sum("n_bytes")).first()[0] or 1
    num_shards = math.ceil(
        corpus_bytes / bytes_per_key / KEYS_PER_SHARD.get(blocks_df.sparkSession)
    )
    total_dtype = np.min_scalar_type(4 * corpus_bytes)

    def build_requests(block: Block) -> pa.RecordBatch:
        part = block.columns["part"].as_py()
        keys, counts = np.unique(extract_keys(block.rows["text"]), return_counts=True)
        shard_ids = (
            (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
        ).view(np.int64)
        offsets = run_offsets(shard_ids)
        return pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "block": pa.repeat(block.columns["block"], len(offsets) - 1),
                "set_aside": pa.repeat(part == holdout_part, len(offsets) - 1),
                "keys": to_binary_array(keys, offsets),
                "counts": to_binary_array(
                    counts.astype(np.uint32) * (part != lookup_only_part), offsets
                ),
            }
        )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        return _sum_shard(
            requests.sort_by("block") if elect else requests, total_dtype, elect
        )

    def merge_replies(replies: pa.Table) -> pa.Table:
        return _merge_block_totals(replies, total_dtype)

    replies_df = (
        map_blocks(blocks_df, build_requests, _REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _REPLY_SCHEMA)
    )
    return materialize_wide_rows(
        replies_df.groupBy("block").applyInArrow(merge_replies, _TOTALS_SCHEMA)
    )


def _sum_shard(requests: pa.Table, total_dtype: np.dtype, elect: bool) -> pa.Table:
    keys, offsets = from_binary_array(requests["keys"], np.uint64)
    counts, _ = from_binary_array(requests["counts"], np.uint32)
    key_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_ids, counts).astype(total_dtype)

    is_holdout = requests["set_aside"].to_numpy()
    holdout_idx = np.flatnonzero(np.repeat(is_holdout, np.diff(offsets)))
    other_totals = totals - np.bincount(
        key_ids[holdout_idx], counts[holdout_idx], len(totals)
    ).astype(total_dtype)

    reply_totals = totals[key_ids]
    if elect:
        reply_totals *= 2
        reply_totals[np.unique(key_ids, return_index=True)[1]] += 1

    distinct_keys = np.zeros(len(requests), np.int64)
    distinct_keys[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "totals": to_binary_array(reply_totals, offsets),
            "other_totals": to_binary_array(
                other_totals[key_ids[holdout_idx]],
                lengths_to_offsets(np.diff(offsets) * is_holdout),
            ),
            "distinct_keys": distinct_keys,
        }
    )


def _merge_block_totals(replies: pa.Table, total_dtype: np.dtype) -> pa.Table:
    replies = replies.sort_by("shard")
    return pa.table(
        {
            "block": replies["block"][:1],
            "totals": [
                _compress_counts(from_binary_array(replies["totals"], total_dtype)[0])
            ],
            "other_totals": [
                _compress_counts(
                    from_binary_array(replies["other_totals"], total_dtype)[0]
                )
            ],
            "distinct_keys": [replies["distinct_keys"].to_numpy().sum()],
        }
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    """Split counts into byte planes and compress them, since their high bytes are nearly all zero."""
    return zstandard.compress(
        counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel()
