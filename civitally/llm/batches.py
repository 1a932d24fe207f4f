"""Helpers for passing documents to Python workers in size-bounded Arrow batches."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from civitally.llm.arrays import lengths_to_offsets, run_offsets

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * SLICE_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Each task holds several off-heap copies of its batch: in a growing vector, the socket buffer
    and the Python worker. At Spark's default batch size this takes hundreds of megabytes.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def to_valid_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_digest() -> Column:
    """Return the text's SHA-256 digest, used to join results back to every row with that text."""
    return unhex(sha2(to_valid_text(), 256)).alias("digest")


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` as a non-null string, and ``extra_cols``.

    This projection is the input to Python workers, so it also limits the Arrow batch size.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(
        col("doc_id").cast("long"), to_valid_text().alias("text"), *extra_cols
    )


def row_as_struct() -> Column:
    """Nest all columns in a ``doc`` struct to avoid column name collisions."""
    return struct("*").alias("doc")


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    # Use the same allocator as NumPy, so each library can reuse memory freed by the other.
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def _slice_bounds(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = run_offsets(start_offsets // target_bytes).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches, each with under ``target_bytes`` of text excluding its last row."""
    for batch in batches:
        for row_slice in _slice_bounds(batch["text"], target_bytes):
            yield batch[row_slice]
        release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], target_bytes: int, key_col: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes``, each with one ``key_col`` value if set."""
    buffers = defaultdict(list)
    buffered_bytes = defaultdict(int)
    for batch in split_batches(batches, min(target_bytes, SLICE_BYTES)):
        for key in batch[key_col].unique().to_pylist() if key_col else [None]:
            key_batch = (
                batch.filter(pc.equal(batch[key_col], key)) if key_col else batch
            )
            buffers[key].append(key_batch)
            buffered_bytes[key] += key_batch.nbytes
            if buffered_bytes[key] >= target_bytes:
                del buffered_bytes[key]
                yield pa.concat_batches(buffers.pop(key))
                release_memory()
    yield from map(pa.concat_batches, buffers.values())


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_cols`` as an Arrow UDF, one slice at a time."""

    @arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        slices = _slice_bounds(columns[0], SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark as nondeterministic, or the optimiser may duplicate the call in each filter and field access.
    return apply.asNondeterministic()(to_valid_text(), *extra_cols)
