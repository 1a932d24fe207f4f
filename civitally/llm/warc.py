"""Write pages to Zstandard-compressed WARC files, and read those files into a DataFrame.

File I/O goes through Spark, so archives can be stored on any filesystem it supports, and failed or
retried tasks leave no partially written archives.
"""

import re
import string
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from civitally.llm import warc_format
from civitally.llm.batches import rebatch_by_key, to_valid_text
from civitally.operators.joins import join_lookup, semi_join, salted_join
from civitally.settings import IntSetting
from civitally.storage.paths import SharedPath

# Target uncompressed size of the pages in one archive, in bytes.
ARCHIVE_BYTES = IntSetting("spark.civitally.archiveBytes", 32 << 20)

SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})\b", re.IGNORECASE
)
_BATCH_BYTES = 4 << 20
_MAX_CONCURRENT_RENAMES = 32
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id``, ``url``, ``html`` row to a new ``output_dir``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the highest id become response records, and
    the rest become revisit records that reference it and omit the payload. Null ids sort lowest.
    A null URL becomes ``about:blank``, and invalid URL characters are percent-encoded. Records are
    timestamped with ``captured_at``, which defaults to now. Identical rows produce identical
    records.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archive_bytes = ARCHIVE_BYTES.get(pages_df.sparkSession)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, archive_bytes):
            records = [
                _build_page_record(warc_date, **page) for page in batch.to_pylist()
            ]
            yield pa.record_batch({"archive": [warc_format.build_archive(records)]})

    captures_df = _with_originals(pages_df, warc_date, min_revisit_bytes)
    archives_df = captures_df.mapInArrow(compress, "archive binary")
    # The text writer passes bytes through unchanged but appends a line separator to each row.
    # Use an empty skippable frame as the separator, since every Zstandard reader ignores it.
    archives_df.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(
        output_dir,
        compression="none",
        lineSep=warc_format.EMPTY_SKIPPABLE_FRAME.decode(),
    )
    _rename_archive_files(SharedPath(pages_df.sparkSession, output_dir))


def _rename_archive_files(output_dir: SharedPath) -> None:
    """Replace the ``.txt`` suffix. Renames block on storage I/O, so they run concurrently."""
    stems = [
        name.removesuffix(".txt")
        for name in output_dir.child_names()
        if name.endswith(".txt")
    ]

    def rename_files(worker_index: int) -> None:
        for stem in stems[worker_index::_MAX_CONCURRENT_RENAMES]:
            (output_dir / f"{stem}.txt").rename_to(output_dir / f"{stem}{SUFFIX}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_files, range(min(len(stems), _MAX_CONCURRENT_RENAMES))))


def _with_originals(
    pages_df: DataFrame, warc_date: str, min_revisit_bytes: int
) -> DataFrame:
    """Add each page's digest, size and record id, and link revisits to their original response."""
    payload = to_valid_text("html").cast("binary")
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        to_valid_text("url").alias("url"),
        payload.alias("text"),
        unhex(sha1(payload)).alias("digest"),
        octet_length(payload).alias("size"),
    )
    record_key = concat_ws(" ", lit(warc_date), F.hex("digest"), md5("url"), "page_id")
    pages_df = pages_df.withColumn("record_id", unhex(md5(record_key)))
    original = F.max(struct("page_id", "record_id")).alias("original")
    originals = pages_df.where(col("size") >= min_revisit_bytes).groupBy(
        "digest", "size"
    )
    originals = originals.agg(original, count("*").alias("copies"))
    originals = originals.where("copies > 1").drop("copies")
    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    return join_lookup(pages_df, originals, ["digest", "size"], "left").withColumns(
        {
            "original": when(is_revisit, col("original")),
            "text": when(is_revisit, lit(b"")).otherwise(col("text")),
        }
    )


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=3).urn}>"


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    text: bytes,
    digest: bytes,
    size: int,
    record_id: bytes,
    original: dict | None,
) -> bytes:
    url = quote(url, safe=string.punctuation) or _PLACEHOLDER_URL
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    warc_headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Profile": None if original is None else _REVISIT_PROFILE,
        "WARC-Refers-To": original and _format_urn(original["record_id"]),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(digest),
        "Page-ID": page_id,
        "Refers-To-Page-ID": original and original["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = warc_format.build_header_block("HTTP/1.1 200 OK", http_headers) + text
    return warc_format.build_record(warc_headers, block)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` into a DataFrame with one row per record.

    Validates frame checksums, versions, required headers, lengths and digests. If ``strict``, a
    record that is invalid or exceeds ``max_record_bytes`` fails the job. Otherwise it produces a
    row with only ``file``, ``offset``, ``frame_bytes`` and ``error`` set.

    Valid records have ``record_type``, ``url``, ``headers`` (keyed by lowercase name), ``payload``,
    ``payload_bytes`` and a hex ``payload_digest``. The last two describe the full payload, even for
    revisit records, which omit it. ``page_id`` and ``refers_to`` are null unless set by
    ``write_archives``. Each task loads one compressed file at a time, which Spark limits to 2 GB.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in warc_format.read_records(
                    content.as_py(), max_record_bytes
                ):
                    if record.error and strict:
                        raise ValueError(
                            f"{file_path} at byte {record.offset}: {record.error}"
                        )
                    rows.append(_record_to_row(file_path, record))
                    buffered_bytes += record.length + len(record.block or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)

    files_df = spark.read.load(
        path, format="binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    records_df = files_df.select("path", "content").mapInArrow(
        decode, from_arrow_schema(_RECORD_ARROW_SCHEMA)
    )
    return records_df.withColumns(
        {
            "page_id": col("headers")["page-id"].try_cast("long"),
            "refers_to": col("headers")["refers-to-page-id"].try_cast("long"),
        }
    )


def restore_payloads(records_df: DataFrame) -> DataFrame:
    """Fill in revisit payloads in the output of ``read_archives`` by joining on payload digest.

    The payload is null if no input record contains it. Other rows are unchanged. The join is
    salted to avoid skew from pages with many revisits.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).drop("payload")
    non_revisits_df = records_df.where(~is_revisit)
    originals_df = semi_join(non_revisits_df, revisits_df.select("payload_digest"))
    payloads_df = originals_df.groupBy("payload_digest").agg(
        F.max("payload").alias("payload")
    )
    return non_revisits_df.unionByName(
        salted_join(revisits_df, payloads_df, ["payload_digest"], "left")
    )


def _record_to_row(file_path: str, record: warc_format.Record) -> dict:
    row = {"file": file_path, "offset": record.offset, "frame_bytes": record.length}
    if record.error:
        return row | {"error": record.error}
    http_head, payload = warc_format.split_http(record.headers, record.block)
    payload_bytes = len(payload)
    if record.headers["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_head)
        payload_bytes = int(length_match[1]) if length_match else None
    digest = warc_format.parse_digest(record.headers.get("warc-payload-digest", ""))
    return row | {
        "record_type": record.headers["warc-type"],
        "url": record.headers.get("warc-target-uri"),
        "headers": list(record.headers.items()),
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": digest[1].hex() if digest else None,
    }
