"""Tests for lossless WARC round trips and the handling of deliberately corrupted archives."""

import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from civitally.llm import warc
from civitally.llm.warc_format import build_archive, build_record, read_records
from tests.helpers import create_dataframe, collect_sorted_rows
from tests.llm.corpus import generate_text

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2025-05-05T12:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}
VALID_RECORD = build_record(FIELDS, b"payload")
compress = zstandard.ZstdCompressor(write_checksum=True).compress


def get_record_errors(archive):
    return [record.error for record in read_records(archive, max_record_bytes=10_000)]


@pytest.mark.parametrize("is_huge", [False, True])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, request, configure, is_huge
):
    if is_huge:
        request.getfixturevalue("small_limits")
        configure(warc.ARCHIVE_BYTES.key, 20_000)
    rng = random.Random(15)
    large_html = "é" * 500
    small_html = "x" * 999
    rows = [
        (n, f"http://example.org/{n}", f"<p>{generate_text(rng, 99)}</p>")
        for n in range(100, 300)
    ]
    rows += [
        (n, "http://example.org/a b\r\nWARC-Type: é", large_html)
        for n in (None, 99, *range(100))
    ]
    rows += [
        (-1, None, small_html),
        (-2, "", small_html),
        (-3, None, None),
        (None, None, "\r\n\r\n\x00"),
    ]
    rows += [(-4, "u", "\r\n" * 2_000_000)]
    pages_df = create_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)
    archive_dir = tmp_path / "archives"

    warc.write_archives(
        pages_df.selectExpr("*", "1 AS digest", "2 AS size", "3 AS text"),
        str(archive_dir),
    )
    records_df = warc.read_archives(spark, str(archive_dir), strict=True)

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 99
        record_fields = (
            ("revisit", 99, b"") if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert collect_sorted_rows(records_df.select(*columns)) == collect_sorted_rows(
        build_expected_row(*row) for row in rows
    )
    (response_id,) = (
        records_df.filter("page_id = 99")
        .selectExpr("headers['warc-record-id']")
        .first()
    )
    references_df = records_df.selectExpr(
        "record_type", "headers['warc-refers-to']"
    ).distinct()
    assert collect_sorted_rows(references_df) == [
        ("response", None),
        ("revisit", response_id),
    ]
    restored_df = warc.restore_payloads(records_df).select("page_id", "payload")
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        (n, (html or "").encode()) for n, _, html in rows
    )
    assert (
        warc.restore_payloads(records_df.filter("page_id = 0")).first().payload is None
    )
    archives = [file.read_bytes() for file in archive_dir.glob("*.warc.zst")]
    assert len(archives) > (5 if is_huge else 1)
    assert any(
        archive.startswith(struct.pack("<I", 0x184D2A5D)) for archive in archives
    )


@pytest.mark.parametrize("pack", [bytes, compress])
def test_reads_plain_and_compressed_dictionaries(pack):
    rng = random.Random(16)
    blocks = [generate_text(rng, 50).encode() for _ in range(200)]
    records = [build_record(FIELDS, block) for block in blocks]
    dictionary = zstandard.train_dictionary(2000, records, k=64, d=8)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    dictionary_bytes = pack(dictionary.as_bytes())
    frames = b"".join(map(compressor.compress, records))

    archive = (
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes))
        + dictionary_bytes
        + frames
    )

    assert [record.block for record in read_records(archive, 10_000)] == blocks
    assert [
        record.block for record in read_records(build_archive(records), 10_000)
    ] == blocks
    assert all(get_record_errors(frames))
    assert "dictionary" in get_record_errors(archive[:20])[0]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (compress(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "version"),
        (compress(VALID_RECORD.replace(b"Length: 7", b"Length: 6")), "content-length"),
        (
            compress(VALID_RECORD.replace(b"WARC-Date", b"WARC-Data")),
            "warc-date is missing",
        ),
        (compress(VALID_RECORD.replace(b"2025-", b"May ")), "malformed warc-date"),
        (
            compress(VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type")),
            "malformed header",
        ),
        (compress(VALID_RECORD.replace(b"payload", b"paylaod")), "digest"),
        (compress(VALID_RECORD[:-2]), "blank line"),
        (compress(VALID_RECORD * 2), "content-length"),
        (compress(build_record(FIELDS, bytes(300_000))), "more than"),
        (compress(VALID_RECORD)[:-4] + b"oops", "checksum"),
        (b"stray bytes", "no Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_without_affecting_other_records(damaged, error):
    previous_error, actual_error, next_error = get_record_errors(
        compress(VALID_RECORD) + damaged + compress(VALID_RECORD)
    )

    assert (previous_error, next_error) == (None, None) and error in actual_error


def test_truncation_is_reported_at_any_offset():
    frame = compress(VALID_RECORD)

    for offset in range(1, len(frame)):
        first_error, second_error = get_record_errors(frame + frame[:offset])
        assert first_error is None and second_error


def test_corrupt_record_yields_error_row_or_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress(VALID_RECORD) + compress(VALID_RECORD)[:-9]
    )

    rows = warc.read_archives(spark, str(tmp_path)).select("payload", "error").collect()

    assert rows == [(b"payload", None), (None, "the archive ends inside a frame")]
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path), strict=True).collect()
