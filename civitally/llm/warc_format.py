"""Serialize and parse Zstandard-compressed WARC files (ISO 28500 and its Zstandard proposal).

An archive may start with a skippable frame containing an optionally compressed dictionary,
followed by one frame per record. Other skippable frames may appear between or after the records.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the skippable frame
# that contains the dictionary.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC_PATTERN = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_SKIPPABLE_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_RECORDS = 400
_TRAINING_BYTES = 16 << 10
_MAX_DICTIONARY_BYTES = 16 << 20


class FormatError(ValueError):
    """Raised when archive data is malformed."""


class Record(NamedTuple):
    """A frame's position in the archive, with either its parsed content or an error message."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    block: bytes | None = None
    error: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(header_value: str) -> tuple[str, bytes] | None:
    """Parse a hex or base32 digest into (algorithm, value), or None for an unknown algorithm."""
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise FormatError(f"unreadable digest {header_value!r}") from error


def build_header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a start line, headers and a closing blank line, omitting None values."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build an uncompressed WARC record, adding the block digest and content length headers."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    return build_header_block(_SUPPORTED_VERSIONS[-1], headers) + block + _BLANK_LINE


def build_archive(records: Sequence[bytes], level: int = 3) -> bytes:
    """Compress records with a dictionary trained on them, or without one if there are too few."""
    step = -(-len(records) // _TRAINING_RECORDS)
    samples = [record[:_TRAINING_BYTES] for record in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dict_frame = (
            _DICTIONARY_MAGIC
            + struct.pack("<I", len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return b"".join([dict_frame, *map(compressor.compress, records)])


def split_http(headers: Mapping[str, str], block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header section (empty for non-HTTP blocks) and payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return b"", block
    http_head, _, payload = block.partition(_BLANK_LINE)
    return http_head, payload


def read_records(archive: bytes, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive, resuming at the next frame after corrupt data."""
    try:
        offset, decompressor = _load_dictionary(archive)
    except (FormatError, zstandard.ZstdError) as error:
        yield Record(0, len(archive), error=f"unreadable dictionary: {error}")
        return
    while offset < len(archive):
        try:
            if _SKIPPABLE_MAGIC_PATTERN.match(archive, offset):
                offset = _skippable_end(archive, offset)
                continue
            end = _frame_end(archive, offset)
            content = _decompress(decompressor, archive[offset:end], max_record_bytes)
        except (FormatError, zstandard.ZstdError) as error:
            end = archive.find(_FRAME_MAGIC, offset + 1)
            end = end if end >= 0 else len(archive)
            yield Record(offset, end - offset, error=str(error))
        else:
            try:
                yield Record(offset, end - offset, *_parse_record(content))
            except FormatError as error:
                yield Record(offset, end - offset, error=str(error))
        offset = end


def _load_dictionary(archive: bytes) -> tuple[int, zstandard.ZstdDecompressor]:
    if not archive.startswith(_DICTIONARY_MAGIC):
        return 0, zstandard.ZstdDecompressor()
    end = _skippable_end(archive, 0)
    content = archive[8:end]
    if content.startswith(_FRAME_MAGIC):
        content = _decompress(
            zstandard.ZstdDecompressor(), content, _MAX_DICTIONARY_BYTES
        )
    return end, zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _skippable_end(archive: bytes, offset: int) -> int:
    end = offset + 8 + int.from_bytes(archive[offset + 4 : offset + 8], "little")
    if end > len(archive):
        raise FormatError("the archive ends inside a skippable frame")
    return end


def _frame_end(archive: bytes, offset: int) -> int:
    """Find the end of the frame at ``offset`` by scanning its block headers (RFC 8878)."""
    header = archive[offset : offset + 18]
    if not header.startswith(_FRAME_MAGIC):
        raise FormatError("no Zstandard frame starts here")
    end = offset + zstandard.frame_header_size(header)
    is_last = False
    while not is_last and end + 3 <= len(archive):
        block_header = int.from_bytes(archive[end : end + 3], "little")
        is_last = block_header & 1
        is_rle = block_header >> 1 & 3 == 1
        end += 3 + (1 if is_rle else block_header >> 3)
    end += 4 * zstandard.get_frame_parameters(header).has_checksum
    if not is_last or end > len(archive):
        raise FormatError("the archive ends inside a frame")
    return end


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    chunks, total_bytes = [], 0
    for chunk in decompressor.read_to_iter(frame):
        chunks.append(chunk)
        total_bytes += len(chunk)
        if total_bytes > max_bytes:
            raise FormatError(f"the frame holds more than {max_bytes} bytes")
    return b"".join(chunks)


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate one record; return its headers (keyed by lowercase name) and block."""
    head, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _SUPPORTED_VERSIONS:
        raise FormatError(f"unknown version {version[:20]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name:
            raise FormatError(f"malformed header {line[:40]!r}")
        headers.setdefault(name.lower(), value.strip())
    for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise FormatError(f"the header {name} is missing")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise FormatError(f"malformed warc-date {headers['warc-date'][:40]!r}")

    if not body.endswith(_BLANK_LINE):
        raise FormatError("the record does not end with a blank line")
    block = body[: -len(_BLANK_LINE)]
    if (headers["content-length"].lstrip("0") or "0") != str(len(block)):
        raise FormatError(
            f"content-length is {headers['content-length'][:20]}, not {len(block)}"
        )
    _check_digest(headers, "warc-block-digest", block)
    http_head, payload = split_http(headers, block)
    # For revisit, partial and chunked records, the payload digest is not of the stored bytes.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if not (
        headers["warc-type"] == "revisit"
        or is_partial
        or b"chunked" in http_head.lower()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    elif "warc-payload-digest" in headers:
        parse_digest(headers["warc-payload-digest"])
    return headers, block


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    expected = parse_digest(headers.get(header_name, ""))
    if expected and hashlib.new(expected[0], content).digest() != expected[1]:
        raise FormatError(f"{header_name} does not match")
