"""Serialize WARC 1.1 records, and scan an archive while recovering from corruption."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSION_LINE_RE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_RE = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_RE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_PARTIAL_RECORD_HEADERS = {"warc-truncated", "warc-segment-number"}
# Some web servers end lines with LF instead of CRLF.
_HTTP_HEADER_END_RE = re.compile(rb"\n\r?\n")
_READ_BYTES = 1 << 20
_STEP_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 16


class Record(NamedTuple):
    """A valid record and its byte range in the file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def http_head(self) -> bytes:
        """The block's leading HTTP headers, if any, including the terminating blank line."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return b""
        blank_line = _HTTP_HEADER_END_RE.search(self.block)
        return self.block[: blank_line.end()] if blank_line else self.block

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers."""
        return self.block[len(self.http_head) :]


class Gap(NamedTuple):
    """A byte range with no valid record, and the reason for its first validation failure."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The argument is the reason code."""


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(header_value: str) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into (algorithm, bytes), or None if either is unrecognized."""
    algorithm, _, encoded = header_value.partition(":")
    if (algorithm := algorithm.lower()) not in ("md5", "sha1", "sha256", "sha512"):
        return None
    encoded = encoded.rstrip("=")
    try:
        if len(encoded) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(encoded)
        return algorithm, base64.b32decode(
            encoded + "=" * (-len(encoded) % 8), casefold=True
        )
    except ValueError:
        return None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None headers and adding the block's length and digest."""
    computed = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **computed}.items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def recover_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record | Gap]:
    """Yield every valid record in a plain or gzipped archive, and gaps covering all other bytes.

    After a validation failure, the scan resumes at the next byte without trusting the corrupt
    record's declared length. It resynchronizes at the next gzip member or version line that passes
    all checks.
    """
    source = _BufferedFileView(file)
    offset, gap = 0, None
    while offset < source.size:
        try:
            records = _read_records_at(source, offset, max_record_bytes)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, source.size, error.args[0])
            offset = source.next_possible_start(offset + 1)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from records
        offset, gap = records[-1].end, None
    if gap:
        yield gap


class _BufferedFileView:
    """A file view that supports bytes-style slicing, backed by a single read buffer."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.seek(0, 2)

    def __getitem__(self, byte_range: slice) -> bytes:
        start = min(byte_range.start, self.size)
        stop = min(byte_range.stop, self.size)
        if start < self._start or stop > self._start + len(self._buffer):
            self._start = self._file.seek(start)
            self._buffer = self._file.read(max(stop - start, _READ_BYTES))
        return self._buffer[start - self._start : stop - self._start]

    def next_possible_start(self, offset: int) -> int:
        for start in range(offset, self.size, _STEP_BYTES):
            if match := _RECORD_START_RE.search(self[start : start + _STEP_BYTES + 16]):
                return start + match.start()
        return self.size


def _read_records_at(
    source: _BufferedFileView, start: int, max_bytes: int
) -> list[Record]:
    if source[start : start + len(_GZIP_MAGIC)] != _GZIP_MAGIC:
        return [_parse_record(source, start, max_bytes)]
    content, end = _decompress_gzip_member(source, start, max_bytes)
    records = [_parse_record(content, 0, max_bytes)]
    while records[-1].end < len(content):
        records.append(_parse_record(content, records[-1].end, max_bytes))
    return [record._replace(start=start, end=end) for record in records]


def _decompress_gzip_member(
    source: _BufferedFileView, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the gzip member at `offset` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := source[offset : offset + _STEP_BYTES]):
            raise _CorruptRecordError("truncated")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("too_large")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(
    source: _BufferedFileView | bytes, start: int, max_bytes: int
) -> Record:
    head = source[start : start + _MAX_HEADER_BYTES]
    if not _VERSION_LINE_RE.match(head):
        raise _CorruptRecordError("no_version_line")
    if (header_size := head.find(_BLANK_LINE)) < 0:
        raise _CorruptRecordError("bad_header")
    headers = _parse_headers(head[:header_size])
    if (length := int(headers["content-length"])) > max_bytes:
        raise _CorruptRecordError("too_large")
    block_start = start + header_size + len(_BLANK_LINE)
    end = block_start + length + len(_BLANK_LINE)
    if (trailer := source[block_start + length : end]) != _BLANK_LINE:
        raise _CorruptRecordError(
            "bad_length" if len(trailer) == len(_BLANK_LINE) else "truncated"
        )
    record = Record(start, end, headers, source[block_start : block_start + length])
    if not _has_valid_digest(record):
        raise _CorruptRecordError("bad_digest")
    return record


def _has_valid_digest(record: Record) -> bool:
    """Verify the block digest, or fall back to the payload digest, as many crawlers write only it."""
    if expected := parse_digest(record.headers.get("warc-block-digest", "")):
        return hashlib.new(expected[0], record.block).digest() == expected[1]
    expected = parse_digest(record.headers.get("warc-payload-digest", ""))
    if expected and _has_plain_payload(record):
        return hashlib.new(expected[0], record.payload).digest() == expected[1]
    return True


def _has_plain_payload(record: Record) -> bool:
    """Return whether the stored payload is exactly the bytes that the payload digest covers."""
    return (
        record.headers["warc-type"] in ("response", "resource")
        and _PARTIAL_RECORD_HEADERS.isdisjoint(record.headers)
        and b"\ntransfer-encoding:" not in record.http_head.lower()
    )


def _parse_headers(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    # A truncated header runs into the next record's header, which produces duplicate fields.
    required = [name for name, _, _ in fields if name.lower() in _REQUIRED_HEADERS]
    if not (
        all(colon for _, colon, _ in fields)
        and len(required)
        == len(_REQUIRED_HEADERS & headers.keys())
        == len(_REQUIRED_HEADERS)
        and re.fullmatch("[0-9]{1,18}", headers["content-length"])
    ):
        raise _CorruptRecordError("bad_header")
    return headers
