"""Low-level WARC (ISO 28500) record encoding and streaming reads.

A record consists of a version line, header lines, a blank line, a block of ``Content-Length`` bytes
and two CRLFs, compressed as a separate gzip member. The reader decompresses incrementally, so its
memory usage is independent of file size and compression ratio.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
HEADER_TERMINATOR = LINE_END * 2
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS

READ_BYTES = 1 << 20
FEED_BYTES = 1 << 13
INFLATE_BYTES = 1 << 18
MAX_HEADER_BYTES = 1 << 24

BAD_GZIP = "bad_gzip"
TRUNCATED = "truncated"
BAD_HEADER = "bad_header"
BAD_LENGTH = "bad_length"
BAD_BLOCK_DIGEST = "bad_block_digest"
BAD_PAYLOAD_DIGEST = "bad_payload_digest"


class _FramingError(Exception):
    """The rest of a gzip member cannot be parsed into records. The argument is the fault code."""


@dataclass
class Record:
    """A WARC record read from the gzip member of ``length`` compressed bytes at ``offset``.

    Header names are lowercased. The payload is the block without its HTTP header, if it has one.
    """

    offset: int
    length: int | None = None
    headers: dict[str, str] = field(default_factory=dict)
    http_status: int | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_sha1: bytes | None = None
    fault: str | None = None


def labelled_sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def encode_record(headers: dict[str, str], block: bytes, level: int = 6) -> bytes:
    """Encode a record as one gzip member, adding the block digest and content length headers."""
    headers = headers | {
        "WARC-Block-Digest": labelled_sha1(block),
        "Content-Length": len(block),
    }
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in headers.items())]
    return zlib.compress(
        LINE_END.join(lines) + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        level,
        GZIP_WBITS,
    )


def read_records(file: BinaryIO, keep_payloads: bool = True) -> Iterator[Record]:
    """Yield every record of a seekable file, in order.

    A digest mismatch only sets ``fault`` on the affected record. After any other fault, the reader
    skips to the next gzip member that starts a record and reports the skipped bytes as one corrupt
    record.
    """
    reader = _GzipMemberReader(file)
    while reader.open_next():
        while True:
            record = Record(reader.start)
            try:
                if reader.is_used_up():
                    break
                _read_record(reader, record, keep_payloads)
                if reader.is_used_up():
                    record.length = reader.position - record.offset
            except _FramingError as error:
                reader.skip_to_next_record()
                record.fault, record.length = (
                    error.args[0],
                    reader.position - record.offset,
                )
                yield record
                break
            yield record


class _GzipMemberReader:
    """Streaming reader that decompresses a file one gzip member at a time."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._packed = memoryview(b"")
        self.start = self.position = 0

    def open_next(self) -> bool:
        self.start, self._inflater = self.position, zlib.decompressobj(GZIP_WBITS)
        self._plain = bytearray()
        return len(self._peek()) > 0

    def is_used_up(self) -> bool:
        return not self._plain and not self._inflate_more()

    def read(self, n_bytes: int) -> bytes:
        """Read exactly ``n_bytes``, raising ``_FramingError`` if the member ends first."""
        while len(self._plain) < n_bytes:
            if not self._inflate_more():
                raise _FramingError(BAD_LENGTH)
        data = bytes(self._plain[:n_bytes])
        del self._plain[:n_bytes]
        return data

    def read_header(self, limit: int) -> bytes:
        """Read through the next blank line; return ``b""`` if none is within ``limit`` bytes."""
        while (end := self._plain.find(HEADER_TERMINATOR, 0, limit)) < 0:
            if len(self._plain) >= limit or not self._inflate_more():
                return b""
        return self.read(end + len(HEADER_TERMINATOR))

    def skip_to_next_record(self) -> None:
        """Seek to the next gzip member that starts with a WARC version line, or to EOF."""
        self._seek(self.start + 1)
        while len(lookahead := bytes(self._peek())) >= len(GZIP_MAGIC):
            magic_index = lookahead.find(GZIP_MAGIC)
            if magic_index == 0 and _is_record_start(lookahead):
                return
            self._consume(
                max(magic_index, 1)
                if magic_index >= 0
                else len(lookahead) - len(GZIP_MAGIC) + 1
            )
        self._consume(len(lookahead))

    def _inflate_more(self) -> bool:
        while not self._inflater.eof:
            compressed = self._peek()
            try:
                decompressed = self._inflater.decompress(compressed, INFLATE_BYTES)
            except zlib.error:
                raise _FramingError(BAD_GZIP) from None
            unconsumed = self._inflater.unused_data or self._inflater.unconsumed_tail
            self._consume(len(compressed) - len(unconsumed))
            if decompressed:
                self._plain += decompressed
                return True
            if not compressed and not self._inflater.eof:
                raise _FramingError(TRUNCATED)
        return False

    def _peek(self) -> memoryview:
        if len(self._packed) < FEED_BYTES:
            self._packed = memoryview(bytes(self._packed) + self._file.read(READ_BYTES))
        return self._packed[:FEED_BYTES]

    def _consume(self, n_bytes: int) -> None:
        self._packed, self.position = self._packed[n_bytes:], self.position + n_bytes

    def _seek(self, position: int) -> None:
        self._file.seek(position)
        self._packed, self.position = memoryview(b""), position


def _is_record_start(compressed: bytes) -> bool:
    try:
        return zlib.decompressobj(GZIP_WBITS).decompress(compressed, 5) == b"WARC/"
    except zlib.error:
        return False


class _DigestVerifier:
    """Verifies bytes against an optional ``algorithm:value`` digest, encoded in base32 or hex."""

    def __init__(self, expected_digest: str | None):
        algorithm, _, self._value = (expected_digest or "").partition(":")
        algorithm = algorithm.lower().replace("-", "")
        self._is_stated = expected_digest is not None
        is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
        self._hash = hashlib.new(algorithm) if is_supported else None

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def holds(self) -> bool:
        if self._hash is None:
            return not self._is_stated
        encodings = (
            base64.b32encode(self._hash.digest()).decode(),
            self._hash.hexdigest(),
        )
        return self._value.rstrip("=").upper() in [
            text.rstrip("=").upper() for text in encodings
        ]


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after the version line, unfolding lines and comma-joining repeats."""
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    headers: dict[str, str] = {}
    for line in unfolded.split("\r\n")[1:-2]:
        name, colon, value = line.partition(":")
        if not colon:
            raise _FramingError(BAD_HEADER)
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_record(reader: _GzipMemberReader, record: Record, keep_payload: bool) -> None:
    raw_header = reader.read_header(MAX_HEADER_BYTES)
    if not raw_header.startswith(b"WARC/"):
        raise _FramingError(BAD_HEADER)
    record.headers = headers = _parse_headers(raw_header)
    content_length = headers.get("content-length", "")
    if not (
        content_length.isascii()
        and content_length.isdigit()
        and len(content_length) < 19
    ):
        raise _FramingError(BAD_HEADER)

    http_header = b""
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header = reader.read_header(min(int(content_length), MAX_HEADER_BYTES))
        status = http_header.partition(b" ")[2][:3]
        record.http_status = (
            int(status) if http_header[:5] == b"HTTP/" and status.isdigit() else None
        )

    # These records declare the digest of the full payload but contain only part of it, or none.
    is_partial = headers.get("warc-type") == "revisit" or any(
        name in headers for name in ("warc-truncated", "warc-segment-number")
    )
    block_digest = _DigestVerifier(headers.get("warc-block-digest"))
    payload_digest = _DigestVerifier(
        None if is_partial else headers.get("warc-payload-digest")
    )
    block_digest.update(http_header)
    sha1 = hashlib.sha1()
    chunks = []
    n_bytes = int(content_length) - len(http_header)
    for bytes_read in range(0, n_bytes, INFLATE_BYTES):
        chunk = reader.read(min(n_bytes - bytes_read, INFLATE_BYTES))
        for digest in (block_digest, payload_digest, sha1):
            digest.update(chunk)
        if keep_payload:
            chunks.append(chunk)
    if reader.read(len(HEADER_TERMINATOR)) != HEADER_TERMINATOR:
        raise _FramingError(BAD_LENGTH)

    record.payload = b"".join(chunks) if keep_payload else None
    record.payload_bytes, record.payload_sha1 = n_bytes, sha1.digest()
    if not block_digest.holds():
        record.fault = BAD_BLOCK_DIGEST
    elif not payload_digest.holds():
        record.fault = BAD_PAYLOAD_DIGEST
