"""Parse and serialise WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import pyarrow as pa

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[^\n]*\n")
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")
# zlib wbits values to try per content encoding. Servers send deflate either zlib-wrapped or raw.
_ZLIB_WBITS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_READ = 1 << 18


class MalformedRecordError(ValueError):
    """Raised when data does not conform to its expected format."""


class OversizedBodyError(ValueError):
    """Raised when a decompressed body exceeds the caller's size limit."""


class Message(NamedTuple):
    """A WARC record or HTTP message: a start line, ordered header fields, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    first_values: dict[str, str]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return self.first_values.get(name.lower())


def parse_message(data: bytes) -> Message:
    """Parse a message, splitting the header from the body at the first blank line."""
    header, *body = _HEADER_TERMINATOR.split(data, 1)
    first_line, *lines = _FOLDED_LINE.sub(
        " ", header.decode(errors="backslashreplace")
    ).split("\n")
    parts = (line.partition(":") for line in lines)
    fields = [(name.strip(), value.strip()) for name, colon, value in parts if colon]
    first_values = {name.lower(): value for name, value in reversed(fields)}
    return Message(first_line.strip(), fields, first_values, b"".join(body))


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to the declared Content-Length."""
    record = parse_message(data)
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("the block is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, adding Content-Length and omitting fields without a value."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the raw records of an uncompressed WARC stream."""
    header_lines = []
    while line := stream.readline():
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header = b"".join([*header_lines, line])
            length = _parse_content_length(parse_message(header))
            if len(block := _read_at_most(stream, length)) < length:
                break
            yield header + block + b"\r\n\r\n"
            header_lines = []
    if header_lines:
        raise MalformedRecordError("the file ends inside a record")


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC labelled digest: base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(labelled_digest: str | None, data: bytes) -> bool | None:
    """Check a hex or base32 digest against ``data``; return None if missing or unsupported."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, data).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the body of an HTTP response with any chunked transfer encoding removed."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, position = [], 0
    while (size := _CHUNK_SIZE.match(response.body, position)) and int(size[1], 16):
        position = size.end() + int(size[1], 16)
        chunks.append(response.body[size.end() : position])
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    return b"".join(chunks) if size or chunks else response.body


def decompress_payload(
    payload: bytes, encodings: str | None, max_bytes: int | None = None
) -> bytes:
    """Decompress a payload, given its content encodings in the order they were applied."""
    limit = sys.maxsize - 1 if max_bytes is None else max_bytes
    for encoding in reversed((encodings or "").lower().replace(",", " ").split()):
        if payload and encoding != "identity":
            if len(payload := _decode_content(payload, encoding, limit + 1)) > limit:
                raise OversizedBodyError(f"the body expands to over {limit} bytes")
    return payload


def _decode_content(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(payload), _ARROW_CODECS[encoding]
        )
        with suppress(OSError), stream:
            return _read_at_most(stream, max_bytes)
    for wbits in _ZLIB_WBITS.get(encoding, ()):
        with suppress(zlib.error):
            return b"".join(_inflate_members(payload, wbits, max_bytes))
    raise MalformedRecordError(f"the body cannot be decoded as {encoding}")


def _inflate_members(payload: bytes, wbits: int, max_bytes: int) -> Iterator[bytes]:
    while max_bytes:
        decompressor = zlib.decompressobj(wbits)
        yield (content := decompressor.decompress(payload, max_bytes))
        payload = decompressor.unused_data
        max_bytes = max_bytes - len(content)
        if max_bytes and not decompressor.eof:
            raise zlib.error("the stream is cut short")
        if not payload.startswith(_GZIP_MAGIC):
            return


def _read_at_most(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so an overstated size cannot cause a huge allocation."""
    chunks = []
    while size and (chunk := stream.read(min(size, _BYTES_PER_READ))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def _parse_content_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        raise MalformedRecordError(
            "a record must have a WARC version and a Content-Length"
        )
    return int(length)
