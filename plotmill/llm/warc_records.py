"""Encode and parse individual WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_BUFFER_BYTES = 2**20
_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)

RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class MalformedDataError(ValueError):
    """Raised when input bytes do not conform to the expected format."""


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunk framing, chunk extensions and trailers."""
    headers, separator, body = message.partition(_CRLF * 2)
    if not separator:
        raise MalformedDataError("unfinished HTTP head")
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + len(_CRLF)
        if body[offset - len(_CRLF) : offset] != _CRLF:
            break
        chunks.append(body[size_match.end() : offset - len(_CRLF)])
    raise MalformedDataError("broken chunk framing")


def encode_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return zlib.compress(header.encode() + block + _CRLF * 2, level=1, wbits=31)


def parse_archive(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = io.BufferedReader(file, _BUFFER_BYTES)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version := stream.readline():
            if version.strip():
                if not version.startswith(b"WARC/"):
                    raise MalformedDataError("no record starts here")
                fields = _parse_fields(stream)
                yield fields, _read_exactly(stream, int(fields["content-length"]))
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise MalformedDataError(f"damaged archive: {error}") from error


def _parse_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_exactly(stream: io.BufferedIOBase, n_bytes: int) -> bytes:
    """Read exactly ``n_bytes``, in chunks so a corrupt length can't allocate more memory than the data needs."""
    chunks = []
    while n_bytes > 0 and (chunk := stream.read(min(n_bytes, 2**24))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    if n_bytes:
        raise MalformedDataError("a block is cut short")
    return b"".join(chunks)
