"""Find record boundaries in a CSV file of any size, one chunk at a time.

A line either starts a record or continues a quoted cell, depending on the preceding lines. Each
chunk is therefore scanned independently for both initial quote states. A sequential pass over the
chunk summaries then resolves the actual states and produces byte ranges of complete records, which
can also be read independently. Chunks align to line boundaries, so they never split a character.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from plotmill.functions import csv_text
from plotmill.model import UTF_8
from plotmill.sources.file_access import Content

RECORDS_PER_BLOCK = 250

# A larger record indicates an unbalanced quote or non-CSV content, so the file is rejected.
MAX_RECORD_BYTES = 64 * 2**20

SUMMARY_SCHEMA = "is_valid boolean, readings array<array<bigint>>"
RANGE_SCHEMA = "start bigint, end bigint, first_record bigint, fault string"

_RECORD_PATTERN = re.compile(csv_text.RECORD.replace(r"\z", r"\Z").encode())
_BLOCK_PATTERN = re.compile(
    b"(?:%b%b){1,%d}+"
    % (_RECORD_PATTERN.pattern, csv_text.LINE_ENDS.encode(), RECORDS_PER_BLOCK)
)
_PEEK_BYTES = 2**16


class ByteRange(NamedTuple):
    """A byte range of complete records, numbered from ``first_record``. ``fault`` holds any file-level error."""

    start: int
    end: int
    first_record: int
    fault: str | None


def is_valid(data: bytes, encoding: str) -> bool:
    try:
        data.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def summarize_chunk(
    content: Content, offset: int, chunk_bytes: int, encoding: str
) -> tuple[bool, list[list[int]]]:
    """Return whether the lines starting in a chunk are validly encoded, plus two scan results.

    The scans assume the chunk starts outside and inside quotes, respectively. Each result holds
    the offset of the first record, the record count, and 1 if the chunk ends inside quotes.
    """
    stop = offset + chunk_bytes
    start = (
        _find_line_start(content, offset, stop)
        if offset
        else _find_text_start(content, encoding)
    )
    lines = (
        content[start : _find_line_start(content, stop, stop + MAX_RECORD_BYTES)]
        if start < stop
        else b""
    )
    scan_results = []
    for quote_prefix in (b"", b'"'):
        starts = [
            record.start() - len(quote_prefix)
            for record in _RECORD_PATTERN.finditer(quote_prefix + lines + b"\nx")
        ]
        starts_in_chunk = [
            position for position in starts if 0 <= position < len(lines)
        ]
        scan_results.append(
            [
                start + starts_in_chunk[0] if starts_in_chunk else -1,
                len(starts_in_chunk),
                int(starts[-1] <= len(lines)),
            ]
        )
    return is_valid(lines, encoding), scan_results


def build_ranges_from_summaries(
    summaries: Iterable[tuple], size: int, chunk_bytes: int, encoding: str
) -> list[ByteRange]:
    """Build a file's byte ranges (always at least one) from all of its chunk summaries, given in order."""
    starts, first_record_numbers, n_records, in_quotes, error = [], [], 0, 0, None
    for is_valid_encoding, scan_results in summaries:
        start, count, in_quotes = scan_results[in_quotes]
        if count:
            starts.append(start)
            first_record_numbers.append(n_records)
        n_records += count
        error = error if is_valid_encoding else f"not valid {encoding}"
    ranges = [
        ByteRange(*values, error)
        for values in zip(starts, [*starts[1:], size], first_record_numbers)
    ]
    if any(
        byte_range.end - byte_range.start > chunk_bytes + MAX_RECORD_BYTES
        for byte_range in ranges
    ):
        return [ByteRange(0, 0, 0, f"has a record of over {MAX_RECORD_BYTES >> 20} MB")]
    return ranges or [ByteRange(0, 0, 0, error)]


def split_into_ranges(
    content: Content, chunk_bytes: int, encoding: str
) -> list[ByteRange]:
    """Split a file into byte ranges within a single task."""
    if len(content) <= chunk_bytes:
        summaries = [
            (
                is_valid(content[:], encoding),
                [[_find_text_start(content, encoding), 1, 0]],
            )
        ]
    else:
        summaries = (
            summarize_chunk(content, offset, chunk_bytes, encoding)
            for offset in range(0, len(content), chunk_bytes)
        )
    return build_ranges_from_summaries(summaries, len(content), chunk_bytes, encoding)


def iter_blocks(
    content: Content, byte_range: ByteRange, encoding: str
) -> Iterator[tuple[int, str]]:
    """Yield each block's first record number and text. Invalid bytes become replacement characters."""
    for block_index, block in enumerate(
        _BLOCK_PATTERN.finditer(content[byte_range.start : byte_range.end])
    ):
        yield byte_range.first_record + block_index * RECORDS_PER_BLOCK, block[
            0
        ].decode(encoding, "replace")


def first_record(
    content: Content, encoding: str, skip_any_mark: bool = False
) -> str | None:
    """Return the first non-empty record, or None if there is none, reading only as much as needed."""
    start = _find_text_start(content, UTF_8 if skip_any_mark else encoding)
    length = _PEEK_BYTES
    while length <= MAX_RECORD_BYTES:
        head = content[start : start + length]
        record = _RECORD_PATTERN.search(head)
        if len(head) < length or (record and record.end() < length - 1):
            return record and record[0].decode(encoding, "replace")
        length *= 4
    return None


def _find_text_start(content: Content, encoding: str) -> int:
    bom = codecs.BOM_UTF8
    return len(bom) if encoding == UTF_8 and content[: len(bom)] == bom else 0


def _find_line_start(content: Content, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if there is none before it."""
    for position in range(offset - 1, min(limit, len(content)), _PEEK_BYTES):
        if (
            newline_index := content[position : position + _PEEK_BYTES].find(b"\n")
        ) >= 0:
            return min(position + newline_index + 1, limit)
    return limit
