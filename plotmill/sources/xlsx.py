"""Parse the cells of an Excel workbook's first sheet inside a Spark task."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa

CELL_SCHEMA = pa.schema(
    [
        ("packet_id", pa.int64()),
        ("file_name", pa.string()),
        ("row_no", pa.int32()),
        ("column_no", pa.int32()),
        ("heading", pa.string()),
        ("cell_text", pa.string()),
        ("is_number", pa.bool_()),
        ("problem", pa.string()),
    ]
)

# Exceptions raised when opening a truncated, encrypted or mislabelled file.
_OPEN_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_BATCH_ROWS = 10_000
_MAX_ROWS, _MAX_COLUMNS = 2**20, 2**14
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _iter_elements(
    workbook: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate and unescape a string element's text runs, excluding phonetic hints."""
    runs = element.findall("{*}t") + element.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _first_sheet_and_strings(workbook: zipfile.ZipFile) -> tuple[str, list[str]]:
    paths_by_rel_id, shared_strings = {}, []
    for relationship in _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part_path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        paths_by_rel_id[relationship.get("Id")] = part_path
        if relationship.get("Type", "").endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(workbook, part_path, "si")
            ]
    sheet_rel_ids = [
        value
        for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet")
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return paths_by_rel_id[sheet_rel_ids[0]], shared_strings


def _parse_column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = 26 * column_no + ord(letter) - ord("A") + 1
    return column_no


def iter_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str, bool]]:
    """Yield ``(row_no, column_no, text, is_number)`` for each non-empty cell in the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        sheet_path, shared_strings = _first_sheet_and_strings(workbook)
        row_no = 0
        for row in _iter_elements(workbook, sheet_path, "row"):
            row_no, column_no = int(row.get("r", row_no + 1)), 0
            for cell in row.findall("{*}c"):
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if not (0 < row_no <= _MAX_ROWS and 0 < column_no <= _MAX_COLUMNS):
                    raise ValueError("a cell lies outside the sheet")
                cell_type, text, inline_string = (
                    cell.get("t", "n"),
                    cell.findtext("{*}v"),
                    cell.find("{*}is"),
                )
                if inline_string is not None:
                    text = _extract_text(inline_string)
                elif cell_type == "s" and text:
                    text = shared_strings[int(text)]
                if text:
                    yield row_no, column_no, text, cell_type == "n"


def iter_workbook_rows(
    packet_id: int, file_name: str, content: bytes, last_row: int | None = None
) -> Iterator[tuple]:
    """Yield a status row with a null position and any parse error, then one row per cell below the header."""
    try:
        cells, error_message = [
            cell
            for cell in iter_sheet_cells(content)
            if cell[0] <= (last_row or _MAX_ROWS)
        ], None
    except _OPEN_ERRORS as error:
        cells, error_message = [], f"{type(error).__name__}: {error}"
    yield packet_id, file_name, None, None, None, None, None, error_message
    headings = {column: text for row, column, text, _ in cells if row == 1}
    for row, column, text, is_number in cells:
        if row > 1:
            yield packet_id, file_name, row, column, headings.get(
                column
            ), text, is_number, None


def read_batches(
    batches: Iterator[pa.RecordBatch], last_row: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``packet_id``, ``file_name`` and file content into batches matching ``CELL_SCHEMA``."""
    files = (
        [value.as_py() for value in file]
        for batch in batches
        for file in zip(*batch.columns)
    )
    for rows in batched(
        (row for file in files for row in iter_workbook_rows(*file, last_row)),
        _BATCH_ROWS,
    ):
        yield pa.record_batch(list(zip(*rows)), schema=CELL_SCHEMA)
