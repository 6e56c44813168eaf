"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import DataFrame, SparkSession

from plotmill.model import Field, Table
from plotmill.session import create_metadata_df
from plotmill.sources.dataset import SCHEMAS
from plotmill.sources.dictionary import Dictionary
from plotmill.sources.drop_folder import FILE_SCHEMA
from plotmill.sources.staged import Staged

NOON = datetime(2023, 5, 1, 12)

AUDIT_FIELDS = (Field("ProjectKey"), Field("DateLoadedInDb", "timestamp"))
SMALL_DICTIONARY = Dictionary.of(
    Table.standard(
        "dataHeader",
        Field("PrimaryKey"),
        Field("EcologicalSiteID"),
        Field("Longitude_NAD83", "numeric"),
        Field("Latitude_NAD83", "numeric"),
        Field("wkb_geometry", "postgis.geometry"),
        *AUDIT_FIELDS,
    ),
    Table.standard(
        "dataGap",
        Field("PrimaryKey"),
        Field("GapEnd", "integer"),
        Field("Perennials", "bit"),
        *AUDIT_FIELDS,
    ),
    Table.standard(
        "dataSoilStability", Field("PrimaryKey"), Field("Notes"), *AUDIT_FIELDS
    ),
    Table.standard(
        "tblProject", AUDIT_FIELDS[0], Field("ProjectName"), AUDIT_FIELDS[1]
    ),
)
HEADER_CSV_HEADER = "PrimaryKey,EcologicalSiteID,Longitude_NAD83,Latitude_NAD83\n"
GAP_CSV_HEADER = "PrimaryKey,GapEnd,Perennials\n"


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_metadata_df(spark, rows, schema)


def staged(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> Staged:
    """Build a staged table. Omitted columns default to null and ``packet_id`` defaults to 1."""
    schema = ", ".join(
        ["packet_id bigint", *(f"{name} string" for name in table.names)]
    )
    records = [
        (row.get("packet_id", 1), *(row.get(name) for name in table.names))
        for row in rows
    ]
    return Staged(table, create_df(spark, schema, records))


def build_bbox_ring(
    west: float, south: float, east: float, north: float
) -> list[tuple]:
    """Return a bounding box as a closed, anticlockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def create_polygons_df(spark: SparkSession, polygons: Iterable[tuple]) -> DataFrame:
    """Create a polygons DataFrame from (ID, layer, label, rings) tuples, using the label for every label column."""
    rows = [
        (polygon_id, layer, *[label] * 7, rings)
        for polygon_id, layer, label, rings in polygons
    ]
    return create_df(spark, SCHEMAS["gis_polygons"], rows)


def as_bytes(content: str | bytes) -> bytes:
    return content.encode("cp1252") if isinstance(content, str) else content


def drop(
    spark: SparkSession, packets: Mapping[int, Mapping[str, str | bytes]]
) -> DataFrame:
    """Create a drop folder DataFrame from a ``{packet_id: {file_name: content}}`` mapping."""
    rows = [
        (packet_id, file_name, NOON, as_bytes(content))
        for packet_id, files in packets.items()
        for file_name, content in files.items()
    ]
    return create_df(spark, FILE_SCHEMA, rows)


def write_files(root: Path, files: Mapping[str, str | bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(as_bytes(content))


def build_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook with ``sheet_data`` in its first sheet, deliberately stored as ``sheet2.xml``."""
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets>
            <sheet name="Entries" sheetId="2" r:id="b"/><sheet name="Help" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{relationships_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{relationships_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{relationships_ns}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as workbook:
        for name, xml in parts.items():
            workbook.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(*rows: Sequence) -> bytes:
    """Build an XLSX workbook with ``rows`` in its first sheet."""

    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return build_workbook_from_xml(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def build_project_template(project_key: str) -> dict[str, bytes]:
    return {
        "project_template.xlsx": build_workbook(
            ["curator", "project_key"], ["Ana", project_key]
        )
    }


@contextmanager
def stopping_at(target: object, method: str, table: str) -> Iterator[None]:
    """Patch ``method`` on ``target`` to raise ConnectionError for ``table``, and assert that the block raises it."""
    original_method = getattr(target, method)

    def inject_failure(name, *args, **kwargs):
        if name == table:
            raise ConnectionError
        return original_method(name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(vars(target), method, inject_failure)
        yield


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component by merging the components joined by each edge."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        larger, smaller = sorted((components[a], components[b]), key=len, reverse=True)
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted((tuple(row) for row in actual_df.collect()), key=_order)
    expected_rows = sorted((tuple(row) for row in expected), key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert (
                actual_row == expected_row
            ), f"{len(actual_rows)} rows found, {len(expected_rows)} wanted"
    assert len(actual_rows) == len(expected_rows)
