"""Plain Python reference implementation of the cell, file and packet rules, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import html
import io
import math
import re
import struct
import zipfile
from collections import Counter
from datetime import datetime
from functools import cache

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

INTEGER_BITS = {"smallint": 16, "integer": 32, "bigint": 64}
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}


def is_missing(cell: str | None) -> bool:
    return cell is None or cell in STR_NA_VALUES


def typed(cell: str | None, data_type: str = "text", column_values=()):
    """Cast a cell to ``data_type``, returning None if missing or invalid. Bit parsing needs ``column_values``."""
    if is_missing(cell):
        return None
    trimmed = cell.strip(" ")
    if data_type in INTEGER_BITS:
        int_match = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", trimmed)
        limit = 2 ** (INTEGER_BITS[data_type] - 1)
        return (
            int(int_match[1])
            if int_match and -limit <= int(int_match[1]) < limit
            else None
        )
    if data_type in ("real", "double precision", "numeric"):
        return (
            float(trimmed)
            if re.fullmatch(NUMBER_PATTERN, trimmed) and math.isfinite(float(trimmed))
            else None
        )
    if data_type in ("date", "timestamp"):
        timestamp = _parse_timestamp(trimmed)
        return timestamp.date() if timestamp and data_type == "date" else timestamp
    return _parse_bit(cell, column_values) if data_type == "bit" else cell


def _parse_timestamp(text: str) -> datetime | None:
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                return None
    return None


def _parse_bit(cell: str, column_values) -> int | None:
    for true_token, false_token in (("TRUE", "FALSE"), ("Y", "N")):
        if true_token in column_values or false_token in column_values:
            zero_mapping = [("0", 0)] if "0" in column_values else []
            for token, value in [*zero_mapping, (true_token, 1), (false_token, 0)]:
                if token in cell:
                    return value
            break
    return {"0": 0, "1": 1}.get(cell)


def sanitized(row) -> tuple:
    return tuple(
        re.sub(r"[\\\n\r\t]", "", cell) if isinstance(cell, str) else cell
        for cell in row
    )


def encode_point_wkb(x: float | None, y: float | None) -> tuple[str | None, int | None]:
    """Return a point's big-endian hex WKB and its SRID."""
    return (
        (None, None)
        if None in (x, y)
        else (struct.pack(">BIdd", 0, 1, x, y).hex().upper(), 4326)
    )


def decode_point_wkb(wkb_hex: str | None) -> tuple[float, float, int | None] | None:
    """Decode a hex WKB or EWKB point into (x, y, SRID), or return None if it is invalid."""
    if not re.fullmatch(r"0[01]([0-9a-fA-F]{40}|[0-9a-fA-F]{48})", wkb_hex or ""):
        return None
    content = bytes.fromhex(wkb_hex)
    has_srid = len(content) == 25
    geometry_type, *srid, x, y = struct.unpack(
        "><"[content[0]] + ("xIidd" if has_srid else "xIdd"), content
    )
    if geometry_type != (0x20000001 if has_srid else 1) or not (
        math.isfinite(x) and math.isfinite(y)
    ):
        return None
    return x, y, srid[0] if srid else None


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (x1, y1), (x2, y2) = map(math.radians, a), map(math.radians, b)
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(haversine)))


def is_point_in_polygon(x: float, y: float, rings) -> bool:
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if not (y1 <= y <= y2 or y2 <= y <= y1):
                continue
            cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross_product == 0 and min(x1, x2) <= x <= max(x1, x2):
                return False
            inside ^= (y1 > y) != (y2 > y) and (cross_product > 0) == (y2 > y1)
    return inside


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        diagonal, costs[0] = costs[0], i
        for j, right in enumerate(b, start=1):
            diagonal, costs[j] = costs[j], min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (left != right)
            )
    return costs[-1]


def parse_csv_rows(text: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def decoded(content: bytes, encoding: str) -> str | None:
    try:
        return content.decode(encoding)
    except UnicodeDecodeError:
        return None


def read_first_sheet(content: bytes) -> dict[tuple[int, int], tuple[str, bool]] | None:
    """Map (row, column) to (text, is_numeric) for the first sheet. Assumes the sample workbooks' layout."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def read_part(name: str) -> str:
        return workbook.read(f"xl/{name}").decode()

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', read_part("workbook.xml"))[
        1
    ]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        read_part("_rels/workbook.xml.rels"),
    )[1]
    shared_strings = [
        extract_text(item)
        for item in re.findall("<si>(.*?)</si>", read_part("sharedStrings.xml"), re.S)
    ]
    cells = {}
    for letter, row, cell_type, xml in re.findall(
        r'<c r="(\w)(\d+)"(?: t="(\w+)")?>(.*?)</c>', read_part(sheet_path), re.S
    ):
        if value := (
            shared_strings[int(extract_text(xml))]
            if cell_type == "s"
            else extract_text(xml)
        ):
            cells[int(row), ord(letter) - ord("A") + 1] = value, not cell_type
    return cells


KEYED_TABLES = ("dataHeader", "geoIndicators", "tblProject")


class ReferenceDataFolder:
    """Compute expected results from a data folder's drop files, data dictionary and GIS layers."""

    def __init__(self, folder: str, corrected: bool = False):
        self.folder = folder
        self.files = {
            (row["packet_id"], row["file_name"]): row for row in self.read("drop_files")
        }
        for row in self.read("corrected_files") if corrected else ():
            existing = self.files.setdefault((row["packet_id"], row["file_name"]), row)
            if row["landed_at"] > existing["landed_at"]:
                existing.update(row)
        self.files = {
            file_key: row
            for file_key, row in self.files.items()
            if row["file_bytes"] is not None
        }
        entries = sorted(
            self.read("data_dictionary"),
            key=lambda row: (row["edition"], row["row_no"]),
        )
        self.fields: dict[str, dict[str, str]] = {}
        for row in entries:
            if row["edition"] == entries[-1]["edition"]:
                table, field, data_type = (
                    row[name].replace("\xa0", "").strip()
                    for name in ("table_name", "field_name", "data_type")
                )
                self.fields.setdefault(table, {})[field] = data_type.lower()

    def read(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def content(self, packet_id: int, file_name: str) -> bytes:
        return self.files[packet_id, file_name]["file_bytes"]

    def table_files(self, table: str) -> list[tuple[int, str]]:
        return sorted(
            (packet_id, file_name)
            for packet_id, file_name in self.files
            if file_name.rsplit(".", 1)[0] == table
            and not file_name.endswith((".xlsx", ".ldb"))
        )

    def required(self, table: str) -> dict[str, str]:
        excluded_fields = {"DateLoadedInDb"} | (
            set() if table == "tblProject" else {"ProjectKey"}
        )
        excluded_fields.add(
            {"dataHeader": "wkb_geometry", "dataHorizontalFlux": "DateEstablished"}.get(
                table
            )
        )
        return {
            name: data_type
            for name, data_type in self.fields[table].items()
            if name not in excluded_fields
        }

    @cache
    def readable(self, table: str) -> dict[int, list[list[str]]]:
        """Return the CSV rows of each packet's readable file for ``table``, in packet order."""
        file_counts = Counter(packet_id for packet_id, _ in self.table_files(table))
        encoding = "utf-8-sig" if table == "dataSoilStability" else "cp1252"
        rows_by_packet = {}
        for packet_id, file_name in self.table_files(table):
            csv_rows = parse_csv_rows(
                decoded(self.content(packet_id, file_name), encoding) or ""
            )
            if (
                file_counts[packet_id] == 1
                and csv_rows
                and self.required(table).keys() <= set(_get_column_names(csv_rows))
            ):
                rows_by_packet[packet_id] = csv_rows
        return rows_by_packet

    @cache
    def records(self, table: str) -> dict[int, list[tuple | None]]:
        """Return each packet's records in file order as tuples of typed required fields, or None where a cast fails."""
        required_fields = self.required(table)
        records_by_packet = {}
        for packet_id, csv_rows in self.readable(table).items():
            rows = [
                dict(zip(_get_column_names(csv_rows), csv_row))
                for csv_row in csv_rows[1:]
            ]
            column_values = {
                name: {row.get(name) for row in rows} for name in required_fields
            }
            records_by_packet[packet_id] = []
            for row in rows:
                values = {
                    name: typed(row.get(name), data_type, column_values[name])
                    for name, data_type in required_fields.items()
                }
                is_valid = all(
                    values[name] is not None or is_missing(row.get(name))
                    for name in required_fields
                )
                records_by_packet[packet_id].append(
                    tuple(values.values()) if is_valid else None
                )
        return records_by_packet

    def distinct(self, table: str, packet_id: int) -> list[tuple]:
        return list(
            dict.fromkeys(row for row in self.records(table).get(packet_id, []) if row)
        )

    def with_parent(self, table: str, packet_id: int) -> list[tuple]:
        parent_keys = {row[0] for row in self.distinct("dataHeader", packet_id)} - {
            None
        }
        return [row for row in self.distinct(table, packet_id) if row[0] in parent_keys]

    @cache
    def stored(self, table: str, order=None) -> dict[int, list[dict]]:
        """Return the sanitized rows a single load writes per packet, with the required fields and project key."""
        seen_keys, rows_by_packet = {None}, {}
        for packet_id in sorted(self.records(table), key=order):
            rows_by_packet[packet_id] = []
            for row in (
                self.distinct
                if table in ("dataHeader", "tblProject")
                else self.with_parent
            )(table, packet_id):
                if table not in KEYED_TABLES or row[0] not in seen_keys:
                    values = {"ProjectKey": self.template_key(packet_id)} | dict(
                        zip(self.required(table), row)
                    )
                    rows_by_packet[packet_id].append(
                        dict(zip(values, sanitized(values.values())))
                    )
                    seen_keys.add(row[0])
        return rows_by_packet

    @cache
    def copied(self, table: str) -> list[dict]:
        """Return all stored rows, deduplicating keyed tables by keeping the first row for each unique key."""
        rows = [
            row for packet_rows in self.stored(table).values() for row in packet_rows
        ]
        key = "ProjectKey" if table == "tblProject" else "PrimaryKey"
        return (
            list({row[key]: row for row in reversed(rows)}.values())
            if table in KEYED_TABLES
            else rows
        )

    def sheet_rows(
        self, packet_id: int, file_name: str
    ) -> dict[int, dict[str, tuple[str, bool]]]:
        """Return a workbook's cells below the header row, keyed by row number and column name."""
        cells = (
            read_first_sheet(self.content(packet_id, file_name))
            if (packet_id, file_name) in self.files
            else None
        )
        rows = {}
        for (row, column), cell in (cells or {}).items():
            if row > 1:
                rows.setdefault(row, {})[cells.get((1, column), [None])[0]] = cell
        return rows

    @cache
    def template_key(self, packet_id: int) -> str | None:
        first_row = self.sheet_rows(packet_id, "project_template.xlsx").get(2, {})
        return typed(first_row.get("project_key", [None])[0])

    @cache
    def _polygons(self) -> list[tuple[dict, list, tuple]]:
        polygons = []
        for polygon in sorted(
            self.read("gis_polygons"), key=lambda row: row["polygon_id"]
        ):
            rings = [
                [(vertex["x"], vertex["y"]) for vertex in ring]
                for ring in polygon["rings"]
            ]
            xs, ys = zip(*(vertex for ring in rings for vertex in ring))
            polygons.append((polygon, rings, (min(xs), max(xs), min(ys), max(ys))))
        return polygons

    def region_labels(self, points) -> tuple:
        """Return the seven region labels, using each layer's lowest-ID polygon that contains any of the points."""
        regions = {}
        points = [point for point in points if None not in point]
        for polygon, rings, (west, east, south, north) in self._polygons():
            if any(
                west < x < east
                and south < y < north
                and is_point_in_polygon(x, y, rings)
                for x, y in points
            ):
                regions.setdefault(polygon["layer"], polygon)
        label_columns = {
            "mlra": ("mlra_name", "mlrarsym"),
            "ecoregion": ("na_l1name", "na_l2name", "us_l3name", "us_l4name"),
            "state": ("stusps",),
        }
        return tuple(
            regions.get(layer, {}).get(name)
            for layer in label_columns
            for name in label_columns[layer]
        )

    @cache
    def _raster(self) -> tuple[dict, dict]:
        tiles = {
            (row["tile_x"], row["tile_y"]): row["pixels"]
            for row in self.read("landcover_tiles")
        }
        return tiles, {
            row["class_value"]: row for row in self.read("landcover_classes")
        }

    def landcover(self, geometry: str | None) -> dict | None:
        """Look up the land cover class row for the raster pixel containing a hex WKB point."""
        if not (point := decode_point_wkb(geometry)):
            return None
        tiles, classes = self._raster()
        px = math.floor((point[0] + 125) * 32)
        py = math.floor((50 - point[1]) * 32)
        pixels = tiles.get((px // 32, py // 32))
        return classes.get(pixels[32 * (py % 32) + px % 32]) if pixels else None


def _get_column_names(csv_rows: list[list[str]]) -> list[str]:
    return [
        "EcologicalSiteID" if name == "EcologicalSiteId" else name
        for name in csv_rows[0]
    ]
