"""Check queries over raw packet files against a plain Python reference implementation."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from plotmill.model import CORE_TABLES
from plotmill.queries import RUN_TIME, dictionary, files, loading, streams
from tests import plain
from tests.plain import KEYED_TABLES
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def folder(data_dir) -> plain.ReferenceDataFolder:
    return plain.ReferenceDataFolder(data_dir)


def assert_numbered_from_one(df):
    assert sorted(row.rid for row in df.select("rid").collect()) == list(
        range(1, df.count() + 1)
    )


def test_load_packets(spark, data_dir, folder):
    expected = []
    for table in CORE_TABLES:
        seen_keys = {None}
        for packet in sorted({packet for packet, _ in folder.table_files(table)}):
            records = folder.records(table).get(packet, [])
            distinct = folder.distinct(table, packet)
            valid = (
                distinct
                if table in ("dataHeader", "tblProject")
                else folder.with_parent(table, packet)
            )
            n_loaded = len(valid)
            if table in KEYED_TABLES:
                n_loaded = len({row[0] for row in valid} - seen_keys)
                seen_keys.update(row[0] for row in valid)
            n_bad = records.count(None)
            drop_counts = (
                n_bad,
                len(records) - n_bad - len(distinct),
                len(distinct) - len(valid),
                len(valid) - n_loaded,
            )
            expected.append(
                (
                    packet,
                    table,
                    packet in folder.records(table),
                    len(records),
                    *drop_counts,
                    n_loaded,
                )
            )
    assert_rows_equal(loading.load_packets(spark, data_dir), expected)


def test_assemble_header(spark, data_dir, folder):
    expected = [
        (
            packet,
            *row,
            *plain.encode_point_wkb(*row[4:6]),
            folder.template_key(packet),
            RUN_TIME,
        )
        for packet in folder.records("dataHeader")
        for row in folder.distinct("dataHeader", packet)
    ]
    assert_rows_equal(loading.assemble_header(spark, data_dir), expected)


@pytest.mark.parametrize(
    "table, query",
    [
        ("dataHeight", loading.assemble_height),
        ("dataSoilStability", loading.assemble_soil_stability),
        ("dataHorizontalFlux", loading.assemble_horizontal_flux),
        ("dataSpeciesInventory", loading.assemble_species_inventory),
        ("geoSpecies", loading.assemble_species_indicators),
    ],
)
def test_assemble_child_table(spark, data_dir, folder, table, query):
    expected = []
    for packet in folder.records(table):
        load_metadata = {
            "ProjectKey": folder.template_key(packet),
            "DateLoadedInDb": RUN_TIME,
        }
        for row in folder.distinct(table, packet):
            values = dict(zip(folder.required(table), row)) | load_metadata
            expected.append((packet, *map(values.get, folder.fields[table])))
    assert_rows_equal(query(spark, data_dir), expected)


def test_load_lpi(spark, data_dir, folder):
    expected = [
        plain.sanitized((packet, *row, folder.template_key(packet), RUN_TIME))
        for packet in folder.records("dataLPI")
        for row in folder.with_parent("dataLPI", packet)
    ]
    loaded_df = loading.load_lpi(spark, data_dir)
    assert_rows_equal(loaded_df.drop("rid"), expected)
    assert_numbered_from_one(loaded_df)


def test_load_dust_deposition(spark, data_dir, folder):
    expected = [
        plain.sanitized(
            (
                packet,
                key,
                day,
                weight and float(np.float32(weight)),
                folder.template_key(packet),
                RUN_TIME,
            )
        )
        for packet in folder.records("dataDustDeposition")
        for key, day, weight in folder.with_parent("dataDustDeposition", packet)
    ]
    loaded_df = loading.load_dust_deposition(spark, data_dir)
    assert_rows_equal(loaded_df.drop("rid"), expected)
    assert_numbered_from_one(loaded_df)


def test_load_projects(spark, data_dir, folder):
    rows_by_project = defaultdict(list)
    for packet in folder.records("tblProject"):
        for key, *values in map(plain.sanitized, folder.distinct("tblProject", packet)):
            rows_by_project[key].append((packet, *values))
    projects_with_plots = plain.sanitized(
        folder.template_key(packet)
        for packet in folder.records("dataHeader")
        if folder.distinct("dataHeader", packet)
    )
    expected = [
        (
            key,
            *rows[0],
            len({row[0] for row in rows}),
            key in projects_with_plots,
            RUN_TIME,
        )
        for key, rows in rows_by_project.items()
        if key is not None
    ]
    assert_rows_equal(loading.load_projects(spark, data_dir), expected)


def test_load_and_enrich(spark, data_dir, folder):
    expected = []
    for packet in folder.records("geoIndicators"):
        for key, *measures, _ in folder.with_parent("geoIndicators", packet):
            points = [
                row[4:6]
                for row in folder.distinct("dataHeader", packet)
                if row[0] == key
            ]
            expected.append(
                (
                    packet,
                    key,
                    folder.template_key(packet),
                    *measures,
                    *folder.region_labels(points),
                )
            )
    assert_rows_equal(loading.load_and_enrich(spark, data_dir), expected)


def test_reload_corrected_packet(spark, data_dir, folder):
    corrected = plain.ReferenceDataFolder(data_dir, corrected=True)
    expected = []
    for table in CORE_TABLES:
        for packet in {
            packet
            for source in (folder, corrected)
            for packet, _ in source.table_files(table)
        }:
            before, after = (
                Counter(
                    tuple(row.values()) for row in source.stored(table).get(packet, [])
                )
                for source in (folder, corrected)
            )
            records = corrected.records(table).get(packet, [])
            n_quarantined = (
                records.count(None)
                + len(corrected.distinct(table, packet))
                - after.total()
            )
            counts = (
                rows.total() for rows in (before, before - after, after - before, after)
            )
            expected.append(
                (
                    packet,
                    table,
                    packet in corrected.records(table),
                    len(records),
                    n_quarantined,
                    *counts,
                )
            )
    assert_rows_equal(loading.reload_corrected_packet(spark, data_dir), expected)


def test_rejection_report(spark, data_dir, folder):
    expected = Counter()
    for table in CORE_TABLES:
        first_by_key = {None: None}
        for packet in sorted({packet for packet, _ in folder.table_files(table)}):
            group, with_parent = (folder.template_key(packet), table), set(
                folder.with_parent(table, packet)
            )
            if packet not in folder.records(table):
                expected[*group, "unreadable"] = 0
            for row in folder.records(table).get(packet, []):
                if row is None:
                    expected[*group, "bad"] += 1
                elif (
                    table not in ("dataHeader", "tblProject") and row not in with_parent
                ):
                    expected[*group, "orphan"] += 1
                elif table in KEYED_TABLES and first_by_key.setdefault(
                    row[0], (packet, row)
                ) != (packet, row):
                    expected[*group, "conflict"] += 1
    totals = (
        loading.rejection_report(spark, data_dir)
        .groupBy("projectkey", "table_name", "reason")
        .sum("n_records")
    )
    assert_rows_equal(
        totals, [(*group, n_records) for group, n_records in expected.items()]
    )


def test_audit_warehouse(spark, data_dir, folder):
    report = {
        row[:3]: row[3:] for row in loading.audit_warehouse(spark, data_dir).collect()
    }
    enforced = [
        rule
        for rule in report
        if rule[2] != "length" and rule != ("tblProject", "ProjectKey", "in header")
    ]
    assert {rule[0] for rule in enforced} == set(CORE_TABLES)
    assert all(report[rule][1] == 0 for rule in enforced)

    heights = [
        row
        for packet in folder.records("dataHeight")
        for row in folder.with_parent("dataHeight", packet)
    ]
    forms = [
        plain.sanitized(row)[list(folder.required("dataHeight")).index("GrowthForm")]
        for row in heights
    ]
    assert report["dataHeight", "GrowthForm", "length"] == (
        len(forms),
        sum(len(form or "") > 10 for form in forms),
    )


def test_nonempty_report(spark, data_dir, folder):
    expected = []
    for table in CORE_TABLES:
        packets_with_file = {packet for packet, _ in folder.table_files(table)}
        for packet in {packet for packet, _ in folder.files}:
            n_rows = len(folder.distinct(table, packet))
            if packet in folder.records(table):
                outcome = "ok" if n_rows else "empty"
            else:
                outcome = "unreadable" if packet in packets_with_file else "absent"
            expected.append((packet, table, outcome, n_rows))
    assert_rows_equal(loading.nonempty_report(spark, data_dir), expected)


def test_species_lists(spark, data_dir, folder):
    species_by_visit = defaultdict(lambda: defaultdict(set))
    for table in ("dataSpeciesInventory", "geoSpecies", "dataHeight", "dataLPI"):
        for packet in folder.records(table):
            for values in folder.distinct(table, packet):
                row = dict(zip(folder.required(table), values))
                is_plant = row.get("Layer") in (
                    "TopCanopy",
                    "Lower1",
                    "Lower2",
                    "Lower3",
                )
                species = row["Code"] if is_plant else row.get("Species")
                if row["PrimaryKey"] and species:
                    species_by_visit[packet, row["PrimaryKey"]][table].add(species)
    expected = []
    for visit, methods in species_by_visit.items():
        n_species = len(set().union(*methods.values()))
        n_inventory = len(methods.get("dataSpeciesInventory", ()))
        expected.append(
            (*visit, n_species, n_inventory, n_species - n_inventory, len(methods))
        )
    assert_rows_equal(loading.species_lists(spark, data_dir), expected)


def test_setup_warehouse(spark, data_dir, folder):
    type_mapping = {
        "text": "string",
        "varchar": "string",
        "integer": "int",
        "bit": "int",
        "real": "float",
        "numeric": "double",
        "double precision": "double",
        "timestamp": "timestamp_ntz",
        "postgis.geometry": "geometry",
    }
    user_columns = ["firstname", "lastname", "country", "username", "password", "email"]
    expected = [
        ("users", position, name, "string", True)
        for position, name in enumerate(user_columns, 1)
    ]
    for table in folder.fields.keys() - {"tblPhotoLog"}:
        primary_key = {"dataHeader": "PrimaryKey", "tblProject": "ProjectKey"}.get(
            table, "rid"
        )
        columns = ({"rid": "bigint"} if primary_key == "rid" else {}) | folder.fields[
            table
        ]
        for position, (name, data_type) in enumerate(columns.items(), 1):
            expected.append(
                (
                    table,
                    position,
                    name,
                    type_mapping.get(data_type, data_type),
                    name == primary_key,
                )
            )
    assert_rows_equal(loading.setup_warehouse(spark, data_dir), expected)


def test_stage_tables(spark, data_dir, folder):
    expected = []
    for table in folder.fields:
        n_files, n_non_missing, n_rows = Counter(), Counter(), 0
        for header, *rows in folder.readable(table).values():
            names = [name.lower() for name in header]
            n_files.update(set(names))
            n_rows += len(rows)
            for row in rows:
                cells = dict(reversed(list(zip(names, row))))
                n_non_missing.update(
                    name for name, cell in cells.items() if not plain.is_missing(cell)
                )
        expected += [
            (table, name, n, n_rows, n_non_missing[name]) for name, n in n_files.items()
        ]
    assert_rows_equal(loading.stage_tables(spark, data_dir), expected)


def test_watch_drop_folder(spark, data_dir):
    folder = plain.ReferenceDataFolder(data_dir)
    ready_at = {
        packet: row["landed_at"]
        for (packet, name), row in folder.files.items()
        if name == "ready.ok"
    }
    folder.files = {
        (packet, name): row
        for (packet, name), row in folder.files.items()
        if packet in ready_at and row["landed_at"] <= ready_at[packet]
    }
    expected = [
        (
            packet,
            table,
            folder.template_key(packet),
            ready_at[packet],
            len(rows),
            len(folder.with_parent(table, packet)),
        )
        for table in set(CORE_TABLES) - {"tblProject"}
        for packet, rows in folder.records(table).items()
    ]
    assert_rows_equal(streams.watch_drop_folder(spark, data_dir), expected)


def test_workbook_scan(spark, data_dir, folder):
    expected = []
    for packet, name in folder.files:
        if name.endswith(".xlsx") and not name.startswith("~$"):
            cells = plain.read_first_sheet(folder.content(packet, name)) or {}
            expected += [
                (packet, name, row, column, cells.get((1, column), [None])[0], *cell)
                for (row, column), cell in cells.items()
                if row > 1
            ]
    assert_rows_equal(files.workbook_scan(spark, data_dir), expected)


def test_infer_csv_types(spark, data_dir, folder):
    expected = []
    for packet, (header, *rows) in folder.readable("dataHeader").items():
        for position, name in enumerate(header):
            cells = [row[position] if position < len(row) else None for row in rows]
            non_missing = [
                cell.strip(" ") for cell in cells if not plain.is_missing(cell)
            ]
            inferred_type = "string"
            if cells and all(
                plain.typed(cell, "bigint") is not None and "." not in cell
                for cell in cells
            ):
                inferred_type = "bigint"
            elif cells and all(
                re.fullmatch(plain.NUMBER_PATTERN, cell) for cell in non_missing
            ):
                inferred_type = "double"
            expected.append(
                (
                    packet,
                    position + 1,
                    name,
                    inferred_type,
                    len(cells) - len(non_missing),
                )
            )
    assert_rows_equal(files.infer_csv_types(spark, data_dir), expected)


def test_header_width_gate(spark, data_dir, folder):
    expected = []
    for packet, name in folder.files:
        if name == "dataHeader.csv":
            header, *rows = plain.parse_csv_rows(
                folder.content(packet, name).decode("latin-1")
            ) or [[]]
            expected.append(
                (
                    packet,
                    len(header),
                    len(rows),
                    "accurate" if len(header) > 8 else "inaccurate",
                )
            )
    assert_rows_equal(files.header_width_gate(spark, data_dir), expected)


def test_file_column_drift(spark, data_dir, folder):
    expected = []
    for table, fields in folder.fields.items():
        fields_by_lowercase = {field.lower(): field for field in fields}
        for file in folder.table_files(table):
            text = (
                folder.content(*file)
                .removeprefix(b"\xef\xbb\xbf")
                .decode("cp1252", "replace")
            )
            names = set((plain.parse_csv_rows(text) or [[]])[0])
            for name in names - fields.keys():
                canonical_name = fields_by_lowercase.get(name.lower())
                expected.append(
                    (*file, name, "case" if canonical_name else "extra", canonical_name)
                )
            for field in folder.required(table):
                if field.lower() not in map(str.lower, names):
                    expected.append((*file, field, "absent", None))
    assert_rows_equal(files.file_column_drift(spark, data_dir), expected)


def test_encoding_audit(spark, data_dir, folder):
    expected = []
    for table in folder.fields:
        expected_encoding = "utf-8" if table == "dataSoilStability" else "windows-1252"
        for file in folder.table_files(table):
            content = folder.content(*file)
            valid = (
                name
                for name in ("ascii", "utf-8", "windows-1252")
                if plain.decoded(content, name) is not None
            )
            detected = next(valid, "unknown")
            n_high = sum(byte > 127 for byte in content)
            expected.append(
                (
                    *file,
                    expected_encoding,
                    detected,
                    n_high,
                    detected not in ("ascii", expected_encoding),
                )
            )
    assert_rows_equal(files.encoding_audit(spark, data_dir), expected)


def parse_history_entry(row: dict) -> tuple:
    table, field, data_type, length = (
        row[column][0].strip() if column in row else None
        for column in ("Table", "Field", "DataType", "Length")
    )
    return table, field, data_type, plain.typed(length, "integer")


def test_dictionary_publish(spark, data_dir, folder):
    workbook_by_packet = {}
    first_packet_by_workbook = {}
    for packet, name in sorted(folder.files):
        is_workbook = name.endswith(".xlsx") and not name.startswith("~$")
        if (
            "Schema" in name
            and is_workbook
            and plain.read_first_sheet(folder.content(packet, name)) is not None
        ):
            first_packet_by_workbook.setdefault(
                workbook_by_packet.setdefault(packet, name), packet
            )
    expected = [
        (
            name.removesuffix(".xlsx"),
            row_no,
            packet,
            *parse_history_entry(row),
            RUN_TIME.date(),
        )
        for name, packet in first_packet_by_workbook.items()
        for row_no, row in folder.sheet_rows(packet, name).items()
    ]
    history = dictionary.dictionary_publish(spark, data_dir)
    assert_rows_equal(history.drop("rid"), expected)
    assert_numbered_from_one(history)


def test_dictionary_restore(spark, data_dir, folder):
    first_packet_by_version, expected = {}, []
    for packet in sorted(
        packet for packet, name in folder.files if name == "backup.xlsx"
    ):
        for row_no, row in folder.sheet_rows(packet, "backup.xlsx").items():
            version = plain.typed(row.get("Version", [""])[0].strip())
            text, is_number = row.get("Uploaded", ("", False))
            day = (
                date(1899, 12, 30) + timedelta(float(text))
                if is_number
                else plain.typed(text.strip(), "date")
            )
            if (
                version
                and first_packet_by_version.setdefault(version, packet) == packet
            ):
                expected.append(
                    (version, row_no, packet, *parse_history_entry(row), day)
                )
    history = dictionary.dictionary_restore(spark, data_dir)
    assert_rows_equal(history.drop("rid"), expected)
    assert_numbered_from_one(history)
