"""Test the folder, CSV, workbook and data dictionary readers. Malformed files are synthetic."""

import os
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plotmill.model import UTF_8, Field
from plotmill.plans import file_reports
from plotmill.sources import (
    csv_chunks,
    csv_files,
    dictionary,
    drop_folder,
    file_access,
    workbooks,
)
from plotmill.sources.dataset import SCHEMAS
from plotmill.sources.dictionary import Dictionary, read_dictionary
from tests import plain
from tests.support import (
    GAP_CSV_HEADER,
    HEADER_CSV_HEADER,
    SMALL_DICTIONARY,
    assert_rows_equal,
    drop,
    create_df,
    build_workbook,
    write_files,
    build_workbook_from_xml,
)

TABLES = list(SMALL_DICTIONARY.values())


def parse_packets(spark, packets):
    records = csv_files.to_records(
        csv_files.read_table_blocks(drop(spark, packets), TABLES)
    )
    return csv_files.extract_cells(records, {"a": "1", "b": "2", "c": "3"}).select(
        "packet_id", "record_no", *"abc"
    )


def test_random_csv_files_round_trip(spark):
    rng = random.Random(3)

    def format_csv_cell(cell: str) -> str:
        needs_quotes = not cell or cell[0] == '"' or set(cell) & set(",\r\n")
        return (
            '"' + cell.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else cell
        )

    packets, expected = {}, []
    for packet in range(6):
        content = "\n" * (packet % 2) + GAP_CSV_HEADER
        for record_no in range(1, 3 * csv_chunks.RECORDS_PER_BLOCK):
            cells = [
                "".join(rng.choices('a é€",\r\n\\\t', k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            content += ",".join(map(format_csv_cell, cells)) + rng.choice(
                ["\n", "\r\n", "\n\r\n\n"]
            )
            expected.append((packet, record_no, *[*cells, None, None][:3]))
        packets[packet] = {
            "dataGap.csv": content.rstrip("\r\n") if packet % 3 else content
        }
    assert_rows_equal(parse_packets(spark, packets), expected)

    blocks = csv_files.read_table_blocks(drop(spark, packets), TABLES)
    distinct_cells = (
        csv_files.extract_distinct_cells(blocks, {"a": "1", "b": "2", "c": "3"})
        .select(*"abc")
        .collect()
    )
    for position, column_name in enumerate(GAP_CSV_HEADER.strip().split(",")):
        expected_values = {column_name, *(row[2 + position] for row in expected)}
        assert {row[position] for row in distinct_cells} - {None} == expected_values - {
            None
        }


def test_parses_long_truncated_and_non_ascii_cells(spark):
    long_value = 'x"\n,' * 200_000
    cp1252_high_bytes = bytes(
        sorted(set(range(128, 256)) - set(b"\x81\x8d\x8f\x90\x9d"))
    )
    packets = {
        1: {
            "dataGap.csv": GAP_CSV_HEADER
            + ',"'
            + long_value.replace('"', '""')
            + '",\nk,"cut, off\nhere'
        },
        2: {"dataGap.csv": GAP_CSV_HEADER.encode() + cp1252_high_bytes},
        3: {
            "dataSoilStability.csv": '\ufeff"PrimaryKey",Notes\ne\u0301,🌱\u2028\x85\r'.encode()
        },
    }
    expected = [
        (1, 1, "", long_value, ""),
        (1, 2, "k", "cut, off\nhere", None),
        (2, 1, cp1252_high_bytes.decode("cp1252"), None, None),
        (3, 1, "e\u0301", "🌱\u2028\x85", None),
    ]
    assert_rows_equal(parse_packets(spark, packets), expected)


def test_unreadable_files_report_failure_reason(spark):
    packets = {
        1: {"dataGap.csv": GAP_CSV_HEADER, "dataGap.bak": GAP_CSV_HEADER},
        2: {
            "dataGap.csv": GAP_CSV_HEADER.encode() + b"\x81",
            "dataSoilStability.csv": b"PrimaryKey,Notes\n\xe9",
        },
        3: {"dataGap.csv": "PRIMARYKEY,GapEnd\n", "dataSoilStability.csv": ""},
        4: {
            "dataHeader": HEADER_CSV_HEADER.replace("SiteID", "SiteId"),
            "~$dataHeader.csv": "",
            "dataHeader.ldb": "",
        },
    }
    problems = csv_files.read_table_blocks(drop(spark, packets), TABLES).select(
        "packet_id", "problem"
    )
    expected = [
        *[(1, "the packet has several files for this table")] * 2,
        (2, "not valid windows-1252"),
        (2, "not valid utf-8"),
        (3, "lacks PrimaryKey, Perennials"),
        (3, "lacks PrimaryKey, Notes"),
        (4, None),
    ]
    assert_rows_equal(problems, expected)


def test_column_count_check_handles_header_only_files(spark, tmp_path):
    files = drop(
        spark,
        {
            1: {"h.csv": "a," * 7 + "a"},
            2: {"h.csv": b"a," * 8 + b'\n"\x81\n"\n'},
            3: {"h.csv": ""},
        },
    )
    report = file_reports.stage_and_check_column_count(
        files, "h.csv", str(tmp_path / "json")
    )
    assert_rows_equal(
        report,
        [(1, 8, 0, "inaccurate"), (2, 9, 1, "accurate"), (3, 0, 0, "inaccurate")],
    )


def test_read_folders_lists_every_file_on_disk(spark, tmp_path):
    expected = {
        "17/ready.ok": ("17", "ready.ok", False, 17, 0),
        "17/dataLPI.csv": ("17", "dataLPI.csv", False, 17, 0),
        "17/_notes.txt": ("17", "_notes.txt", False, 17, 1),
        "17/.dataGap (1) a+b%20:*.csv": (
            "17",
            ".dataGap (1) a+b%20:*.csv",
            False,
            17,
            2,
        ),
        "17/2023/dataGap.csv": ("17", "2023/dataGap.csv", True, 17, 3),
        "017/dataGap.csv": ("017", "dataGap.csv", False, None, 4),
        "Elko 2023/dataHeader.csv": ("Elko 2023", "dataHeader.csv", False, None, 5),
        "dataHeader.csv": ("", "dataHeader.csv", False, None, 6),
    }
    write_files(tmp_path, {name: "x" * row[-1] for name, row in expected.items()})
    for name in expected:
        os.utime(tmp_path / name, (0, 86_400.5))
    files = drop_folder.read_folders(spark, str(tmp_path))
    landed_at = datetime(1970, 1, 2, 0, 0, 0, 500_000)
    columns = "folder", "file_path", "is_nested", "packet_id", "size_bytes", "landed_at"
    assert_rows_equal(
        files.select(*columns), [(*row, landed_at) for row in expected.values()]
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", "🌱"]), max_size=40),
    st.integers(1, 9),
    st.booleans(),
)
def test_parsing_is_independent_of_chunk_boundaries(tokens, chunk_bytes, has_bom):
    content = ("\ufeff" * has_bom + "".join(tokens)).encode()
    parsed_rows = {}
    for span in csv_chunks.split_into_ranges(content, 3 + chunk_bytes, UTF_8):
        assert span.fault is None
        for first_record, block in csv_chunks.iter_blocks(content, span, UTF_8):
            parsed_rows.update(enumerate(plain.parse_csv_rows(block), first_record))
    assert parsed_rows == dict(enumerate(plain.parse_csv_rows("".join(tokens))))


@pytest.mark.parametrize("is_real", [False, True])
def test_reads_files_spanning_multiple_chunks(spark, tmp_path, monkeypatch, is_real):
    # Records are 19 bytes, so 37-byte chunks end at every offset within a record, including inside
    # the quoted line break, the CRLF and the four-byte character.
    monkeypatch.setattr(file_access, "CHUNK_BYTES", 37)
    content = "\ufeffNotes,PrimaryKey\r\n".encode() + b"".join(
        f'"🌱\n""a,b",{n:04}\r\n'.encode() for n in range(60)
    )
    packets = {
        1: {"dataSoilStability.csv": content},
        2: {"dataSoilStability.csv": content + b"\xff"},
    }
    write_files(
        tmp_path,
        {
            f"{packet}/{name}": data
            for packet in packets
            for name, data in packets[packet].items()
        },
    )
    files = (
        drop_folder.read_folders(spark, str(tmp_path))
        if is_real
        else drop(spark, packets)
    )

    blocks = (
        csv_files.read_table_blocks(files, TABLES)
        .selectExpr("*", "spark_partition_id() AS task")
        .checkpoint()
    )
    cells = csv_files.extract_cells(
        csv_files.to_records(blocks), {"note": "1", "key": "2"}
    )
    assert_rows_equal(
        cells.select("record_no", "note", "key"),
        [(n + 1, '🌱\n"a,b', f"{n:04}") for n in range(60)],
    )
    assert_rows_equal(
        blocks.where("packet_id = 2").select("problem", "block"),
        [("not valid utf-8", None)],
    )
    assert (
        blocks.where("packet_id = 1").select("task").distinct().count() > 1
    ) == is_real
    audit = file_reports.audit_encodings(files, TABLES).select(
        "packet_id", "detected", "n_high_bytes"
    )
    assert_rows_equal(audit, [(1, "utf-8", 243), (2, "windows-1252", 244)])


def test_unclosed_quote_exceeding_record_size_limit_makes_file_unreadable(monkeypatch):
    monkeypatch.setattr(csv_chunks, "MAX_RECORD_BYTES", 2**20)
    [span] = csv_chunks.split_into_ranges(b'a\n"' + b"b\n" * 2**20, 2**18, UTF_8)
    assert span == (0, 0, 0, "has a record of over 1 MB")


def test_workbook_scan_preserves_cell_positions_and_raw_text(spark):
    sheet_xml = """<row r="1"><c r="B1" t="s"><v>0</v></c></row>
        <row r="4"><c r="B4" t="s"><v>1</v></c><c r="C4" t="s"/><c r="AA4"><v>1.50</v></c>
        <c t="inlineStr"><is><t> NA_x000D_</t></is></c></row>"""
    shared_strings = "<si><t>Name</t></si><si><r><t>bold </t></r><r><t>plain</t></r><rPh><t>hint</t></rPh></si>"
    content = build_workbook_from_xml(sheet_xml, shared_strings)
    folder = {
        "good.xlsx": content,
        "blank.xlsx": build_workbook(),
        "cut.xlsx": content[:200],
        "tangled.xlsx": build_workbook_from_xml("<row>"),
        "~$good.xlsx": content,
        "good.XLSX": content,
    }
    scanned_df = workbooks.scan_workbooks(drop(spark, {1: folder}))
    expected = [
        (4, 2, "Name", "bold plain", False),
        (4, 27, None, "1.50", True),
        (4, 28, None, " NA\r", False),
    ]
    assert_rows_equal(
        workbooks.get_cells(scanned_df), [(1, "good.xlsx", *cell) for cell in expected]
    )
    assert_rows_equal(
        workbooks.get_readable_workbooks(scanned_df),
        [(1, "good.xlsx"), (1, "blank.xlsx")],
    )
    assert_rows_equal(
        workbooks.get_unreadable_workbooks(scanned_df).select("file_name"),
        [("cut.xlsx",), ("tangled.xlsx",)],
    )


def test_duplicate_field_keeps_first_position_and_last_type(spark):
    rows = [
        (2, 3, "t ", "a", "INTE\xa0GER", None),
        (2, 1, "t", "a", "TEXT", 5),
        (2, 2, "\tt", "b", "varchar(50)", 9),
        (1, 1, "old", "a", "text", None),
    ]
    dictionary = Dictionary.from_rows(
        create_df(spark, SCHEMAS["data_dictionary"], rows)
    )
    assert list(dictionary) == ["t"]
    assert dictionary["t"].fields == (
        Field("a", "integer"),
        Field("b", "varchar(50)", 9),
    )
    with pytest.raises(ValueError, match="unknown type: b varchar"):
        dictionary.usable(["t"])
    with pytest.raises(ValueError, match="no table 'old'"):
        dictionary.usable(["old"])


def test_row_limit_applies_only_to_selected_dictionary_version(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "MAX_ROWS", 2)
    df = create_df(
        spark,
        SCHEMAS["data_dictionary"],
        [(n, 1, "t", f"f{n}", "text", None) for n in range(50)],
    )
    assert [Dictionary.from_rows(df, version)["t"].names for version in (None, 7)] == [
        ["f49"],
        ["f7"],
    ]


def test_dictionary_workbook_is_selected_by_file_name(spark, tmp_path):
    for name in ("b_Schema", "a_Schema", "~$a_Schema"):
        workbook = build_workbook(
            ["Length", "Field", "Table", "DataType"],
            [24, name, "dataGap\xa0", "Text"],
            [None, "note"],
        )
        (tmp_path / f"{name}.xlsx").write_bytes(workbook)
    assert read_dictionary(spark, str(tmp_path))["dataGap"].fields == (
        Field("a_Schema", "text", 24),
    )
    assert read_dictionary(spark, str(tmp_path), which=-1)["dataGap"].names == [
        "b_Schema"
    ]
