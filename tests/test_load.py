"""Tests for packet loading and staging: record outcomes, reloads and failure recovery."""

from dataclasses import replace
from datetime import date

import pytest

from plotmill.model import Field, Table
from plotmill.plans import load, setup, staging
from plotmill.sources.dictionary import Dictionary
from tests.support import (
    GAP_CSV_HEADER,
    HEADER_CSV_HEADER,
    NOON,
    SMALL_DICTIONARY,
    assert_rows_equal,
    drop,
    stopping_at,
    build_project_template,
)

OPTIONS = load.LoadOptions(["dataHeader", "dataGap"], NOON)


def build_packet(key: str, *gap_ends: int) -> dict:
    gap_lines = "".join(f"{key},{end},\n" for end in gap_ends)
    return {
        "dataHeader.csv": HEADER_CSV_HEADER + key,
        "dataGap.csv": GAP_CSV_HEADER + gap_lines,
    }


def run(warehouse, packets, options=OPTIONS, **kwargs):
    return load.load_packets(
        drop(warehouse.spark, packets), SMALL_DICTIONARY, warehouse, options, **kwargs
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_each_record_has_exactly_one_outcome(warehouse, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    gap_csv = """X,Perennials,GapEnd,PrimaryKey,ProjectKey
1,FALSE,3,a,STALE
2,0,3.0,a,OTHER
3,TRUE,3.5,a
4,NA,4,unsound
5,,5,
6,,6,b
"""
    packets = {
        1: {
            "dataHeader.csv": HEADER_CSV_HEADER
            + 'a,"R\t1\\",-106.5,32.25\na,rival\nunsound,,east\nb\n,keyless',
            "dataGap.csv": gap_csv,
            "tblProject.csv": "ProjectKey,ProjectName\nOWN,first\nOWN,second",
            **build_project_template("NEW"),
        },
        2: {
            "dataHeader.csv": HEADER_CSV_HEADER + "b",
            "dataGap.csv": GAP_CSV_HEADER + "a,7",
            "tblProject.csv": "",
        },
    }
    ledger_df = run(warehouse, packets, replace(OPTIONS, tables=list(SMALL_DICTIONARY)))

    expected_counts = [
        (1, "dataHeader", True, 5, 1, 0, 0, 2, 2, "NEW"),
        (1, "dataGap", True, 6, 1, 1, 2, 0, 2, "NEW"),
        (1, "tblProject", True, 2, 0, 0, 0, 1, 1, "NEW"),
        (2, "dataHeader", True, 1, 0, 0, 0, 1, 0, None),
        (2, "dataGap", True, 1, 0, 0, 1, 0, 0, None),
        (2, "tblProject", False, 0, 0, 0, 0, 0, 0, None),
    ]
    assert_rows_equal(
        ledger_df.drop("last_rid", "landed_at", "size_bytes", "version"),
        [(*row, NOON) for row in expected_counts],
    )
    point_ewkb = "0101000020E61000000000000000A05AC00000000000204040"
    expected_headers = [
        ("a", "R1", -106.5, 32.25, point_ewkb, "NEW", NOON, 1, 1),
        ("b", None, None, None, None, "NEW", NOON, 1, 4),
    ]
    assert_rows_equal(warehouse.read("dataHeader"), expected_headers)
    assert_rows_equal(
        warehouse.read("dataGap").drop("rid"),
        [("a", 3, 0, "NEW", NOON, 1), ("b", 6, None, "NEW", NOON, 1)],
    )
    assert_rows_equal(warehouse.read("tblProject"), [("OWN", "first", NOON, 1, 1)])
    assert not warehouse.parts("dataSoilStability")
    rejected_gaps_df = warehouse.read(load.QUARANTINE).where(
        "table_name = 'dataGap' AND packet_id = 1"
    )
    assert_rows_equal(
        rejected_gaps_df.select("record_no", "reason", "detail", "record"),
        [
            (3, "bad", "GapEnd", "3,TRUE,3.5,a"),
            (4, "orphan", None, '{"PrimaryKey":"unsound","GapEnd":4}'),
            (5, "orphan", None, '{"GapEnd":5}'),
        ],
    )


@pytest.mark.parametrize("stop_at", ["dataGap", load.LEDGER])
def test_interrupted_load_recovers_on_next_run(warehouse, stop_at):
    packets = {1: build_packet("a", 1)}
    run(warehouse, packets)
    committed_parts = warehouse.parts("dataGap")
    packets[2] = build_packet("b", 2, "x")
    with stopping_at(warehouse, "rewrite", stop_at):
        run(warehouse, packets)
    assert_rows_equal(warehouse.read(load.LEDGER).select("packet_id"), [(1,), (1,)])

    ledger_df = run(warehouse, packets | {3: build_packet("c", 3)})
    assert_rows_equal(ledger_df.select("rows_loaded"), [(1,)] * 6)
    assert_rows_equal(warehouse.read("dataHeader").select("PrimaryKey"), "abc")
    assert_rows_equal(warehouse.read("dataGap").select("GapEnd"), [(1,), (2,), (3,)])
    assert warehouse.read("dataGap").select("rid").distinct().count() == 3
    assert warehouse.read(load.QUARANTINE).count() == 1
    assert set(committed_parts) <= set(warehouse.parts("dataGap"))


def test_reload_replaces_packet(warehouse):
    run(warehouse, {1: build_packet("a", 1), 2: build_packet("b", 2, "x")})
    ledger_df = run(warehouse, {2: build_packet("b", 3, 4)}, reload=True)
    assert_rows_equal(warehouse.read("dataGap").select("GapEnd"), [(1,), (3,), (4,)])
    assert_rows_equal(
        ledger_df.select("packet_id", "rows_loaded"), [(1, 1), (1, 1), (2, 1), (2, 2)]
    )
    assert warehouse.read(load.QUARANTINE).isEmpty()


def test_deleted_row_ids_are_not_reused(warehouse):
    run(warehouse, {1: build_packet("a", 1, 2)})
    warehouse.replace("dataGap", warehouse.read("dataGap").limit(0))
    run(warehouse, {2: build_packet("b", 3)})
    assert_rows_equal(warehouse.read("dataGap").select("rid"), [(3,)])


def test_custom_dictionary_table_loads_with_schema_evolution(spark, warehouse):
    fields = [
        Field("PrimaryKey"),
        Field("Taken at", "timestamp"),
        Field("Odd.Name", "real"),
    ]
    options = load.LoadOptions(["photos"], NOON, drop_orphans=False)
    for n_fields in (2, 3):
        files_df = drop(
            spark,
            {
                n_fields: {
                    "photos.csv": "Odd.Name,PrimaryKey,Taken at\n0.5,a,2023-05-01T12:00:00"
                }
            },
        )
        load.load_packets(
            files_df,
            Dictionary.of(Table.standard("photos", *fields[:n_fields])),
            warehouse,
            options,
        )
    stored_df = warehouse.read("photos")
    assert stored_df.columns == [
        "rid",
        "PrimaryKey",
        "Taken at",
        "packet_id",
        "ProjectKey",
        "DateLoadedInDb",
        "Odd.Name",
    ]
    assert_rows_equal(
        stored_df,
        [(1, "a", NOON, 2, None, NOON, None), (2, "a", NOON, 3, None, NOON, 0.5)],
    )


def test_strict_load_writes_nothing_on_invalid_value(warehouse):
    with pytest.raises(
        load.RejectedDataError, match="Packet 1, table dataGap, bad: GapEnd"
    ):
        run(warehouse, {1: build_packet("a", 1, "x")}, replace(OPTIONS, strict=True))
    assert warehouse.parts("dataHeader") == warehouse.parts(load.LEDGER) == ()


def test_schema_drift_detection_is_case_sensitive(spark, warehouse):
    setup.create_tables(warehouse, Dictionary.of(SMALL_DICTIONARY["dataGap"]))
    warehouse.create(
        "tblProject", spark.sql("SELECT '' AS ProjectKey, '' AS projectname").schema
    )
    assert_rows_equal(
        setup.detect_schema_drift(
            warehouse, SMALL_DICTIONARY, ["dataGap", "tblProject"]
        ),
        [
            ("dataGap", "rid", "pg_missing_in_sch"),
            ("tblProject", "projectname", "pg_missing_in_sch"),
            ("tblProject", "ProjectName", "sch_missing_in_pg"),
            ("tblProject", "DateLoadedInDb", "sch_missing_in_pg"),
        ],
    )


def stage_gaps(warehouse, csv_by_packet: dict):
    packets = {
        packet_id: {"dataGap.csv": content}
        for packet_id, content in csv_by_packet.items()
    }
    return staging.stage_tables(
        drop(warehouse.spark, packets), SMALL_DICTIONARY, warehouse
    )


def test_unreadable_file_deletes_packet_rows_and_preserves_other_ranges(warehouse):
    stage_gaps(warehouse, {packet_id: GAP_CSV_HEADER + "a" for packet_id in range(8)})
    parts_before = set(warehouse.parts("dataGap"))
    summary_df = staging.summarize_staged(
        warehouse, stage_gaps(warehouse, {0: "PrimaryKey\nb"})
    )
    assert ("dataGap", "primarykey", 7, 7, 7) in summary_df.collect()
    assert (
        len(parts_before) == staging.MIN_RANGES
        and len(parts_before - set(warehouse.parts("dataGap"))) == 1
    )
    assert staging.summarize_staged(
        warehouse, stage_gaps(warehouse, dict.fromkeys(range(8), ""))
    ).isEmpty()


def test_staging_handles_malformed_csv_header_without_data_loss(warehouse, monkeypatch):
    monkeypatch.setattr(staging, "MAX_COLUMNS", 4)
    malformed_csv = (
        GAP_CSV_HEADER.strip()
        + "".join(f",c{i}" for i in range(30_000))
        + ",C9\nb,1,,"
        + "x," * 10
        + "NA"
    )
    summary_df = staging.summarize_staged(
        warehouse, stage_gaps(warehouse, {1: GAP_CSV_HEADER + "a,2", 2: malformed_csv})
    )
    expected = [
        ("primarykey", 2, 2, 2),
        ("gapend", 2, 2, 2),
        *((f"c{i}", 1, 2, 1) for i in range(10)),
    ]
    assert_rows_equal(summary_df.where("n_filled > 0").drop("table_name"), expected)
    assert summary_df.count() == 30_003


def test_restaging_packet_replaces_only_its_rows(warehouse):
    stage_gaps(
        warehouse,
        {
            1: GAP_CSV_HEADER + "a,1,NA\na,1",
            2: GAP_CSV_HEADER + "old",
            3: GAP_CSV_HEADER + "emptied",
        },
    )
    [table] = stage_gaps(
        warehouse,
        {
            2: "GAPEND,a.b `c`,Packet_ID," + GAP_CSV_HEADER + "first,odd,77,b,second,Y",
            3: GAP_CSV_HEADER,
        },
    )
    stored_df = warehouse.read("dataGap")
    assert stored_df.columns == [
        "packet_id",
        "gapend",
        "perennials",
        "primarykey",
        "a.b `c`",
        "sender:packet_id",
    ]
    assert_rows_equal(
        stored_df,
        [(1, "1", None, "a", None, None)] * 2 + [(2, "first", "Y", "b", "odd", "77")],
    )
    assert ("dataGap", "a.b `c`", 1, 3, 1) in staging.summarize_staged(
        warehouse, [table]
    ).collect()
