"""Tests for loading late-arriving, corrected and deleted files, and for project key normalization."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from plotmill.model import Table
from plotmill.plans import folders, load
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.drop_folder import FILE_SCHEMA, read_folders, apply_corrections
from tests.support import (
    GAP_CSV_HEADER,
    HEADER_CSV_HEADER,
    NOON,
    SMALL_DICTIONARY,
    as_bytes,
    assert_rows_equal,
    drop,
    create_df,
    stopping_at,
    build_project_template,
)

OPTIONS = load.LoadOptions(["dataHeader", "dataGap"], NOON)
NEXT_DAY_OPTIONS = replace(OPTIONS, load_time=NOON + timedelta(days=1))


def build_packet(*keys: str) -> dict:
    return {
        "dataHeader.csv": HEADER_CSV_HEADER + "\n".join(keys),
        "dataGap.csv": GAP_CSV_HEADER + "".join(f"{key},1\n" for key in keys),
    }


INITIAL_PACKETS = {
    1: {"dataGap.csv": GAP_CSV_HEADER + "early child,1"},
    2: build_packet("no template"),
    3: build_packet("half") | {"dataGap.csv": GAP_CSV_HEADER[:12]},
    4: build_packet("given up", "stays"),
    5: build_packet("given up"),
    6: build_packet("taken"),
    7: build_packet("deleted"),
    8: build_packet("untouched"),
    9: build_packet("gapless"),
}
CORRECTIONS = {
    1: {"dataHeader.csv": HEADER_CSV_HEADER + "early child\ntaken"},
    2: build_project_template("P"),
    3: {"dataGap.csv": GAP_CSV_HEADER + "half,1\nhalf,x"},
    4: {"dataHeader.csv": HEADER_CSV_HEADER + "stays"},
    7: dict.fromkeys(build_packet()),
    9: {"dataGap.csv": None},
}


@pytest.fixture(scope="module")
def corrected(spark):
    changes = [
        (
            packet_id,
            file_name,
            NEXT_DAY_OPTIONS.load_time,
            content and as_bytes(content),
        )
        for packet_id, files in CORRECTIONS.items()
        for file_name, content in files.items()
    ]
    changes.append((8, "dataGap.csv", NOON, b"no newer than the first"))
    return apply_corrections(
        drop(spark, INITIAL_PACKETS), create_df(spark, FILE_SCHEMA, changes)
    )


def snapshot_warehouse(warehouse) -> dict:
    table_names = (*OPTIONS.tables, load.LEDGER, load.QUARANTINE, load.KEY_CLAIMS)
    run_specific_columns = "rid", "DateLoadedInDb", "loaded_at", "last_rid"
    return {
        name: sorted(
            map(repr, warehouse.read(name).drop(*run_specific_columns).collect())
        )
        for name in table_names
    }


@pytest.fixture(scope="module")
def one_load(spark, corrected):
    warehouse = Warehouse.fresh(spark)
    load.load_packets(corrected, SMALL_DICTIONARY, warehouse, OPTIONS)
    key_owners_df = (
        warehouse.read("dataHeader")
        .where("PrimaryKey IN ('taken', 'given up')")
        .select("PrimaryKey", "packet_id")
    )
    assert_rows_equal(key_owners_df, [("taken", 1), ("given up", 5)])
    return snapshot_warehouse(warehouse)


@pytest.mark.parametrize("stop_at", [None, "dataGap", load.LEDGER])
def test_incremental_corrections_match_full_load(
    spark, warehouse, corrected, one_load, stop_at
):
    load.load_packets(
        drop(spark, INITIAL_PACKETS), SMALL_DICTIONARY, warehouse, OPTIONS
    )
    unchanged_rows = (
        warehouse.read("dataGap")
        .where("PrimaryKey IN ('stays', 'untouched')")
        .collect()
    )
    if stop_at:
        with stopping_at(warehouse, "rewrite", stop_at):
            load.load_packets(corrected, SMALL_DICTIONARY, warehouse, NEXT_DAY_OPTIONS)
    load.load_packets(corrected, SMALL_DICTIONARY, warehouse, NEXT_DAY_OPTIONS)
    assert snapshot_warehouse(warehouse) == one_load
    gap_rows = warehouse.read("dataGap").collect()
    assert (
        len(unchanged_rows) == 2
        and set(unchanged_rows) < set(gap_rows)
        and len({row.rid for row in gap_rows}) == len(gap_rows)
    )

    if not stop_at:
        parts_before = list(map(warehouse.parts, one_load))
        for replayed_df in (corrected, drop(spark, INITIAL_PACKETS)):
            load.load_packets(
                replayed_df, SMALL_DICTIONARY, warehouse, NEXT_DAY_OPTIONS
            )
            assert list(map(warehouse.parts, one_load)) == parts_before


def test_project_keys_are_normalized_consistently_across_tables(spark, warehouse):
    files_df = drop(
        spark,
        {
            1: build_packet("a")
            | build_project_template("P\\Q")
            | {"tblProject.csv": "ProjectKey,ProjectName\nP\\Q"}
        },
    )
    load.load_packets(
        files_df,
        SMALL_DICTIONARY,
        warehouse,
        replace(OPTIONS, tables=["dataHeader", "tblProject"]),
    )
    assert_rows_equal(
        warehouse.read("dataHeader")
        .join(warehouse.read("tblProject"), "ProjectKey")
        .select("ProjectKey"),
        [("PQ",)],
    )
