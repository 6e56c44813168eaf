"""Tests for idempotency and failure recovery of upserts, resends and project deletion."""

from datetime import datetime

import pytest
from plotmill.plans import maintenance, quality
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dataset import SCHEMAS
from plotmill.sources.staged import HEADER
from tests.support import NOON, assert_rows_equal, create_df, staged, stopping_at

KEYED_SCHEMA = "packet_id bigint, primarykey string"


def header(spark, *rows):
    return staged(
        spark,
        HEADER,
        [dict(zip(("packet_id", "primarykey", "notes"), row)) for row in rows],
    )


def test_row_id_sequence_continues_across_sessions(spark, warehouse):
    maintenance.append_with_row_ids(
        warehouse, "t", create_df(spark, KEYED_SCHEMA, [(9, "b"), (8, "a")])
    )
    session = spark.newSession()
    reopened = Warehouse(session, f"{warehouse.database}_again", warehouse.location)
    maintenance.append_with_row_ids(
        reopened, "t", create_df(session, KEYED_SCHEMA, [(1, None)])
    )
    assert_rows_equal(reopened.read("t"), [(1, 8, "a"), (2, 9, "b"), (3, 1, None)])


def test_upsert_replaces_whole_rows_and_quarantines_conflicts(spark, warehouse):
    maintenance.upsert_headers(
        warehouse, header(spark, (1, "a", "x"), (1, "b", "x"), (1, "c", "x")).typed()
    )
    updates = header(
        spark,
        (2, "a", None),
        (2, "b", "x"),
        (2, "c", "y"),
        (2, "c", "z"),
        (2, "d", "x"),
        (2, "NA", "x"),
    )
    outcomes_df = maintenance.upsert_headers(warehouse, updates.typed())
    rerun_df = maintenance.upsert_headers(warehouse, updates.typed())
    assert_rows_equal(
        outcomes_df, [("a", "updated"), ("b", "unchanged"), ("d", "inserted")]
    )
    stale_replay_df = maintenance.upsert_headers(
        warehouse, header(spark, (1, "a", "x"), (1, "b", "x"), (1, "c", "x")).typed()
    )
    assert rerun_df.isEmpty() and stale_replay_df.isEmpty()
    stored_df = warehouse.read(HEADER.name).select("primarykey", "packet_id", "notes")
    assert_rows_equal(
        stored_df, [("a", 2, None), ("b", 2, "x"), ("c", 1, "x"), ("d", 2, "x")]
    )
    quarantined_df = warehouse.read(maintenance.HEADER_QUARANTINE).select(
        "notes", "reason"
    )
    assert_rows_equal(
        quarantined_df, [("y", "conflict"), ("z", "conflict"), ("x", "no key")]
    )


@pytest.mark.parametrize("runs", [["1", "2, 3", "1"], ["3", "1, 2"]])
def test_resend_result_is_independent_of_load_order(spark, warehouse, runs):
    rows = [
        (1, "a", 1),
        (1, "a", 2),
        (1, "b", 1),
        (2, "a", 3),
        (3, "a", 4),
        (3, "a", 4),
        (3, None, 5),
    ]
    df = create_df(spark, f"{KEYED_SCHEMA}, v int", rows)
    for packet_ids in runs:
        maintenance.replace_resent_rows(
            warehouse, "t", df.where(f"packet_id IN ({packet_ids})")
        )
    assert_rows_equal(
        maintenance.read_with_resend_counts(warehouse, "t"),
        [(3, "a", 4, 2), (1, "b", 1, 0)],
    )


def test_reverting_to_previous_values_creates_new_version(spark, many_tasks):
    staged_headers = header(
        spark,
        *((day, "a", notes) for day, notes in enumerate("xxyyyxz", 1)),
        (4, "a", "rival"),
    )
    packets_df = create_df(
        spark,
        SCHEMAS["staged_packets"],
        [(day, datetime(2023, 1, day), None) for day in range(1, 7)],
    )
    history_df = maintenance.build_header_history(staged_headers.typed(), packets_df)
    assert_rows_equal(
        history_df.selectExpr(
            "version_no", "notes", "day(valid_from)", "day(valid_to)", "is_latest"
        ),
        [(1, "x", 1, 3, False), (2, "y", 3, 6, False), (3, "x", 6, None, True)],
    )


def test_interrupted_project_deletion_completes_on_retry(spark, warehouse):
    warehouse.append(
        HEADER.name,
        create_df(
            spark, KEYED_SCHEMA, [(1, "only"), (1, "shared"), (1, "NA"), (2, "shared")]
        ),
    )
    child_rows = [
        (1, "shared"),
        (2, "only"),
        (2, "shared"),
        (2, "never"),
        (2, "NA"),
        (2, None),
    ]
    warehouse.append("child", create_df(spark, KEYED_SCHEMA, child_rows))
    projects_df = create_df(
        spark, "packet_id bigint, projectkey string", [(1, "it's"), (2, "other")]
    )
    with stopping_at(warehouse, "rewrite", HEADER.name):
        maintenance.delete_project(warehouse, projects_df, "it's", ["child"])
    maintenance.delete_project(warehouse, projects_df, "it's", ["child"])
    assert_rows_equal(warehouse.read("child"), child_rows[2:])
    for project_key in ("it's", None):
        report_df = maintenance.delete_project(
            warehouse, projects_df, project_key, ["child"]
        )
        assert_rows_equal(
            report_df,
            [
                ("child", project_key, 4, 0, 0, 4),
                (HEADER.name, project_key, 1, 0, 0, 1),
            ],
        )


def test_ingest_ledger_records_each_packet_once(spark, warehouse):
    packets_df = create_df(spark, SCHEMAS["staged_packets"], [])
    for batch in (
        header(spark, (1, "a"), (1, "a"), (1, None)),
        header(spark, (1, "b"), (2, "c")),
    ):
        ledger_df = quality.log_row_outcomes(
            [batch], batch, packets_df, warehouse, NOON
        )
    assert_rows_equal(
        ledger_df.drop("table_name", "projectkey", "logged_at"),
        [(1, 3, 0, 1, 1, 1), (2, 1, 0, 0, 0, 1)],
    )
