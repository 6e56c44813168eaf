"""Test that streaming jobs match batch results regardless of arrival order and recover from crashes."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plotmill import storage
from plotmill.queries import sql
from plotmill.sources.dataset import Dataset
from plotmill.sources.drop_folder import FILE_SCHEMA
from plotmill.sources.staged import GAP, HEADER, HEIGHT
from plotmill.streaming import batches, drop_watch, monitors, rows
from tests.support import (
    GAP_CSV_HEADER,
    HEADER_CSV_HEADER,
    NOON,
    SMALL_DICTIONARY,
    as_bytes,
    assert_rows_equal,
    create_df,
    build_project_template,
    write_files,
)

N_DELIVERIES = 3


@pytest.fixture
def run_with_crash(monkeypatch):
    """Run a job to completion, failing batch 1 once after its writes but before its checkpoint commit."""
    original_start = batches.start
    pending_errors = [ConnectionError("made-up crash")]

    def start_with_crash(stream, batch_handler, *args):
        def handle_batch_with_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return original_start(stream, handle_batch_with_crash, *args)

    def run(job):
        try:
            job().awaitTermination()
        except StreamingQueryException as error:
            assert "made-up crash" in str(error)
            job().awaitTermination()

    monkeypatch.setattr(batches, "start", start_with_crash)
    yield run
    assert not pending_errors


@pytest.fixture
def deliver(spark, data_dir, tmp_path, run_with_crash):
    """Deliver sample tables to a job in shuffled chunks, restarting the job for each delivery."""

    def deliver_tables(job, *table_names: str):
        for chunk_index in range(N_DELIVERIES):
            for name in table_names:
                table = pq.read_table(f"{data_dir}/{name}.parquet")
                shuffled_indices = random.Random(11).sample(
                    range(len(table)), len(table)
                )
                table_dir = tmp_path / f"{name}.parquet"
                table_dir.mkdir(exist_ok=True)
                pq.write_table(
                    table.take(shuffled_indices[chunk_index::N_DELIVERIES]),
                    table_dir / f"{chunk_index}.parquet",
                )
            run_with_crash(lambda: job(Dataset(spark, str(tmp_path))))

    return deliver_tables


@pytest.fixture
def answer(duck):
    return lambda query_name: duck.sql(sql.render_statement(query_name)).fetchall()


@pytest.mark.parametrize(
    "query, source, job, table",
    [
        (
            "register_project_once",
            "staged_packets",
            monitors.register_projects,
            monitors.PROJECT_REGISTRY,
        ),
        (
            "stream_daily_arrivals",
            "drop_files",
            monitors.count_arrivals,
            monitors.DAILY_ARRIVALS,
        ),
        (
            "stream_upload_sessions",
            "drop_files",
            monitors.track_upload_sessions,
            monitors.UPLOAD_SESSIONS,
        ),
        (
            "stream_load_status",
            "ingest_log",
            monitors.track_load_status,
            monitors.LOAD_STATUS,
        ),
    ],
)
def test_monitors_match_batch_results(
    warehouse, deliver, answer, query, source, job, table
):
    deliver(lambda dataset: job(dataset.stream(source), warehouse), source)
    assert_rows_equal(warehouse.read(table), answer(query))


def test_deduplicates_streamed_rows(warehouse, deliver, answer):
    deliver(
        lambda dataset: rows.write_deduplicated_stream(
            dataset.staged_stream(HEIGHT), warehouse
        ),
        "data_height",
    )
    assert_rows_equal(
        warehouse.read(rows.get_distinct_table_name(HEIGHT.name)),
        answer("stream_dedup_rows"),
    )


def test_buffers_rows_until_header_arrives(warehouse, deliver, answer):
    def job(dataset):
        return rows.release_with_header(
            dataset.staged_stream(GAP), dataset.staged_stream(HEADER), warehouse
        )

    deliver(job, "data_gap", "data_header")
    assert_rows_equal(
        rows.count_released_and_pending_rows(warehouse, GAP.name),
        answer("stream_match_headers"),
    )


def test_plots_are_labelled_on_arrival(spark, data_dir, warehouse, deliver, answer):
    gis_data = Dataset(spark, data_dir)

    def job(dataset):
        return rows.label_plots(
            dataset.staged_stream(HEADER),
            gis_data.read("gis_polygons"),
            gis_data.raster(),
            warehouse,
        )

    deliver(job, "data_header")
    assert_rows_equal(warehouse.read(rows.LABELLED_PLOTS), answer("stream_label_plots"))


def test_gap_equal_to_timeout_keeps_session_open(spark):
    timestamps = [NOON + timedelta(minutes=minutes) for minutes in (0, 30, 60, 90.001)]
    sessions_df = create_df(
        spark,
        """packet_id int, started_at timestamp_ntz, ended_at timestamp_ntz,
        n_files int, total_bytes int, has_marker boolean""",
        [(1, timestamp, timestamp, 1, 5, False) for timestamp in timestamps],
    )
    expected = [
        (1, timestamps[0], timestamps[2], 3, 15, False),
        (1, timestamps[3], timestamps[3], 1, 5, False),
    ]
    assert_rows_equal(monitors.merge_sessions(sessions_df, 30), expected)


def test_loads_ready_packets_regardless_of_arrival_order(
    spark, warehouse, tmp_path, run_with_crash
):
    early = NOON - timedelta(hours=1)
    late = NOON + timedelta(days=3)
    [(template_name, workbook)] = build_project_template("P").items()
    deliveries = [
        [
            (2, "dataGap.csv", NOON, GAP_CSV_HEADER + "b,2"),
            (1, "dataGap.csv", early, GAP_CSV_HEADER + "a,1"),
            (1, "ready.ok", NOON, "ok"),
        ],
        [
            (2, "dataHeader.csv", early, HEADER_CSV_HEADER + "b"),
            (2, template_name, early, workbook),
            (2, "dataGap.bak", late, ""),
            (2, "ready.ok", NOON, "ok"),
            (3, "dataHeader.csv", early, HEADER_CSV_HEADER + "never ready"),
        ],
        [
            (1, "dataHeader.csv", early, HEADER_CSV_HEADER + "a\n,keyless"),
            (1, template_name, early, workbook),
            (1, "notes", late, ""),
        ],
    ]

    def job():
        tables = ["dataHeader", "dataGap"]
        return drop_watch.watch_drop_folder(
            str(tmp_path), SMALL_DICTIONARY, warehouse, tables=tables, archive=True
        )

    for delivery in deliveries:
        files_df = create_df(
            spark,
            FILE_SCHEMA,
            [(*metadata, as_bytes(content)) for *metadata, content in delivery],
        )
        files_df.coalesce(1).write.parquet(str(tmp_path), mode="append")
        run_with_crash(job)

    expected_loads = [
        (1, "dataHeader", 2),
        (1, "dataGap", 1),
        (2, "dataHeader", 1),
        (2, "dataGap", 1),
    ]
    assert_rows_equal(
        drop_watch.get_ready_files(warehouse),
        [
            (packet_id, table, "P", NOON, n_rows, 1)
            for packet_id, table, n_rows in expected_loads
        ],
    )
    assert_rows_equal(
        warehouse.read("dataGap").select("PrimaryKey", "ProjectKey"),
        [("a", "P"), ("b", "P")],
    )
    assert_rows_equal(
        warehouse.read(drop_watch.TEMPLATE_PROJECTS), [("P", 1, None, "Ana")]
    )
    late_files_df = warehouse.read(drop_watch.LATE_FILES).select(
        "packet_id", "file_name"
    )
    assert_rows_equal(late_files_df, [(1, "notes"), (2, "dataGap.bak")])


def test_empty_marker_file_in_named_folder_triggers_load(warehouse, tmp_path):
    def run_watcher():
        drop_watch.watch_drop_folder(
            str(tmp_path), SMALL_DICTIONARY, warehouse, tables=["dataHeader"]
        ).awaitTermination()
        return drop_watch.get_ready_files(warehouse).select("rows_loaded")

    write_files(tmp_path, {"Elko 2023/dataHeader.csv": HEADER_CSV_HEADER + "a"})
    assert run_watcher().isEmpty()
    write_files(tmp_path, {"Elko 2023/ready.ok": ""})
    assert_rows_equal(run_watcher(), [(1,)])
    parts_before_rerun = warehouse.parts("dataHeader")
    assert (
        run_watcher().count() == 1
        and warehouse.parts("dataHeader") == parts_before_rerun
    )


def test_file_listing_stays_bounded_across_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr(batches, "MAX_SMALL_PARTS", 2)
    monkeypatch.delattr(storage, "list_paths")
    for batch_id in range(8):
        batches.append_new_rows(
            warehouse,
            "t",
            create_df(spark, "packet_id bigint", [(0,), (batch_id,)]),
            batch_id,
        )
        assert len(warehouse.parts("t")) <= 3
    assert_rows_equal(warehouse.read("t"), zip(range(8)))
