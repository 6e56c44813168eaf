"""Tests that task size, Python worker memory and plan size stay bounded as input grows. All data is synthetic."""

import json
import re
import sys
from contextlib import ExitStack

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from plotmill.model import Table
from plotmill.operators import cleaning, components, joins, row_ids
from plotmill.plans import assemble, folders, load, maintenance, quality, staging
from plotmill.session import configured
from plotmill.sources import file_access
from plotmill.sources.staged import HEADER, LPI
from plotmill.storage import ScratchSpace, checkpoint
from tests.support import (
    GAP_CSV_HEADER,
    HEADER_CSV_HEADER,
    SMALL_DICTIONARY,
    assert_rows_equal,
    drop,
    create_df,
    staged,
    write_files,
)


@pytest.fixture
def executions(spark, tmp_path_factory):
    """Provide a function that runs a job and returns the SQLExecutionStart events whose plan contains ``node``."""

    def capture_executions(node: str, job) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        spark_context = spark._jsc.sc()
        conf = spark_context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            job()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_bytes().splitlines())
        start_events = [
            event for event in events if event["Event"].endswith("SQLExecutionStart")
        ]
        return [
            event for event in start_events if node in event["physicalPlanDescription"]
        ]

    return capture_executions


def assert_writes_without_sorting(executions, job):
    writes = executions("WriteFiles", job)
    assert writes and not any(
        re.search(r"\bSort\b", write["physicalPlanDescription"]) for write in writes
    )


def assert_sends_small_batches(executions, job):
    reads = executions("MapInArrow", job)
    limits = {
        read["modifiedConfigs"].get("spark.sql.execution.arrow.maxBytesPerBatch")
        for read in reads
    }
    assert limits == {str(file_access.BATCH_BYTES)}


def get_max_rows_per_task(df, task_id_expr: str = "spark_partition_id()") -> int:
    return df.groupBy(expr(task_id_expr)).count().agg(F.max("count")).first()[0]


def build_skewed_packets() -> dict[int, dict[str, str]]:
    """Build 61 packets: packet 0 has 600 distinct gap records and the others have 10 each.

    Every gap record appears twice, and each packet also has one orphan and one invalid record.
    """

    def build_files(packet_id: int) -> dict[str, str]:
        gap_lines = "".join(
            f"k{packet_id},{gap_end},1\n" for gap_end in range(10 if packet_id else 600)
        )
        return {
            "dataHeader.csv": f"{HEADER_CSV_HEADER}k{packet_id},site,-110,40\n",
            "dataGap.csv": f"{GAP_CSV_HEADER}{gap_lines}{gap_lines}lost,1,1\nk{packet_id},x,1\n",
        }

    return {packet_id: build_files(packet_id) for packet_id in range(61)}


def test_size_estimates_do_not_compound_across_iterations(spark, many_tasks):
    components_df = components.connected_components(
        spark.range(400).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**50
    )
    assert_rows_equal(
        components_df.selectExpr("count(*)", "count(DISTINCT component)"), [(401, 1)]
    )


def test_size_estimate_with_thousands_of_digits_is_not_broadcastable(spark):
    df = spark.range(0, 2, 1, 1)
    for _ in range(sys.int_info.default_max_str_digits.bit_length()):
        df = checkpoint(joins.lookup(df, df, ["id"]))
    assert not joins.is_broadcastable(df)


def test_append_and_delete_project_do_not_sort(spark, warehouse, executions):
    def append_and_delete():
        for table_name in ("dataHeader", "dataGap"):
            warehouse.append(
                table_name,
                create_df(
                    spark, "packet_id bigint, primarykey string", [(1, "a"), (2, "b")]
                ),
            )
        projects_df = create_df(
            spark, "packet_id bigint, projectkey string", [(1, "gone"), (2, "kept")]
        )
        maintenance.delete_project(warehouse, projects_df, "gone", ["dataGap"])

    assert_writes_without_sorting(executions, append_and_delete)
    assert_rows_equal(warehouse.read("dataGap"), [(2, "b")])


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    first = ExitStack()
    second = ExitStack()
    key = "spark.plotmill.example"
    for stack in (first, second):
        stack.enter_context(configured(spark, {key: "on"}))
    first.close()
    assert spark.conf.get(key, None) == "on"
    second.close()
    assert spark.conf.get(key, None) is None


def test_compaction_does_not_sort(spark, warehouse, executions):
    warehouse.append(
        "t", spark.range(0, 40, 1, 4).selectExpr("id AS rid", "id % 3 AS packet_id")
    )
    assert_writes_without_sorting(executions, lambda: warehouse.compact("t"))
    assert_rows_equal(warehouse.read("t"), [(n, n % 3) for n in range(40)])


def test_assign_ids_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    numbered_df = row_ids.assign_ids(spark.range(3000), ["id"])
    assert get_max_rows_per_task(numbered_df) < 200
    assert_rows_equal(numbered_df, [(n + 1, n) for n in range(3000)])


def test_arrow_batch_size_is_bounded(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["n_bytes"])

    files_df = spark.range(0, 200, 1, 1).selectExpr(
        "binary(repeat('x', 100000)) AS file_bytes"
    )
    with file_access.limit_arrow_batch_size(spark):
        assert (
            max(
                files_df.mapInArrow(get_batch_sizes, "n_bytes bigint").collect()
            ).n_bytes
            < 2 * file_access.BATCH_BYTES
        )


def test_staging_reads_files_in_small_batches(spark, warehouse, executions):
    files_df = drop(spark, build_skewed_packets())
    assert_sends_small_batches(
        executions, lambda: staging.stage_tables(files_df, SMALL_DICTIONARY, warehouse)
    )


def test_assembly_reads_files_and_templates_in_small_batches(spark, executions):
    files_df = drop(spark, build_skewed_packets())
    tables = [SMALL_DICTIONARY["dataGap"]]
    with ScratchSpace(spark) as scratch:
        assert_sends_small_batches(
            executions, lambda: assemble.assemble(files_df, tables, scratch)
        )


def test_scan_reads_files_in_small_batches(spark, executions):
    files_df = drop(spark, build_skewed_packets())
    tables = [SMALL_DICTIONARY["dataGap"]]
    with ScratchSpace(spark) as scratch:
        assert_sends_small_batches(
            executions, lambda: assemble.scan_tables(files_df, tables, scratch)
        )


def test_load_parallelism_scales_with_folder_count(warehouse, tmp_path, monkeypatch):
    def capture_serial_runs(*args):
        runs.extend(row_ids.serial_runs(*args))
        return runs

    runs = []
    monkeypatch.setattr(assemble, "TEXT_BYTES_PER_TASK", 1000)
    monkeypatch.setattr(load, "serial_runs", capture_serial_runs)
    for packet_id, files in build_skewed_packets().items():
        write_files(tmp_path / f"Survey {packet_id}", files)
    outcomes_df = folders.load_folders(
        str(tmp_path), SMALL_DICTIONARY, warehouse, load.LoadOptions(["dataGap"])
    )
    assert max(run.n_rows for run in runs) < 150
    assert_rows_equal(
        outcomes_df.where("outcome = 'loaded'").groupBy("rows_stored").count(),
        [(600, 1), (10, 60)],
    )
    assert_rows_equal(
        warehouse.read("dataGap").select("rid"), [(n,) for n in range(1, 1201)]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_skewed_packet_is_deduplicated_and_validated_across_tasks(
    spark, configure, monkeypatch, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(assemble, "TEXT_BYTES_PER_TASK", 1000)
    header_table = SMALL_DICTIONARY["dataHeader"]
    gap_table = SMALL_DICTIONARY["dataGap"]
    expected = []
    for packet_id in build_skewed_packets():
        n_gaps = 10 if packet_id else 600
        expected += [
            (packet_id, record_no, 2, "accepted") for record_no in range(1, n_gaps + 1)
        ]
        expected += [
            (packet_id, 2 * n_gaps + 1, 1, "orphan"),
            (packet_id, 2 * n_gaps + 2, 1, "bad"),
        ]
    with ScratchSpace(spark) as scratch:
        records_df = assemble.assemble(
            drop(spark, build_skewed_packets()), [gap_table], scratch, header_table
        ).records
        assert get_max_rows_per_task(records_df, "serial >> 33") < 200
        assert_rows_equal(
            records_df.select("packet_id", "record_no", "n_copies", "fate"), expected
        )


def test_count_duplicates_bounds_task_size_and_colocates_rows_by_line(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    distinct_rows = [
        (packet_id, "a", "line", pin)
        for packet_id in range(200)
        for pin in range(10 if packet_id else 1000)
    ]
    rows = [(*row, True) for row in distinct_rows] + [
        (0, None, None, None, n % 2 == 0) for n in range(1000)
    ]
    typed_df = create_df(
        spark,
        "packet_id bigint, key string, line string, pin int, is_sound boolean",
        rows,
    )
    counts_df = checkpoint(cleaning.count_duplicates(typed_df, ["key", "line", "pin"]))
    assert_rows_equal(
        counts_df,
        [*((*row, 1, 1) for row in distinct_rows), (0, None, None, None, 1000, 500)],
    )
    assert get_max_rows_per_task(counts_df) < 250
    assert (
        counts_df.where("packet_id > 0")
        .select("packet_id", spark_partition_id())
        .distinct()
        .count()
        == 199
    )


def test_loadable_rows_use_shuffled_hash_join_for_large_parent_table(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    keys = [{"primarykey": f"k{i}"} for i in range(60)]
    loadable_df = quality.get_loadable_rows(
        staged(spark, LPI, [*keys, *keys, {}]), staged(spark, HEADER, keys[:50])
    )
    plan = loadable_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert_rows_equal(
        loadable_df.select("primarykey"), [key.values() for key in keys[:50]]
    )


def test_casting_overrides_session_huge_method_limit_for_jit_compilation(
    spark, configure, executions
):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    configure({limit_key: "65535"})
    files_df = drop(spark, build_skewed_packets())
    tables = [SMALL_DICTIONARY["dataGap"]]
    with ScratchSpace(spark) as scratch:
        cast_queries = executions(
            "bad_slots", lambda: assemble.assemble(files_df, tables, scratch)
        )
    assert {query["modifiedConfigs"].get(limit_key) for query in cast_queries} == {
        "8000"
    }
    assert spark.conf.get(limit_key) == "65535"


def test_detects_changed_visits_without_json_serialization(spark):
    schema = "visit string, a string, b string"
    common_rows = [("same", "x", None), ("same", "y", "z"), ("doubled", "x", "y")]
    stored_df = create_df(
        spark,
        schema,
        [*common_rows, ("moved", "x", None), ("cut", "xy", "z"), (None, None, None)],
    )
    incoming_df = create_df(
        spark,
        schema,
        [
            ("moved", None, "x"),
            ("cut", "x", "yz"),
            (None, "", None),
            common_rows[2],
            *reversed(common_rows),
        ],
    )
    changed_df = load._find_changed_visits(
        stored_df, incoming_df, ["visit"], stored_df.schema
    )
    assert "to_json" not in changed_df._jdf.queryExecution().analyzed().toString()
    assert_rows_equal(changed_df, [("moved",), ("cut",), ("doubled",), (None,)])
