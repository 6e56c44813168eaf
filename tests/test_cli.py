"""End-to-end CLI tests, from packet folders on disk to warehouse tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plotmill.cli import main
from plotmill.plans import load
from plotmill.sinks.warehouse import Warehouse
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def tables(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def drop_folder(tables, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("drop")
    for file in pq.read_table(f"{tables}/drop_files.parquet").to_pylist():
        path = root / str(file["packet_id"]) / file["file_name"]
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(file["file_bytes"])
        os.utime(path, (0, file["landed_at"].timestamp()))
    return str(root)


def test_watch_loads_ready_folders(spark, tables, drop_folder):
    dictionary_path = f"{tables}/data_dictionary.parquet"
    main(
        [
            "watch",
            "--drop-folder",
            drop_folder,
            "--dictionary",
            dictionary_path,
            "--database",
            "watched",
        ]
    )
    ready_packet_ids = [
        (int(marker.parent.name),) for marker in Path(drop_folder).glob("*/ready.ok")
    ]
    assert_rows_equal(
        Warehouse(spark, "watched").read(load.LEDGER).select("packet_id").distinct(),
        ready_packet_ids,
    )


def test_query_writes_output(spark, tables, tmp_path):
    main(["query", "check_not_null", tables, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8


def test_setup_drift_and_dictionary_history(spark, tables, tmp_path):
    archive_args = ["--drop-folder", f"{tables}/drop_files.parquet", "--archive"]
    dictionary_args = ["--dictionary", f"{tables}/data_dictionary.parquet"]
    commands = {
        "setup": archive_args + dictionary_args,
        "drift": dictionary_args,
        "publish": archive_args,
        "restore": archive_args,
    }
    # Use a separate database name per command to simulate a new process with an empty catalog.
    for name, input_args in commands.items():
        target_args = [
            "--database",
            f"for_{name}",
            "--location",
            str(tmp_path / "warehouse"),
        ]
        main([name, *input_args, *target_args, "--output", str(tmp_path / name)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "drift")).select("field_name").distinct(),
        [("rid",)],
    )
    published_df, restored_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("publish", "restore")
    )
    assert published_df.count() > 0 and published_df.exceptAll(restored_df).isEmpty()
