"""Watch the drop folder and load each packet once its sender has marked it complete.

Files are read in place and never copied. A micro-batch only determines what to scan, and progress is
tracked in the warehouse, so batches can be safely replayed or processed out of order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plotmill.model import CORE_TABLES, PROJECTS
from plotmill.operators.cleaning import utc_now
from plotmill.operators.joins import lookup, broadcast_if_small
from plotmill.operators.keys import filter_by_packets
from plotmill.plans.load import (
    METADATA_TABLES,
    LEDGER,
    LoadOptions,
    create_ledger,
    load_packets,
)
from plotmill.plans.packet_ids import packet_files, register_folders
from plotmill.session import run_concurrently
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources import workbooks
from plotmill.sources.dictionary import Dictionary
from plotmill.sources.drop_folder import (
    READY_MARKER,
    read_archive,
    read_folders,
    stream_archive,
)
from plotmill.storage import checkpoint
from plotmill.streaming import batches

READY_PACKETS = "ready_packets"
LATE_FILES = "late_files"
TEMPLATE_PROJECTS = "template_projects"

# Projects are registered from the templates, so the senders' own project files are not loaded.
WATCHED_TABLES = tuple(name for name in CORE_TABLES if name != PROJECTS)


def watch_drop_folder(
    path: str,
    dictionary: Dictionary,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    interval: str | None = None,
    tables: Sequence[str] = WATCHED_TABLES,
    archive: bool = False,
) -> StreamingQuery:
    """Load each packet from the directory (or ``archive``) at ``path`` when its ready marker arrives.

    Files that landed after the marker are recorded in ``LATE_FILES`` and not loaded. The packet is
    reprocessed if an on-time file only becomes visible later, or if the marker is rewritten.
    """
    spark = warehouse.spark
    dictionary.usable(tables)
    create_ledger(warehouse)
    warehouse.create(
        READY_PACKETS,
        StructType.fromDDL("packet_id bigint, ready_at timestamp_ntz, version bigint"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if archive:
            files = filter_by_packets(read_archive(spark, path), batch_df)
        else:
            files = packet_files(register_folders(read_folders(spark, path), warehouse))
        _load_ready_packets(
            files,
            dictionary,
            warehouse,
            LoadOptions(tables, load_time or utc_now(), unique_keys=False),
        )

    if archive:
        return batches.start(
            stream_archive(spark, path).select("packet_id"),
            process_batch,
            warehouse,
            "watch_drop_folder",
            interval,
        )
    # Spark's file stream source would skip an empty marker, so poll the directories using a rate source.
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return batches.start(rate_stream, process_batch, warehouse, None, interval)


def _load_ready_packets(
    files: DataFrame, dictionary: Dictionary, warehouse: Warehouse, options: LoadOptions
) -> None:
    hash_columns = ", ".join(
        name
        for name in ("file_name", "landed_at", "size_bytes")
        if name in files.columns
    )
    pending_packets = checkpoint(
        files.groupBy("packet_id")
        .agg(
            expr(f"min(IF(file_name = '{READY_MARKER}', landed_at, NULL)) AS ready_at"),
            expr(f"bit_xor(xxhash64({hash_columns})) AS version"),
        )
        .where("ready_at IS NOT NULL")
        .join(warehouse.read(READY_PACKETS), ["packet_id", "version"], "left_anti")
    )
    if pending_packets.isEmpty():
        return
    pending_files = lookup(
        files,
        broadcast_if_small(pending_packets.drop("version")),
        ["packet_id"],
        "inner",
    )
    on_time_files = pending_files.where("landed_at <= ready_at").drop("ready_at")
    late_files = pending_files.where("landed_at > ready_at").select(
        "packet_id", "file_name", "landed_at", "ready_at"
    )

    def register_template_projects() -> None:
        projects = checkpoint(
            workbooks.templates(on_time_files).where("projectkey IS NOT NULL")
        )
        batches.upsert_aggregates(
            warehouse,
            TEMPLATE_PROJECTS,
            projects,
            ["projectkey"],
            _get_first_template_per_project,
        )

    run_concurrently(
        warehouse.spark,
        [
            lambda: load_packets(on_time_files, dictionary, warehouse, options),
            lambda: warehouse.merge(
                LATE_FILES, late_files, pending_packets.select("packet_id")
            ),
            register_template_projects,
        ],
    )
    warehouse.merge(READY_PACKETS, pending_packets, pending_packets.select("packet_id"))
    for table in (*options.tables, *METADATA_TABLES, LATE_FILES, READY_PACKETS):
        batches.compact_batches(warehouse, table)


def _get_first_template_per_project(templates: DataFrame) -> DataFrame:
    first_template_expr = expr(
        "min_by(struct(packet_id, project_name, curator), packet_id) AS first"
    )
    return (
        templates.groupBy("projectkey")
        .agg(first_template_expr)
        .select("projectkey", "first.*")
    )


def get_ready_files(warehouse: Warehouse) -> DataFrame:
    """Return the ledger's readable files, each with its packet's project key and ready timestamp."""
    return (
        warehouse.read(LEDGER)
        .where("readable")
        .join(warehouse.read(READY_PACKETS).drop("version"), "packet_id")
        .select(
            "packet_id",
            "table_name",
            "projectkey",
            "ready_at",
            "rows_read",
            "rows_loaded",
        )
    )
