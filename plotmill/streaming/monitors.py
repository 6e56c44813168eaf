"""Monitoring tables for packet ingestion: projects, arrivals, upload sessions and load status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from plotmill.functions.text import literal, is_in
from plotmill.operators.joins import union_all
from plotmill.session import run_concurrently
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.drop_folder import FILE_KIND_EXPR, READY_MARKER
from plotmill.sources.staged import get_packet_projects
from plotmill.streaming import batches

PROJECT_REGISTRY = "project_registry"
KEYLESS_PACKETS = "keyless_packets"
DAILY_ARRIVALS = "daily_arrivals"
DAILY_PACKETS = "daily_packets"
UPLOAD_SESSIONS = "upload_sessions"
LOAD_STATUS = "load_status"
LOG_ENTRIES = "log_entries"

# Load attempt statuses in ascending order of precedence, used to break timestamp ties.
STATUSES = ("started", "failed", "loaded")


def register_projects(
    packets: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per project, from its lowest packet ID, and record packets with no project key separately.

    The registry table is the only state, so keys never expire and no other state accumulates.
    """
    candidate_projects = get_packet_projects(packets).selectExpr(
        "projectkey",
        "packet_id AS first_packet_id",
        "received_at AS registered_at",
        "project_name",
        "curator",
        "0L AS n_repeats",
    )
    warehouse.create(PROJECT_REGISTRY, candidate_projects.schema)

    def deduplicate_projects(df: DataFrame) -> DataFrame:
        first_packet_expr = "min_by(struct(first_packet_id, registered_at, project_name, curator), first_packet_id) AS first"
        aggregated_df = df.groupBy("projectkey").agg(
            expr(first_packet_expr), expr("sum(n_repeats + 1) - 1 AS n_repeats")
        )
        return aggregated_df.select("projectkey", "first.*", "n_repeats")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        projects = batch_df.where("projectkey IS NOT NULL")
        keyless_packets = batch_df.where("projectkey IS NULL").selectExpr(
            "first_packet_id AS packet_id", "registered_at AS received_at"
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: batches.upsert_aggregates(
                    warehouse,
                    PROJECT_REGISTRY,
                    projects,
                    ["projectkey"],
                    deduplicate_projects,
                    batch_id,
                ),
                lambda: batches.store_batch(
                    warehouse, KEYLESS_PACKETS, keyless_packets, batch_id
                ),
            ],
        )

    return batches.start(
        candidate_projects, process_batch, warehouse, "register_projects", interval
    )


def count_arrivals(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain file counts, distinct packet counts and total bytes by landing date and file kind."""
    key_columns = ["landed_on", "kind"]
    metric_columns = ["n_files", "n_packets", "total_bytes"]
    arrivals = files.selectExpr(
        "packet_id",
        "date(landed_at) AS landed_on",
        f"{FILE_KIND_EXPR} AS kind",
        "1L AS n_files",
        "0L AS n_packets",
        "bigint(length(file_bytes)) AS total_bytes",
    )

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(expr(f"sum({name}) AS {name}") for name in metric_columns)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_packets = batches.append_new_rows(
            warehouse,
            DAILY_PACKETS,
            batch_df.select("packet_id", *key_columns),
            batch_id,
        )
        partial_aggs = union_all(
            [batch_df, new_packets.selectExpr("*", "1L AS n_packets")]
        ).drop("packet_id")
        batches.upsert_aggregates(
            warehouse, DAILY_ARRIVALS, partial_aggs, key_columns, sum_metrics, batch_id
        )

    warehouse.create(DAILY_ARRIVALS, sum_metrics(arrivals).schema)
    return batches.start(arrivals, process_batch, warehouse, "count_arrivals", interval)


def merge_sessions(activity_intervals: DataFrame, pause_minutes: int) -> DataFrame:
    """Sessionize each packet's activity by merging intervals that are at most ``pause_minutes`` apart."""
    agg_exprs = [
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(n_files) AS n_files"),
        expr("sum(total_bytes) AS total_bytes"),
        expr("bool_or(has_marker) AS has_marker"),
    ]
    session_gap = f"INTERVAL {pause_minutes} MINUTES"
    # Intervals that start in the same gap-sized time bucket always share a session. Pre-aggregating
    # them limits the window input to one row per bucket, however many files a packet has.
    time_bucket = expr(f"(started_at - TIMESTAMP_NTZ '0001-01-01') div {session_gap}")
    window_prefix = "PARTITION BY packet_id ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        activity_intervals.groupBy("packet_id", time_bucket.alias("period"))
        .agg(*agg_exprs)
        .selectExpr("*", f"max(ended_at) OVER ({window_prefix} 1 PRECEDING) AS reach")
        .selectExpr(
            "*",
            f"count_if(started_at > reach + {session_gap}) OVER ({window_prefix} CURRENT ROW) AS session",
        )
        .groupBy("packet_id", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def track_upload_sessions(
    files: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    pause_minutes: int = 30,
) -> StreamingQuery:
    """Maintain each packet's upload sessions. A late-arriving file may extend a stored session or merge two."""
    activity_intervals = files.selectExpr(
        "packet_id",
        "landed_at AS started_at",
        "landed_at AS ended_at",
        "1L AS n_files",
        "bigint(length(file_bytes)) AS total_bytes",
        f"file_name = '{READY_MARKER}' AS has_marker",
    )
    warehouse.create(UPLOAD_SESSIONS, activity_intervals.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.upsert_aggregates(
            warehouse,
            UPLOAD_SESSIONS,
            batch_df,
            ["packet_id"],
            lambda df: merge_sessions(df, pause_minutes),
            batch_id,
        )

    return batches.start(
        activity_intervals, process_batch, warehouse, "track_upload_sessions", interval
    )


def track_load_status(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest status and attempt counts per packet and table, ignoring duplicate log entries."""
    key_columns = ["packet_id", "table_name"]
    log_entries = log.where(is_in("status", STATUSES))
    precedence_expr = (
        f"array_position(array({', '.join(map(literal, STATUSES))}), status)"
    )

    def to_status_rows(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *key_columns,
            "status",
            "logged_at",
            "bigint(status = 'started') AS n_started",
            "bigint(status = 'failed') AS n_failed",
            "status = 'loaded' AS ever_loaded",
        )

    def aggregate_status(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            expr(f"max_by(status, struct(logged_at, {precedence_expr})) AS status"),
            expr("max(logged_at) AS logged_at"),
            expr("sum(n_started) AS n_started"),
            expr("sum(n_failed) AS n_failed"),
            expr("bool_or(ever_loaded) AS ever_loaded"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_entries = batches.append_new_rows(
            warehouse, LOG_ENTRIES, batch_df, batch_id
        )
        batches.upsert_aggregates(
            warehouse,
            LOAD_STATUS,
            to_status_rows(new_entries),
            key_columns,
            aggregate_status,
            batch_id,
        )

    warehouse.create(LOAD_STATUS, to_status_rows(log_entries).schema)
    return batches.start(
        log_entries, process_batch, warehouse, "track_load_status", interval
    )
