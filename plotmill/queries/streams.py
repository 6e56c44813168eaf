"""Streaming queries that process all available input and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotmill.queries import RUN_TIME
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dataset import Dataset
from plotmill.sources.staged import GAP, HEADER, HEIGHT
from plotmill.streaming import drop_watch, monitors, rows


def watch_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest packets marked complete by their sender and report what was read and loaded from each."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    archive_path = dataset.path_of("drop_files")
    drop_watch.watch_drop_folder(
        archive_path, dataset.dictionary(), warehouse, RUN_TIME, archive=True
    ).awaitTermination()
    return drop_watch.get_ready_files(warehouse)


def register_project_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each project from its first packet and count the packets that repeat it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    monitors.register_projects(
        dataset.stream("staged_packets"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.PROJECT_REGISTRY)


def stream_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return deduplicated height observations, no matter how often or how late duplicates arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    rows.write_deduplicated_stream(
        dataset.staged_stream(HEIGHT), warehouse
    ).awaitTermination()
    return warehouse.read(rows.get_distinct_table_name(HEIGHT.name))


def stream_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gap rows released by a matching header row and those still pending, per packet and key."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    gap_stream = dataset.staged_stream(GAP)
    header_stream = dataset.staged_stream(HEADER)
    rows.release_with_header(gap_stream, header_stream, warehouse).awaitTermination()
    return rows.count_released_and_pending_rows(warehouse, GAP.name)


def stream_label_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming header rows with state, land resource area, ecoregion and land cover."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    header_stream = dataset.staged_stream(HEADER)
    polygons_df = dataset.read("gis_polygons")
    rows.label_plots(
        header_stream, polygons_df, dataset.raster(), warehouse
    ).awaitTermination()
    return warehouse.read(rows.LABELLED_PLOTS)


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, packets and bytes received in the drop folder, per day and file type."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    monitors.count_arrivals(dataset.stream("drop_files"), warehouse).awaitTermination()
    return warehouse.read(monitors.DAILY_ARRIVALS)


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each packet's uploads, starting a new session after more than 30 minutes of inactivity."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    monitors.track_upload_sessions(
        dataset.stream("drop_files"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.UPLOAD_SESSIONS)


def stream_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load status per packet and table, handling late and duplicate log entries."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    monitors.track_load_status(
        dataset.stream("ingest_log"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.LOAD_STATUS)
