"""Queries that list the files in the drop folder and validate them before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotmill.model import HEADER
from plotmill.plans import file_reports
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources import drop_folder, workbooks
from plotmill.sources.dataset import Dataset
from plotmill.storage import checkpoint, new_folder_path


def packet_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each packet's data files with their target table, if any."""
    dataset = Dataset(spark, data_dir)
    return drop_folder.build_manifest(dataset.read("drop_files"), dataset.dictionary())


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table files that still need loading according to the ingest log, with the reason."""
    dataset = Dataset(spark, data_dir)
    return file_reports.find_files_to_load(
        dataset.read("drop_files"), dataset.dictionary(), dataset.read("ingest_log")
    )


def load_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many landed files were loaded, and their load latency, per table and month."""
    dataset = Dataset(spark, data_dir)
    return file_reports.summarize_load_latency(
        dataset.read("drop_files"), dataset.dictionary(), dataset.read("ingest_log")
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each workbook's first sheet. Unreadable files are logged to a separate table."""
    scanned_df = checkpoint(
        workbooks.scan_workbooks(Dataset(spark, data_dir).read("drop_files"))
    )
    Warehouse.fresh(spark).append(
        "unopened_workbooks", workbooks.get_unreadable_workbooks(scanned_df)
    )
    return workbooks.get_cells(scanned_df)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each header file, to show how schemas differ between senders."""
    dataset = Dataset(spark, data_dir)
    return file_reports.infer_types(
        dataset.read("drop_files"), dataset.dictionary()[HEADER]
    )


def header_width_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each header file as JSON and mark it as accurate if it has more than eight columns."""
    files_df = Dataset(spark, data_dir).read("drop_files")
    return file_reports.stage_and_check_column_count(
        files_df, f"{HEADER}.csv", new_folder_path(spark, "header-records")
    )


def file_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and case-mismatched column names for each table file."""
    dataset = Dataset(spark, data_dir)
    return file_reports.detect_column_drift(
        dataset.read("drop_files"), list(dataset.dictionary().values())
    )


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table file's bytes for signs of an unexpected encoding."""
    dataset = Dataset(spark, data_dir)
    return file_reports.audit_encodings(
        dataset.read("drop_files"), list(dataset.dictionary().values())
    )
