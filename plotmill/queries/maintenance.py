"""Incremental loads of staged packets in two batches, split by year of receipt, and updates to stored tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plotmill.operators.points import with_header_point
from plotmill.operators.polygons import PolygonGrid
from plotmill.operators.visits import get_unambiguous_rows
from plotmill.plans import maintenance, projects
from plotmill.session import run_concurrently
from plotmill.sinks.warehouse import Warehouse, cluster_by_key
from plotmill.sources.dataset import Dataset
from plotmill.sources.staged import CHILD_TABLES, GAP, HEADER, HEIGHT, split_by_receipt
from plotmill.storage import ScratchSpace

SECOND_RUN_START = datetime(2023, 1, 1)


def split_into_runs(dataset: Dataset, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into initial and incremental batches by packet receipt time, at ``SECOND_RUN_START``."""
    return split_by_receipt(df, dataset.read("staged_packets"), SECOND_RUN_START)


def assign_rid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return gap rows with IDs that start at 1 and stay consecutive across both batches."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for batch_df in split_into_runs(dataset, dataset.staged(GAP).typed()):
        maintenance.append_with_row_ids(warehouse, GAP.name, batch_df)
    return warehouse.read(GAP.name).select(
        "rid", "packet_id", "primarykey", "reckey", "gapstart", "gapend"
    )


def upsert_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both batches and return the header table with each visit's outcome from the second upsert."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    initial_df, incremental_df = split_into_runs(dataset, dataset.header().typed())
    maintenance.upsert_headers(warehouse, initial_df)
    outcomes_df = maintenance.upsert_headers(warehouse, incremental_df)
    return (
        warehouse.read(HEADER.name)
        .join(outcomes_df, "primarykey", "left")
        .fillna({"outcome": "kept"})
    )


def replace_resent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the height table, keeping only the latest packet's rows for each resent visit."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for batch_df in split_into_runs(dataset, dataset.staged(HEIGHT).typed()):
        maintenance.replace_resent_rows(warehouse, HEIGHT.name, batch_df)
    return maintenance.read_with_resend_counts(warehouse, HEIGHT.name)


def header_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each visit's header with its validity interval."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    history_df = maintenance.build_header_history(
        dataset.header().typed(), dataset.read("staged_packets")
    )
    warehouse.replace(maintenance.HEADER_HISTORY, history_df)
    return warehouse.read(maintenance.HEADER_HISTORY)


def refresh_region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored region labels and return those added, removed or moved by later packets."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    initial_df, _ = split_into_runs(dataset, dataset.header().typed())
    with ScratchSpace(spark) as scratch:
        grid = PolygonGrid.of(dataset.read("gis_polygons")).stored(scratch)
        maintenance.refresh_regions(
            warehouse, with_header_point(get_unambiguous_rows(initial_df)), grid
        )
        return maintenance.refresh_regions(warehouse, dataset.visits(), grid)


def withdraw_project(
    spark: SparkSession, data_dir: str, project: str | None = None
) -> DataFrame:
    """Load all five tables, delete a project (by default the one with most packets) and count deleted rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    tables = {
        staged.table.name: cluster_by_key(staged.raw, "packet_id")
        for staged in dataset.all_staged()
    }
    run_concurrently(
        spark, [partial(warehouse.append, name, df) for name, df in tables.items()]
    )
    project = project or projects.find_project_with_most_packets(dataset.project_keys())
    child_tables = [table.name for table in CHILD_TABLES]
    return maintenance.delete_project(
        warehouse, dataset.project_keys(), project, child_tables
    )
