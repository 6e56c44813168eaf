"""Queries for the data dictionary's editions and published history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotmill.plans import dictionary_history
from plotmill.queries import RUN_TIME
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dataset import Dataset
from plotmill.sources.dictionary import list_fields


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned field names, positions, types and lengths for each table and edition."""
    return list_fields(Dataset(spark, data_dir).read("data_dictionary"))


def dictionary_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema changes in each edition, for planning warehouse migrations."""
    return dictionary_history.edition_changes(
        Dataset(spark, data_dir).read("data_dictionary")
    )


def dictionary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dictionary version found in the packets once, and return the history."""
    files_df = Dataset(spark, data_dir).read("drop_files")
    return dictionary_history.publish(files_df, Warehouse.fresh(spark), RUN_TIME.date())


def dictionary_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the dictionary history from backup workbooks, preserving their versions and dates."""
    files_df = Dataset(spark, data_dir).read("drop_files")
    return dictionary_history.restore(files_df, Warehouse.fresh(spark))
