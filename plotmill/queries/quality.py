"""Data quality checks for keys, types and measurements in the staged tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from plotmill.model import Table
from plotmill.plans import profiles, quality, vegetation
from plotmill.queries import RUN_TIME
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dataset import Dataset
from plotmill.sources.staged import CHILD_TABLES, GAP, HEADER, HEIGHT, INDICATORS, LPI

MANDATORY_COLUMNS = {
    HEADER: ("primarykey", "datevisited", "longitude_nad83", "latitude_nad83"),
    **dict.fromkeys(CHILD_TABLES, ("primarykey",)),
}


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with no header row and their affected row counts, per child table and packet."""
    dataset = Dataset(spark, data_dir)
    return quality.find_orphan_keys(dataset.children(), dataset.header())


def orphan_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching header key from the same packet for each orphan key."""
    dataset = Dataset(spark, data_dir)
    return quality.suggest_keys(dataset.children(), dataset.header())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that would violate the header's primary key or the indicators' unique constraint."""
    dataset = Dataset(spark, data_dir)
    return quality.find_duplicate_keys([dataset.header(), dataset.staged(INDICATORS)])


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child keys and project keys with no matching header row in any packet."""
    dataset = Dataset(spark, data_dir)
    return quality.find_foreign_key_violations(
        dataset.children(), dataset.header(), dataset.read("staged_packets")
    )


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    mandatory: Mapping[Table, Sequence[str]] = MANDATORY_COLUMNS,
) -> DataFrame:
    """Count the rows and packets with a missing value in each mandatory column."""
    dataset = Dataset(spark, data_dir)
    return quality.count_nulls(
        [(dataset.staged(table), columns) for table, columns in mandatory.items()]
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that violate their declared type or length, and quarantine their rows."""
    dataset = Dataset(spark, data_dir)
    return quality.check_domains(
        dataset.all_staged(), dataset.dictionary(), Warehouse.fresh(spark)
    )


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return counts of invalid, duplicate, orphan and loadable rows per packet and table."""
    dataset = Dataset(spark, data_dir)
    return quality.log_row_outcomes(
        dataset.all_staged(),
        dataset.header(),
        dataset.read("staged_packets"),
        Warehouse.fresh(spark),
        RUN_TIME,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column: missing, invalid and distinct value counts, range and width."""
    return profiles.profile_columns(Dataset(spark, data_dir).all_staged())


def plot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per visit key in each of the five tables."""
    dataset = Dataset(spark, data_dir)
    tables = {
        "n_header": HEADER,
        "n_lpi": LPI,
        "n_height": HEIGHT,
        "n_gap": GAP,
        "n_indicators": INDICATORS,
    }
    return profiles.compute_key_coverage(
        {count_col: dataset.staged(table) for count_col, table in tables.items()}
    )


def gap_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap intervals that are reversed, extend beyond their line or overlap another gap."""
    staged_gaps = Dataset(spark, data_dir).staged(GAP)
    return vegetation.find_invalid_gaps(
        staged_gaps.typed(
            "primarykey", "reckey", "rectype", "linelengthamount", "gapstart", "gapend"
        )
    )
