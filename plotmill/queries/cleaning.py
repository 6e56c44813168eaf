"""Queries that cast, deduplicate and add load metadata to staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotmill.operators import cleaning
from plotmill.operators.joins import update_from
from plotmill.plans import profiles, quality
from plotmill.queries import RUN_TIME
from plotmill.sources.dataset import Dataset
from plotmill.sources.staged import GAP, HEIGHT, LPI


def loadable_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated point observations that pass type validation and have a parent plot."""
    dataset = Dataset(spark, data_dir)
    return quality.get_loadable_rows(dataset.staged(LPI), dataset.header())


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each packet's valid gap rows by parsed value and count the occurrences of each."""
    return cleaning.deduplicate_valid_rows(
        Dataset(spark, data_dir).staged(GAP).judged(), GAP.names
    )


def bit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the true and false tokens that each packet uses in each bit column."""
    return profiles.profile_bit_values(Dataset(spark, data_dir).children())


def normalize_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the height table's bit columns as 1, 0 or null, with raw values and a per-row invalid count."""
    bit_fields = [field for field in HEIGHT.fields if field.kind == "bit"]
    invalid_count_sql = " + ".join(
        f"int({cleaning.has_bad_cell(field)})" for field in bit_fields
    )
    return (
        Dataset(spark, data_dir)
        .staged(HEIGHT)
        .judged()
        .selectExpr(
            "packet_id",
            "primarykey",
            "reckey",
            "pointnbr",
            *(
                column
                for field in bit_fields
                for column in (cleaning.raw_column(field), field.name)
            ),
            f"{invalid_count_sql} AS n_bad",
        )
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date in the staged tables with its parsed date or failure reason."""
    return profiles.profile_date_values(Dataset(spark, data_dir).all_staged())


def stamp_project_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each header row's submitted project key with the template's, and add a load timestamp."""
    dataset = Dataset(spark, data_dir)
    header_df = (
        dataset.header()
        .typed("primarykey", "projectkey")
        .selectExpr("*", "projectkey AS claimed_key")
    )
    updated_df = update_from(header_df, dataset.project_keys(), ["packet_id"])
    flagged_df = updated_df.selectExpr(
        "*", "NOT claimed_key <=> projectkey AS is_changed"
    )
    return cleaning.lowercase_column_names(
        cleaning.with_load_time(flagged_df, RUN_TIME)
    )
