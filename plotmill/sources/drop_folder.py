"""Read the drop folder, which contains one subfolder of files per packet.

Jobs access it as a DataFrame with one row per file, built from either a filesystem listing or a
Parquet archive. An archive is better suited to storing millions of small files.
Archives use ``FILE_SCHEMA``, where a null ``file_bytes`` is a tombstone for a file the sender deleted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plotmill.functions.text import is_in
from plotmill.operators.joins import lookup, broadcast_if_small, union_all
from plotmill.sources import file_access

FILE_SCHEMA = (
    "packet_id bigint, file_name string, landed_at timestamp_ntz, file_bytes binary"
)

READY_MARKER = "ready.ok"

# Cap the micro-batch size so that little work is lost if a stream stops while processing a backlog.
BATCH_BYTES = 64 * 2**30

# Office applications leave lock files next to any documents the sender had open.
IS_LOCK_FILE = "(startswith(file_name, '~$') OR endswith(file_name, '.ldb'))"
IS_WORKBOOK = f"(endswith(file_name, '.xlsx') AND NOT {IS_LOCK_FILE})"
IS_DATA_FILE = f"(NOT endswith(file_name, '.xlsx') AND NOT {IS_LOCK_FILE})"
STEM_EXPR = r"regexp_replace(file_name, r'\.[^.]*\z', '')"
FILE_KIND_EXPR = f"""CASE
    WHEN {IS_LOCK_FILE} THEN 'lock'
    WHEN {IS_WORKBOOK} THEN 'workbook'
    WHEN file_name = '{READY_MARKER}' THEN 'marker'
    WHEN endswith(file_name, '.csv') THEN 'csv'
    ELSE 'other'
END"""

# Numeric folder names below this value can serve as packet IDs. Other folders are assigned IDs starting here.
FIRST_NAMED_PACKET_ID = 10**18


def read_folders(spark: SparkSession, path: str) -> DataFrame:
    """List all files under ``path``, regardless of name or size, without opening them.

    The root and each top-level ``folder`` are packets; the root's name is empty. ``file_path`` is relative
    to the packet folder. Files in deeper subfolders are flagged ``is_nested`` and belong to no packet.
    ``packet_id`` is the folder name if it is numeric, and otherwise null until a warehouse assigns one.
    """
    is_numeric = rf"folder RLIKE r'\A(0|[1-9][0-9]*)\z' AND try_cast(folder AS bigint) < {FIRST_NAMED_PACKET_ID}"
    return file_access.list_files(spark, path).selectExpr(
        "IF(contains(relative_path, '/'), substring_index(relative_path, '/', 1), '') AS folder",
        "substring(relative_path, instr(relative_path, '/') + 1) AS file_path",
        "contains(file_path, '/') AS is_nested",
        f"IF({is_numeric}, try_cast(folder AS bigint), NULL) AS packet_id",
        "file_path AS file_name",
        "landed_at",
        "size_bytes",
        "path",
    )


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet file or folder in size-limited micro-batches, including files older than a week."""
    # The streaming source requires a folder or a glob; this glob also matches a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", maxBytesPerTrigger=BATCH_BYTES
    )
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a drop folder archived as a Parquet table with one row per file."""
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stream an archive, picking up new Parquet files as they arrive."""
    return stream_parquet(spark, path, FILE_SCHEMA)


def apply_corrections(files: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge two archives, keeping the latest version of each file. On a tie, ``files`` takes precedence."""
    version_key = ["packet_id", "file_name", "landed_at"]
    latest_corrections = broadcast_if_small(
        union_all(
            [
                files.selectExpr(*version_key, "true AS is_first"),
                corrections.selectExpr(*version_key, "false AS is_first"),
            ]
        )
        .groupBy("packet_id", "file_name")
        .agg(expr("max(struct(landed_at, is_first)) AS latest"))
        .where("NOT latest.is_first")
        .select("packet_id", "file_name", "latest.landed_at")
    )
    return union_all(
        [
            lookup(files, latest_corrections, version_key[:2], "left_anti"),
            lookup(corrections, latest_corrections, version_key, "left_semi"),
        ]
    )


def filter_data_files(files: DataFrame) -> DataFrame:
    """Keep candidate data files (anything except workbooks and lock files) and add their ``stem``."""
    return files.where(IS_DATA_FILE).selectExpr("*", f"{STEM_EXPR} AS stem")


def table_files(files: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Return data files whose stem exactly matches one of the tables, each with its ``table_name``."""
    matched_files = filter_data_files(files).where(is_in("stem", table_names))
    return matched_files.withColumnRenamed("stem", "table_name")


def flag_duplicate_stems(
    df: DataFrame, files: DataFrame, stem_column: str
) -> DataFrame:
    """Add ``stem_repeated``, true if multiple ``files`` in the row's packet share its ``stem_column`` value."""
    stem_flags = files.groupBy("packet_id", stem_column).agg(
        expr("count(*) > 1 AS stem_repeated")
    )
    flagged_df = lookup(
        df,
        broadcast_if_small(stem_flags.where("stem_repeated")),
        ["packet_id", stem_column],
    )
    return flagged_df.fillna({"stem_repeated": False})


def build_manifest(files: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """List each data file with its size, whether it matches a table, and whether its stem is duplicated."""
    manifest_df = filter_data_files(file_access.with_size(files)).selectExpr(
        "packet_id",
        "file_name",
        "stem",
        "size_bytes",
        "landed_at",
        f"{is_in('stem', table_names)} AS is_table",
    )
    return flag_duplicate_stems(manifest_df, manifest_df, "stem")
