"""A catalog database of Parquet tables, each split into partitions of bounded size.

Parquet tables do not support UPDATE, DELETE or MERGE, and an in-place overwrite loses data if the
job fails. Writes are therefore copy-on-write, replacing the affected partitions with new folders::

    <location>/<table>/write_no=<n>/load_id=<id>/part_no=<k>/part-*.parquet

Each write then commits a metadata file listing the table's schema and partitions. The latest
metadata version defines the table. As a result, writes are atomic, active readers keep their
snapshot, no job has to list old folders, and a session with an empty catalog can rediscover the
tables. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plotmill import storage
from plotmill.functions.text import literal, quoted
from plotmill.operators.joins import lookup, broadcast_if_small, union_all
from plotmill.session import create_metadata_df

LOAD_ID = "load_id"
PART_NO = "part_no"

# Each partition is written by a single task and holds at most 2**PART_ROW_BITS rows.
PART_ROW_BITS = 22

TARGET_FILE_BYTES = 128 * 2**20

# The write number is stored in the high bits of part_no, starting at this bit.
_WRITE_SHIFT = 36


class Part(NamedTuple):
    """A table partition. If compaction produced it, ``packed_for`` is the target file size in bytes."""

    load_id: int
    part_no: int
    n_files: int
    n_bytes: int
    packed_for: int = 0


@dataclass(frozen=True)
class _TableMetadata:
    number: int
    schema: StructType
    parts: tuple[Part, ...] = ()
    last_load: int = 0


def _parse_partition_value(path: str, column: str) -> int:
    return int(path.rpartition(f"{column}=")[2].partition("/")[0])


class Warehouse:
    """Manages the tables of one catalog database, creating it at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location = location and storage.qualify_path(spark, location)
        location_clause = f"LOCATION {literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")
        self.location = location or unquote(
            spark.catalog.getDatabase(database).locationUri
        )
        self._notes: dict[str, _TableMetadata] = {}
        self._own_folders = storage.ManagedFolders(spark)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, isolated warehouse in the shared folder."""
        location = storage.new_folder_path(spark, "warehouse")
        return cls(spark, location.rpartition("/")[2].replace("-", "_"), location)

    def name_of(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def exists(self, table: str) -> bool:
        return self._note(table) is not None or self.spark.catalog.tableExists(
            self.name_of(table)
        )

    def create(self, table: str, schema: StructType) -> bool:
        """Create an empty table if it does not exist. Return whether it was created."""
        if self.exists(table):
            return False
        self._commit(table, None, _TableMetadata(1, schema.toNullable()))
        return True

    def schema(self, table: str) -> StructType:
        """Return the table schema, excluding the two partition columns."""
        if metadata := self._note(table):
            return StructType([*metadata.schema])
        if self.exists(table):
            raise ValueError(f"{self.name_of(table)} was not created by this library.")
        raise LookupError(f"There is no table {self.name_of(table)}.")

    def add_columns(self, table: str, schema: StructType) -> list[str]:
        """Add missing columns and return their names. Existing rows get nulls without being rewritten."""
        existing_names = {name.lower() for name in self.schema(table).names}
        metadata = self._note(table)
        if new_fields := [
            field
            for field in schema.toNullable()
            if field.name.lower() not in existing_names
        ]:
            self._commit(
                table,
                metadata,
                replace(
                    metadata,
                    number=metadata.number + 1,
                    schema=StructType([*metadata.schema, *new_fields]),
                ),
            )
        return [field.name for field in new_fields]

    def parts(self, table: str) -> tuple[Part, ...]:
        """Return the table's current partitions. An empty or missing table has none."""
        metadata = self._note(table)
        return metadata.parts if metadata else ()

    def parts_of(self, table: str, df: DataFrame) -> list[Part]:
        """Return the partitions containing the rows of ``df``, which must derive from ``read_parts``."""
        part_numbers = {
            part_no for (part_no,) in df.select(PART_NO).distinct().collect()
        }
        return [part for part in self.parts(table) if part.part_no in part_numbers]

    def folder_of(self, table: str, part: Part) -> str:
        write_folder = f"{self._folder(table)}/write_no={part.part_no >> _WRITE_SHIFT}"
        return f"{write_folder}/{LOAD_ID}={part.load_id}/{PART_NO}={part.part_no}"

    def next_load_id(self, table: str) -> int:
        metadata = self._note(table)
        return 1 + (metadata.last_load if metadata else 0)

    def last_rid(self, table: str) -> int:
        """Return the highest stored ``rid``, or 0. IDs increase with each load, so only the latest loads are read."""
        parts = self.parts(table)
        for load_id in sorted({part.load_id for part in parts}, reverse=True):
            load_df = self.read_parts(
                table, [part for part in parts if part.load_id == load_id]
            )
            if max_rid := load_df.selectExpr("max(rid)").first()[0]:
                return max_rid
        return 0

    def superseded(self, table: str) -> list[str]:
        """List folders the table no longer references, which are safe to delete once their readers finish."""
        folders = storage.list_paths(
            self.spark, f"{self._folder(table)}/write_no=*/{LOAD_ID}=*/{PART_NO}=*"
        )
        return sorted(
            set(folders) - {self.folder_of(table, part) for part in self.parts(table)}
        )

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self.read_parts(table).drop(LOAD_ID, PART_NO)

    def read_parts(self, table: str, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the ``load_id`` and ``part_no`` columns."""
        reader = self.spark.read.schema(
            self.schema(table).add(LOAD_ID, "long").add(PART_NO, "long")
        )
        folders = [
            self.folder_of(table, part)
            for part in (self.parts(table) if parts is None else parts)
        ]
        if not folders:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", self._folder(table))
            .parquet(*folders)
            .drop("write_no")
        )

    def append(self, table: str, df: DataFrame, load_id: int | None = None) -> None:
        """Append ``df`` as one load, matching columns by name and creating the table if needed.

        Reusing a ``load_id`` replaces that load, which makes retries idempotent.
        """
        self.merge(table, df, None, load_id)

    def save_new(self, table: str, df: DataFrame) -> None:
        """Save ``df`` as a new table. If the table exists, raise an error and leave it untouched."""
        if self.exists(table):
            raise FileExistsError(f"The table {self.name_of(table)} exists already.")
        self.append(table, df)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it does not exist."""
        self.rewrite(
            table,
            df.selectExpr("*", f"{self.next_load_id(table)}L AS {LOAD_ID}"),
            self.parts(table),
        )

    def merge(
        self,
        table: str,
        df: DataFrame,
        stale: DataFrame | None,
        load_id: int | None = None,
    ) -> None:
        """Atomically delete existing rows whose key is in ``stale`` and insert ``df`` as one load.

        The columns of ``stale`` form the merge key, compared with null-safe equality. Only partitions with a
        matching key are rewritten, so merges are cheaper if the data was written using ``cluster_by_key``.
        """
        load_id = self.next_load_id(table) if load_id is None else load_id
        dfs = [df.selectExpr("*", f"{load_id}L AS {LOAD_ID}")]
        replaced_parts = [part for part in self.parts(table) if part.load_id == load_id]
        other_parts = [part for part in self.parts(table) if part.load_id != load_id]
        if other_parts and stale is not None:
            affected_parts, retained_df = self._without(table, other_parts, stale)
            dfs = [*dfs, retained_df]
            replaced_parts = [*replaced_parts, *affected_parts]
        self.rewrite(table, union_all(dfs), replaced_parts)

    def delete(self, table: str, stale: DataFrame) -> None:
        """Delete rows whose key is in ``stale``."""
        if self.parts(table):
            affected_parts, retained_df = self._without(table, self.parts(table), stale)
            if affected_parts:
                self.rewrite(table, retained_df, affected_parts)

    def rewrite(
        self,
        table: str,
        df: DataFrame,
        replaced_parts: Iterable[Part],
        schema: StructType | None = None,
        packed_for: int = 0,
    ) -> None:
        """Write ``df``, which must have a ``load_id`` column, in place of ``replaced_parts``.

        If ``schema`` is given, it becomes the table schema in the same commit.
        """
        if schema is None:
            schema = (
                self.schema(table)
                if self.exists(table)
                else df.drop(LOAD_ID, PART_NO).schema
            )
        previous = self._note(table)
        metadata = previous or _TableMetadata(0, schema)
        # A failed write leaves an orphaned folder, so skip write numbers that are already in use.
        folders = (
            f"{self._folder(table)}/write_no={write_no}"
            for write_no in count(metadata.number + 1)
        )
        folder = next(
            folder for folder in folders if not storage.exists(self.spark, folder)
        )
        part_index_expr = (
            "spark_partition_id()"
            if packed_for
            else f"(monotonically_increasing_id() >> {PART_ROW_BITS})"
        )
        conformed_df = _conform_to_schema(
            df.drop(PART_NO), StructType([*schema]).add(LOAD_ID, "long")
        )
        output_df = conformed_df.selectExpr(
            "*",
            f"{_parse_partition_value(folder, 'write_no') << _WRITE_SHIFT}L + {part_index_expr} AS {PART_NO}",
        )
        self._own_folders.write(output_df, folder, [LOAD_ID, PART_NO])

        new_parts = [
            Part(
                _parse_partition_value(path, LOAD_ID),
                _parse_partition_value(path, PART_NO),
                len(sizes),
                sum(sizes),
                packed_for,
            )
            for path, sizes in storage.list_file_sizes(
                self.spark, f"{folder}/{LOAD_ID}=*/{PART_NO}=*/part-*"
            ).items()
        ]
        removed_parts = set(replaced_parts)
        parts = (
            *(part for part in metadata.parts if part not in removed_parts),
            *new_parts,
        )
        last_load = max([metadata.last_load, *(part.load_id for part in new_parts)])
        self._commit(
            table,
            previous,
            _TableMetadata(metadata.number + 1, schema.toNullable(), parts, last_load),
        )

    def pack(
        self, table: str, parts: Sequence[Part], target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Rewrite the given partitions as files of about ``target_bytes``, under their highest ``load_id``.

        Data is range-partitioned by ``packet_id``, if present, so later merges rewrite few files.
        Rows are not sorted within files, because in memory they take many times the file's size.
        """
        n_files = max(1, round(sum(part.n_bytes for part in parts) / target_bytes))
        df = self.read_parts(table, parts)
        if "packet_id" in df.columns:
            range_columns = ["packet_id", "rid" if "rid" in df.columns else PART_NO]
            df = df.repartitionByRange(n_files, *range_columns)
        else:
            df = df.repartition(n_files)
        load_id_expr = f"{max(part.load_id for part in parts)}L AS {LOAD_ID}"
        self.rewrite(
            table,
            df.drop(LOAD_ID).selectExpr("*", load_id_expr),
            parts,
            packed_for=target_bytes,
        )

    def compact(self, table: str, target_bytes: int = TARGET_FILE_BYTES) -> bool:
        """Compact partitions whose files average under half ``target_bytes``. Return whether any were compacted.

        The data is unchanged. Replaced files are deleted if this instance wrote them, which invalidates
        DataFrames read earlier. Files from other runs may still have readers, so they are kept and
        listed by ``superseded``.
        """
        small_parts = [
            part
            for part in self.parts(table)
            if 2 * part.n_bytes < target_bytes * part.n_files
        ]
        if sum(part.n_files for part in small_parts) < 2 or all(
            part.packed_for >= target_bytes for part in small_parts
        ):
            return False
        self.pack(table, small_parts, target_bytes)
        for part in small_parts:
            self._own_folders.remove_if_own(self.folder_of(table, part))
        return True

    def columns(self, tables: Iterable[str]) -> DataFrame:
        """Return the catalog's column metadata for the given tables, skipping any that do not exist."""
        column_rows = (
            (
                table,
                column_no,
                field.name,
                field.dataType.simpleString(),
                field.metadata.get("comment"),
            )
            for table in filter(self.exists, tables)
            for column_no, field in enumerate(self._catalog_schema(table), start=1)
        )
        ddl = "table_name string, column_no int, column_name string, data_type string, comment string"
        return create_metadata_df(self.spark, column_rows, ddl)

    def _without(
        self, table: str, parts: Sequence[Part], stale: DataFrame
    ) -> tuple[list[Part], DataFrame]:
        """Return the partitions that contain a key in ``stale``, along with their non-matching rows."""
        keys_df = broadcast_if_small(stale.distinct())
        affected_parts = self.parts_of(
            table,
            lookup(
                self.read_parts(table, parts),
                keys_df,
                keys_df.columns,
                "left_semi",
                nulls_match=True,
            ),
        )
        return affected_parts, lookup(
            self.read_parts(table, affected_parts),
            keys_df,
            keys_df.columns,
            "left_anti",
            nulls_match=True,
        )

    def _folder(self, table: str) -> str:
        return f"{self.location}/{table.lower()}"

    def _note_path(self, table: str, version: int | str) -> str:
        return f"{self._folder(table)}/_notes/{version}.json"

    def _note(self, table: str) -> _TableMetadata | None:
        """Return the latest table metadata, syncing the catalog if that version is not yet cached."""
        cached = self._notes.get(table.lower())
        if not storage.exists(
            self.spark, self._note_path(table, cached.number + 1 if cached else 1)
        ):
            return cached
        paths = storage.list_paths(self.spark, self._note_path(table, "*"))
        version = max(
            int(path.rpartition("/")[2].removesuffix(".json")) for path in paths
        )
        payload = json.loads(
            storage.read_text(self.spark, self._note_path(table, version))
        )
        parts = tuple(Part(*part) for part in payload["parts"])
        metadata = _TableMetadata(
            version, StructType.fromJson(payload["schema"]), parts, payload["last_load"]
        )
        self._publish(table, self._as_published(table), metadata)
        self._notes[table.lower()] = metadata
        return metadata

    def _commit(
        self, table: str, previous: _TableMetadata | None, metadata: _TableMetadata
    ) -> None:
        payload = {
            "schema": metadata.schema.jsonValue(),
            "parts": metadata.parts,
            "last_load": metadata.last_load,
        }
        storage.write_text_atomic(
            self.spark, self._note_path(table, metadata.number), json.dumps(payload)
        )
        self._publish(table, previous, metadata)
        self._notes[table.lower()] = metadata

    def _catalog_schema(self, table: str) -> StructType:
        return self.spark.table(self.name_of(table)).drop(LOAD_ID, PART_NO).schema

    def _as_published(self, table: str) -> _TableMetadata | None:
        if not self.spark.catalog.tableExists(self.name_of(table)):
            return None
        if self.spark.catalog.getTable(self.name_of(table)).tableType != "EXTERNAL":
            raise ValueError(f"{self.name_of(table)} was not created by this library.")
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name_of(table)}"
        ).collect()
        parts = tuple(
            Part(
                _parse_partition_value(name, LOAD_ID),
                _parse_partition_value(name, PART_NO),
                0,
                0,
            )
            for (name,) in partition_rows
        )
        return _TableMetadata(0, self._catalog_schema(table), parts)

    def _publish(
        self, table: str, previous: _TableMetadata | None, metadata: _TableMetadata
    ) -> None:
        """Sync the catalog entry with ``metadata``. The table is external, so data files are unaffected."""
        name = self.name_of(table)
        if (
            previous
            and previous.schema.simpleString() != metadata.schema.simpleString()
        ):
            n_existing = len(previous.schema)
            if (
                previous.schema.simpleString()
                == metadata.schema[:n_existing].simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({metadata.schema[n_existing:].toDDL()})"
                )
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                previous = None
        if previous is None:
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({metadata.schema.toDDL()}, {LOAD_ID} bigint, {PART_NO} bigint)
                USING parquet PARTITIONED BY ({LOAD_ID}, {PART_NO}) LOCATION {literal(self._folder(table))}"""
            )
        old_specs, new_specs = (
            {
                f"PARTITION ({LOAD_ID} = {part.load_id}, {PART_NO} = {part.part_no})": part
                for part in parts
            }
            for parts in (previous.parts if previous else (), metadata.parts)
        )
        if added := new_specs.keys() - old_specs.keys():
            partition_clauses = " ".join(
                f"{spec} LOCATION {literal(self.folder_of(table, new_specs[spec]))}"
                for spec in added
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")
        if dropped := old_specs.keys() - new_specs.keys():
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(dropped)}")


def cluster_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Colocate rows with the same key in one task, and thus one table partition. Spark splits skewed keys."""
    return df.hint("rebalance", *key_columns)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Fill missing columns with null and reject unknown ones."""
    input_columns = {name.lower(): quoted(name) for name in df.columns}
    if unknown_columns := input_columns.keys() - {
        name.lower() for name in schema.names
    }:
        raise ValueError(
            f"The table has no column named {', '.join(sorted(unknown_columns))}."
        )
    return df.selectExpr(
        *(
            f"CAST({input_columns.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )
