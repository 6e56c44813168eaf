"""Incrementally load packets so the warehouse matches a full load of the current source folder.

Each run processes the files added, changed or deleted since their ledger entry. It writes the header
first, then the other tables and the quarantine, and the ledger last. Each write replaces the data
previously stored for those files, so an interrupted load is always safe to rerun.

A unique key belongs to the lowest packet ID that claims it. If a change transfers ownership of a key
to or from an unchanged file, that file is also reloaded.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from plotmill.functions.text import literal, is_in, quoted
from plotmill.model import CORE_TABLES, HEADER, LOAD_TIME, PROJECTS, Table
from plotmill.operators.cleaning import (
    row_hash,
    sanitize_text,
    utc_timestamp_literal,
    utc_now,
)
from plotmill.operators.joins import lookup, broadcast_if_small, union_all
from plotmill.operators.keys import filter_by_packets
from plotmill.operators.row_ids import assign_contiguous_ids, serial_runs
from plotmill.plans import cross_check
from plotmill.plans.assemble import FILE_KEY, MaterializedScan, assemble
from plotmill.plans.packet_ids import packet_files, register_folders
from plotmill.plans.setup import build_table_schema
from plotmill.session import run_concurrently
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.csv_files import case_by_table_sql
from plotmill.sources.dictionary import Dictionary
from plotmill.sources.drop_folder import STEM_EXPR
from plotmill.sources.file_access import is_archive
from plotmill.storage import ScratchSpace, checkpoint

LEDGER = "load_ledger"
QUARANTINE = "quarantine"
KEY_CLAIMS = "key_claims"
SEEN_FILES = "seen_files"
METADATA_TABLES = (LEDGER, QUARANTINE, KEY_CLAIMS, SEEN_FILES)

COUNT_COLUMNS = (
    "rows_read",
    "rows_bad",
    "rows_duplicate",
    "rows_orphan",
    "rows_conflict",
    "rows_loaded",
)

_LEDGER_SCHEMA = f"""packet_id bigint, table_name string, readable boolean, {" bigint, ".join(COUNT_COLUMNS)} bigint,
    projectkey string, loaded_at timestamp_ntz, last_rid bigint,
    landed_at timestamp_ntz, size_bytes bigint, version bigint"""

_LOG = logging.getLogger(__name__)


class RejectedDataError(Exception):
    """Raised when a strict load encounters an unreadable file or an invalid record."""


@dataclass(frozen=True)
class LoadOptions:
    """Table selection and validation settings for a load.

    Attributes:
        tables: Names of the data dictionary tables to load.
        load_time: Timestamp recorded on every stored row and ledger entry.
        drop_orphans: Reject records whose key has no valid header record in the same packet.
        unique_keys: Enforce key uniqueness in the header, indicator and project tables.
        clean_keys_first: Compare those keys in their stored form, with control characters removed.
        strict: Fail without storing any records if a file is unreadable or a record is invalid.
        prune: Treat packets missing from the folder as deletions rather than routine cleanup.
    """

    tables: Sequence[str] = CORE_TABLES
    load_time: datetime = field(default_factory=utc_now)
    drop_orphans: bool = True
    unique_keys: bool = True
    clean_keys_first: bool = False
    strict: bool = False
    prune: bool = False


def create_ledger(warehouse: Warehouse) -> None:
    warehouse.create(LEDGER, StructType.fromDDL(_LEDGER_SCHEMA))


def is_loaded(warehouse: Warehouse, table: Table) -> bool:
    """Return whether the table has been loaded. Setup alone does not add the ``packet_id`` column."""
    return (
        warehouse.exists(table.name)
        and "packet_id" in warehouse.schema(table.name).names
    )


def load_packets(
    files: DataFrame,
    dictionary: Dictionary,
    warehouse: Warehouse,
    options: LoadOptions | None = None,
    reload: bool = False,
) -> DataFrame:
    """Sync the warehouse with the packets in ``files`` and return the full ledger.

    ``files`` must list every file of each packet it includes. Visits with unchanged rows keep their
    ``rid`` and load time. Archives record deletions explicitly, so an archived packet that lacks a
    previously seen file, or has an older version, is skipped as outdated. With ``reload``, every
    input file is loaded as is, regardless of the ledger.
    """
    options = options or LoadOptions()
    tables = dictionary.usable(options.tables)
    needs_header = options.drop_orphans and any(
        table.name != PROJECTS for table in tables
    )
    header = dictionary.usable([HEADER])[0] if needs_header else None
    create_ledger(warehouse)
    if "folder" in files.columns:
        files = packet_files(register_folders(files, warehouse))
    run = _LoadRun(files, tables, header, warehouse, options, reload)

    if not any(map(warehouse.parts, [SEEN_FILES, LEDGER, *options.tables])):
        run.load(None)
        return warehouse.read(LEDGER)

    ledger = warehouse.read(LEDGER).where(is_in("table_name", options.tables))
    ledger_entries = ledger.join(run.offered, "packet_id", "left_semi")
    if options.prune:
        ledger_entries = ledger_entries.union(
            ledger.join(files.select("packet_id"), "packet_id", "left_anti")
        )
    run.load(checkpoint(cross_check.changed_files(run.offered, ledger_entries, reload)))
    if options.unique_keys and warehouse.parts(KEY_CLAIMS):
        files_to_reload = cross_check.misjudged_files(run.claims())
        run.load(
            checkpoint(
                files_to_reload.join(
                    run.offered.where("version IS NOT NULL"), FILE_KEY, "left_semi"
                )
            )
        )
    return warehouse.read(LEDGER)


def _fail_on_bad_data(scan: MaterializedScan) -> None:
    if error := scan.rejects().where("reason IN ('unreadable', 'bad')").first():
        raise RejectedDataError(
            f"Packet {error.packet_id}, table {error.table_name}, {error.reason}: {error.detail}"
        )


@dataclass
class _LoadRun:
    files: DataFrame
    tables: Sequence[Table]
    header: Table | None
    warehouse: Warehouse
    options: LoadOptions
    reload: bool

    @cached_property
    def offered(self) -> DataFrame:
        """Input file versions, excluding outdated packets."""
        file_versions = checkpoint(
            cross_check.offered_versions(self.files, self.options.tables)
        )
        if (
            self.reload
            or not is_archive(self.files)
            or not self.warehouse.parts(SEEN_FILES)
        ):
            return file_versions
        seen_files = self.warehouse.read(SEEN_FILES)
        outdated = checkpoint(
            cross_check.outdated_packets(file_versions, seen_files, self.options.tables)
        )
        if outdated.isEmpty():
            return file_versions
        _LOG.warning(
            "%d packets are left alone, as later versions of them have been loaded.",
            outdated.count(),
        )
        return checkpoint(file_versions.join(outdated, "packet_id", "left_anti"))

    def claims(self) -> DataFrame:
        return cross_check.ranked_claims(self.warehouse.read(KEY_CLAIMS), self.offered)

    def load(self, pending: DataFrame | None) -> None:
        """Load the ``pending`` (packet, table) pairs, or run a full initial load if it is None."""
        files = self.files
        existing_claims = None
        stale = None
        if pending is not None:
            if pending.isEmpty():
                return
            unchanged = self.offered.join(pending, "packet_id", "left_semi").join(
                pending, FILE_KEY, "left_anti"
            )
            files_to_skip = unchanged.where(
                f"version IS NOT NULL AND table_name != '{HEADER}'"
            ).select(*FILE_KEY)
            candidate_files = filter_by_packets(files, pending).withColumn(
                "table_name", expr(STEM_EXPR)
            )
            files = lookup(
                candidate_files,
                broadcast_if_small(files_to_skip),
                FILE_KEY,
                "left_anti",
            ).drop("table_name")
            if self.warehouse.parts(KEY_CLAIMS):
                existing_claims = lookup(self.claims(), pending, FILE_KEY, "left_anti")
            stale = pending if self._may_be_stored(pending) else None
        if is_archive(files):
            files = files.where("file_bytes IS NOT NULL")

        options = self.options
        check_args = (
            self.header,
            options.unique_keys,
            options.clean_keys_first,
            existing_claims,
        )
        listing = self.offered.selectExpr("packet_id", "inline(files)").where(
            "size_bytes IS NOT NULL"
        )
        with ScratchSpace(self.warehouse.spark) as scratch:
            scan_task = partial(
                assemble,
                files,
                self.tables,
                scratch,
                *check_args,
                only=pending,
                listing=listing,
            )
            scan, _ = run_concurrently(
                self.warehouse.spark, [scan_task, partial(self._note_seen, pending)]
            )
            if options.strict:
                _fail_on_bad_data(scan)
            self._store(scan, stale)

    def _may_be_stored(self, pending: DataFrame) -> bool:
        """Return whether any pending packet may already have stored rows.

        Files are marked as seen before any rows are written, so new packets need no table scan.
        """
        if not self.warehouse.parts(SEEN_FILES):
            return True
        return (
            not self.warehouse.read(SEEN_FILES)
            .join(pending, "packet_id", "left_semi")
            .isEmpty()
        )

    def _note_seen(self, pending: DataFrame | None) -> None:
        file_versions = (
            self.offered
            if pending is None
            else self.offered.join(pending, "packet_id", "left_semi")
        )
        seen_files = file_versions.selectExpr("packet_id", "inline(files)")
        self.warehouse.merge(
            SEEN_FILES, seen_files, seen_files.select("packet_id", "file_name")
        )

    def _store(self, scan: MaterializedScan, stale: DataFrame | None) -> None:
        """Write the header first, then the other tables, and the ledger last."""
        runs = serial_runs(scan.records.where("fate = 'accepted'"), "table_name")
        previous_rids = self._issued_ids()

        def store_table(table: Table) -> int:
            table_runs = [run for run in runs if run.table_name == table.name]
            rid_offset = None
            if table.rules.is_child:
                rid_offset = max(
                    previous_rids.get(table.name, 0),
                    self.warehouse.last_rid(table.name),
                )
            self._store_table(scan, table, table_runs, rid_offset, stale)
            return (
                0
                if rid_offset is None
                else rid_offset + sum(run.n_rows for run in table_runs)
            )

        last_rids = {
            table.name: store_table(table)
            for table in self.tables
            if table.name == HEADER
        }
        table_tasks = {
            table.name: partial(store_table, table)
            for table in self.tables
            if table.name != HEADER
        }
        metadata_tasks = [
            partial(self.warehouse.merge, QUARANTINE, scan.rejects(), stale)
        ]
        if self.options.unique_keys and any(
            table.rules.is_unique for table in self.tables
        ):
            metadata_tasks.append(
                partial(self.warehouse.merge, KEY_CLAIMS, scan.claims(), stale)
            )
        last_rids |= zip(
            table_tasks,
            run_concurrently(
                self.warehouse.spark, [*table_tasks.values(), *metadata_tasks]
            ),
        )

        projects = scan.templates.select("packet_id", "projectkey")
        entries = scan.counts(self.offered.drop("files")).join(
            projects, "packet_id", "left"
        )
        audit_columns = {
            "loaded_at": utc_timestamp_literal(self.options.load_time),
            "last_rid": expr(case_by_table_sql(last_rids)),
        }
        self.warehouse.merge(LEDGER, entries.withColumns(audit_columns), stale)

    def _issued_ids(self) -> dict[str, int]:
        """Return the highest ``rid`` assigned per table, even if that row has since been deleted."""
        if not self.warehouse.parts(LEDGER):
            return {}
        ledger_by_table = self.warehouse.read(LEDGER).groupBy("table_name")
        return dict(ledger_by_table.agg(expr("coalesce(max(last_rid), 0)")).collect())

    def _store_table(
        self,
        scan: MaterializedScan,
        table: Table,
        runs: Sequence[Row],
        after: int | None,
        stale: DataFrame | None,
    ) -> None:
        # Distinct keys can collide after cleaning, so keep record_no to identify which came first.
        rows = scan.rows(
            table.name,
            self.options.load_time,
            "serial",
            *["record_no"] * table.rules.is_unique,
        )
        rows = sanitize_text(
            rows.drop("serial")
            if after is None
            else assign_contiguous_ids(rows, after, runs)
        )
        # Place packet_id and any audit columns not in the dictionary after the declared columns.
        declared_schema = build_table_schema(table)
        schema = StructType(
            [*declared_schema, *rows.drop(*declared_schema.names).schema]
        )
        if not self.warehouse.create(table.name, schema):
            self.warehouse.add_columns(table.name, schema)

        if stale is not None and self.warehouse.parts(table.name):
            packets = stale.where(f"table_name = {literal(table.name)}")
            stored = filter_by_packets(self.warehouse.read(table.name), packets)
            visit_keys = ["packet_id", table.rules.key]
            changed = checkpoint(_find_changed_visits(stored, rows, visit_keys, schema))
            if not changed.isEmpty():
                rows = lookup(
                    rows,
                    broadcast_if_small(changed),
                    visit_keys,
                    "left_semi",
                    nulls_match=True,
                )
                self.warehouse.merge(table.name, rows, changed)
        elif runs:
            self.warehouse.append(table.name, rows)


def _find_changed_visits(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the keys of visits whose stored and incoming rows differ, comparing sums of row hashes."""
    hash_expr = row_hash(
        f"CAST({quoted(column.name)} AS {column.dataType.simpleString()})"
        for column in schema
        if column.name not in ("rid", LOAD_TIME)
    )
    hashes = (
        df.selectExpr(*keys, f"{sign}{hash_expr} AS _hash")
        for df, sign in ((stored, "-"), (incoming, "+"))
    )
    return (
        union_all(hashes)
        .groupBy(*keys)
        .agg(F.sum("_hash").alias("_hash"))
        .where("_hash != 0")
        .drop("_hash")
    )
