"""Parse the raw CSV files of packets into typed, validated records.

All tables share one query plan, so the drop folder is scanned only once. To allow this, their
fields are mapped to shared columns called *slots*: the key maps to ``record_key``, a table's first
non-key text field to ``text_1``, its second integer field to ``int_2``, and so on.

The ``fate`` column holds each record's validation status, which is the first of these to apply:

* ``bad``: one of its cells can't be cast to the field's type.
* ``orphan``: its key matches no valid header record in the same packet.
* ``conflict``: its table requires unique keys, and the key is null or already in use.
* ``accepted``.

Identical records within a file are deduplicated and counted in ``n_copies``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plotmill.functions import wkb
from plotmill.functions.text import literal, is_in, quoted, strip_control
from plotmill.model import GEOMETRY, LATITUDE, LONGITUDE, PROJECT_KEY, Field, Table
from plotmill.operators import cleaning
from plotmill.operators.joins import (
    lookup,
    plan_broadcast,
    broadcast_if_small,
    union_all,
)
from plotmill.operators.row_ids import with_monotonic_id
from plotmill.operators.workload import SPLIT_COLUMN, Workload
from plotmill.session import CODEGEN_LIMIT_SETTINGS, configured, run_concurrently
from plotmill.sources import csv_files, workbooks
from plotmill.sources.csv_files import case_by_table_sql
from plotmill.sources.file_access import limit_arrow_batch_size
from plotmill.storage import ScratchSpace, checkpoint

FILE_KEY = ["packet_id", "table_name"]

# Bytes of CSV text parsed per task. Once mapped to slots, the records are over ten times as large.
TEXT_BYTES_PER_TASK = 8 * 2**20


def get_fields_by_slot(table: Table) -> dict[str, Field]:
    """Return the table's required fields, keyed by slot name."""
    slots, kind_counts = {}, Counter()
    for field in table.required:
        if field.name == table.rules.key:
            slots["record_key"] = field
        else:
            kind_counts[field.kind] += 1
            slots[f"{field.kind}_{kind_counts[field.kind]}"] = field
    return slots


@dataclass(frozen=True)
class ScanResult:
    """The typed ``records`` of the scanned tables, and their source ``files``."""

    tables: dict[str, Table]
    files: DataFrame
    records: DataFrame

    def field(self, name: str) -> str:
        """Return a SQL expression for the named field, which is null for tables without it."""
        return case_by_table_sql(
            {
                table.name: slot
                for table in self.tables.values()
                for slot, field in get_fields_by_slot(table).items()
                if field.name == name
            }
        )

    def counts(self, details_df: DataFrame | None = None) -> DataFrame:
        """Return a ``readable`` flag and record counts by status for each packet and table with a file.

        ``details_df`` supplies additional columns for some packets and tables.
        """
        files = self.files.selectExpr(
            *FILE_KEY, "problem IS NULL AS readable", "0L AS n_copies"
        )
        agg_exprs = {
            "readable": "bool_and(readable)",
            "rows_read": "sum(n_copies)",
            "rows_bad": "sum(IF(fate = 'bad', n_copies, 0))",
            "rows_duplicate": "sum(IF(fate != 'bad', n_copies - 1, 0))",
            "rows_orphan": "count_if(fate = 'orphan')",
            "rows_conflict": "count_if(fate = 'conflict')",
            "rows_loaded": "count_if(fate = 'accepted')",
        }
        dfs = [files, self.records.select(*FILE_KEY, "n_copies", "fate")]
        if details_df is not None:
            dfs.append(details_df)
            agg_exprs |= {
                name: f"max({name})" for name in details_df.drop(*FILE_KEY).columns
            }
        counts_df = (
            union_all(dfs)
            .groupBy(*FILE_KEY)
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        )
        return counts_df.where("readable IS NOT NULL")

    def claims(self) -> DataFrame:
        """Return the candidate records for each unique key, with ``won`` marking the accepted ones."""
        unique_table_filter = _table_filter_sql(
            [table for table in self.tables.values() if table.rules.is_unique]
        )
        candidates_df = self.records.where(
            f"{unique_table_filter} AND fate IN ('accepted', 'conflict') AND record_key IS NOT NULL"
        )
        return candidates_df.selectExpr(
            *FILE_KEY, "record_key", "fate = 'accepted' AS won"
        )

    def rejects(self) -> DataFrame:
        """Return unreadable files and rejected records, each with its rejection reason.

        Bad records are reported as their raw CSV line, and other records as JSON of their typed values.
        """
        json_exprs, field_name_maps = {}, {}
        for name, table in self.tables.items():
            pairs = [
                (slot, literal(field.name))
                for slot, field in get_fields_by_slot(table).items()
            ]
            json_exprs[name] = (
                f"to_json(named_struct({', '.join(f'{field}, {slot}' for slot, field in pairs)}))"
            )
            field_name_maps[name] = (
                f"map({', '.join(f'{literal(slot)}, {field}' for slot, field in pairs)})"
            )
        bad_fields = f"transform(split(bad_slots, ','), slot -> {case_by_table_sql(field_name_maps)}[slot])"
        rejected_df = self.records.where("fate != 'accepted'").selectExpr(
            *FILE_KEY,
            "fate AS reason",
            f"array_join({bad_fields}, ', ') AS detail",
            "record_no",
            "record_key",
            f"coalesce(raw_record, {case_by_table_sql(json_exprs)}) AS record",
            "n_copies",
        )
        unreadable_df = self.files.where("problem IS NOT NULL").selectExpr(
            *FILE_KEY,
            "'unreadable' AS reason",
            "concat(file_name, ': ', problem) AS detail",
        )
        return union_all([rejected_df, unreadable_df])


@dataclass(frozen=True)
class MaterializedScan(ScanResult):
    """A scan result persisted so it can be read table by table, along with the packets' ``templates``."""

    templates: DataFrame

    def rows(self, name: str, load_time: datetime, *extra_columns: str) -> DataFrame:
        """Return a table's accepted records in data dictionary column order, with project key and load time."""
        table = self.tables[name]
        generated_exprs = {PROJECT_KEY: "template_key"}
        value_exprs = {
            field.name: slot for slot, field in get_fields_by_slot(table).items()
        }
        if LONGITUDE in value_exprs and LATITUDE in value_exprs:
            generated_exprs[GEOMETRY] = wkb.encode_point_with_srid(
                value_exprs[LONGITUDE], value_exprs[LATITUDE]
            )
        value_exprs |= {
            column: expr
            for column, expr in generated_exprs.items()
            if column in table.rules.unread
        }
        column_exprs = {
            field.name: f"CAST(NULL AS {field.stored_type})" for field in table.fields
        } | value_exprs
        accepted_df = self.records.where(
            f"table_name = {literal(name)} AND fate = 'accepted'"
        ).selectExpr(
            "packet_id",
            *(f"{expr} AS {quoted(column)}" for column, expr in column_exprs.items()),
            *extra_columns,
        )
        return cleaning.with_load_time(accepted_df, load_time)


def scan_tables(
    files: DataFrame, tables: Sequence[Table], scratch: ScratchSpace
) -> ScanResult:
    """Parse the files of ``tables`` into typed records for a single-pass report. Keys are not validated."""
    with limit_arrow_batch_size(files.sparkSession):
        blocks = _materialize_blocks(files, tables, scratch)
    records = _deduplicate_records(blocks, tables, _estimate_workload(blocks))
    return ScanResult(
        {table.name: table for table in tables}, _get_file_listing(blocks), records
    )


def assemble(
    files: DataFrame,
    tables: Sequence[Table],
    scratch: ScratchSpace,
    header: Table | None = None,
    unique_keys: bool = False,
    clean_keys_first: bool = False,
    rivals: DataFrame | None = None,
    only: DataFrame | None = None,
    listing: DataFrame | None = None,
) -> MaterializedScan:
    """Read, parse and validate the files of ``tables`` in every packet.

    Args:
        files: The files in the drop folder.
        tables: The tables to assemble.
        scratch: Where the result is materialized. The result is valid only while that folder exists.
        header: The parent table. If omitted, orphans and records with a null key are accepted.
        unique_keys: Whether to check tables that require unique keys for conflicts.
        clean_keys_first: Whether to strip control characters from those keys before the check.
        rivals: Unique keys claimed by other files, as ``table_name``, ``record_key`` and ``rank``.
            A claim takes precedence over packets whose id is greater than its rank.
        only: ``packet_id`` and ``table_name`` of the files to include. An excluded header file
            still provides the parent keys for the other files in its packet.
        listing: Precomputed ``packet_id`` and ``file_name`` of ``files``, if available.
    """
    tables_to_read = list(dict.fromkeys([*tables, header] if header else tables))
    with limit_arrow_batch_size(files.sparkSession):
        all_blocks, templates = run_concurrently(
            files.sparkSession,
            [
                lambda: _materialize_blocks(files, tables_to_read, scratch, listing),
                lambda: checkpoint(workbooks.templates(files)),
            ],
        )
    blocks = all_blocks.where(_table_filter_sql(tables))
    if only is not None:
        blocks = lookup(blocks, broadcast_if_small(only), FILE_KEY, "left_semi")

    template_keys = broadcast_if_small(
        templates.selectExpr("packet_id", "projectkey AS template_key")
    )
    workload = _estimate_workload(blocks)
    records = _deduplicate_records(blocks, tables, workload, template_keys)
    if header:
        records = _mark_orphans(
            records, blocks, tables, _extract_valid_keys(all_blocks, header), workload
        )
    records = _materialize_records(records, scratch)
    if unique_keys and (
        unique_key_tables := [table for table in tables if table.rules.is_unique]
    ):
        candidates_df = records.where(_table_filter_sql(unique_key_tables)).drop(
            "serial"
        )
        if clean_keys_first:
            candidates_df = candidates_df.withColumn(
                "record_key", F.expr(strip_control("record_key"))
            )
        candidates_df = _mark_conflicts(candidates_df, rivals)
        records = records.where(
            f"NOT {_table_filter_sql(unique_key_tables)}"
        ).unionByName(_materialize_records(candidates_df, scratch))
    return MaterializedScan(
        {table.name: table for table in tables},
        _get_file_listing(blocks),
        records,
        templates,
    )


def _table_filter_sql(tables: Sequence[Table]) -> str:
    return is_in("table_name", [table.name for table in tables])


def _slot_fields(tables: Sequence[Table]) -> list[Field]:
    slots = {
        slot: field
        for table in tables
        for slot, field in get_fields_by_slot(table).items()
    }
    return [replace(field, name=slot) for slot, field in slots.items()]


def _materialize_blocks(
    files: DataFrame,
    tables: Sequence[Table],
    scratch: ScratchSpace,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Materialize the files as text blocks, annotated with the CSV column position of each slot."""
    positions = defaultdict(dict)
    for table in tables:
        for slot, field in get_fields_by_slot(table).items():
            positions[slot][table.name] = csv_files.field_position_sql(
                table, field.name
            )
    blocks = csv_files.read_table_blocks(files, tables, listing).selectExpr(
        *FILE_KEY,
        "file_name",
        "problem",
        "first_record",
        "block",
        *(
            f"{case_by_table_sql(exprs_by_table)} AS {slot}_position"
            for slot, exprs_by_table in positions.items()
        ),
    )
    return scratch.keep(blocks, "table_name", row_group_bytes=csv_files.ROW_GROUP_BYTES)


def _get_file_listing(blocks: DataFrame) -> DataFrame:
    return blocks.where("first_record = 0").select(*FILE_KEY, "file_name", "problem")


def _estimate_workload(blocks: DataFrame) -> Workload:
    return Workload.of(blocks, "octet_length(block)", TEXT_BYTES_PER_TASK)


def _join_file_metadata(
    blocks: DataFrame, tables: Sequence[Table], packet_metadata: DataFrame | None = None
) -> DataFrame:
    """Join file metadata to the tables' blocks before parsing, as there are far fewer blocks than records."""
    enriched_blocks = blocks.where(_table_filter_sql(tables))
    if packet_metadata is not None:
        enriched_blocks = lookup(enriched_blocks, packet_metadata, ["packet_id"])
    if bit_slots := cleaning.bit_columns(_slot_fields(tables)):
        bit_blocks = blocks.where(
            _table_filter_sql(
                [table for table in tables if cleaning.bit_columns(table.required)]
            )
        )
        bit_values = csv_files.extract_distinct_cells(
            bit_blocks, {slot: f"{slot}_position" for slot in bit_slots}
        )
        enriched_blocks = lookup(
            enriched_blocks,
            broadcast_if_small(
                cleaning.detect_bit_tokens(bit_values, bit_slots, FILE_KEY)
            ),
            FILE_KEY,
        )
    return enriched_blocks


def _parse_typed_records(
    enriched_blocks: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    slots = _slot_fields(tables)
    positions = {slot.name: f"{slot.name}_position" for slot in slots}
    return cleaning.cast_cells(
        csv_files.extract_cells(csv_files.to_records(enriched_blocks), positions), slots
    )


def _extract_valid_keys(blocks: DataFrame, header: Table) -> DataFrame:
    records = _parse_typed_records(_join_file_metadata(blocks, [header]), [header])
    return records.selectExpr(
        "packet_id", "IF(is_sound, record_key, NULL) AS record_key"
    )


def _deduplicate_records(
    blocks: DataFrame,
    tables: Sequence[Table],
    workload: Workload,
    packet_metadata: DataFrame | None = None,
) -> DataFrame:
    """Parse and deduplicate each file's records. Bad records keep their raw text for the quarantine.

    Packets are shuffled as text and parsed after the shuffle. Each packet's records then stay
    colocated, so a correction affects only a few stored files.
    """
    slots = _slot_fields(tables)
    bad_slots = ", ".join(
        f"IF({cleaning.has_bad_cell(slot)}, '{slot.name}', NULL)" for slot in slots
    )
    metadata_columns = (
        [] if packet_metadata is None else packet_metadata.drop("packet_id").columns
    )
    record_columns = [*FILE_KEY, *metadata_columns, *(slot.name for slot in slots)]

    def parse_blocks(enriched_blocks: DataFrame) -> DataFrame:
        return _parse_typed_records(enriched_blocks, tables).selectExpr(
            "record_no",
            SPLIT_COLUMN,
            *record_columns,
            "IF(is_sound, NULL, record) AS raw_record",
            f"IF(is_sound, NULL, concat_ws(',', {bad_slots})) AS bad_slots",
        )

    records = workload.group(
        _join_file_metadata(blocks, tables, packet_metadata),
        key=[*record_columns, "raw_record", "bad_slots"],
        totals={"record_no": ("min", "record_no"), "n_copies": ("sum", "1")},
        piece="first_record",
        expand=parse_blocks,
    )
    return records.selectExpr("*", "IF(raw_record IS NULL, 'accepted', 'bad') AS fate")


def _materialize_records(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    # This sort order gives a table's accepted records consecutive serials within each partition.
    sorted_df = records.sortWithinPartitions(
        "table_name", "fate", "packet_id", "record_no"
    )
    with configured(records.sparkSession, CODEGEN_LIMIT_SETTINGS):
        return scratch.keep(with_monotonic_id(sorted_df), "table_name")


def _mark_rejected(records: DataFrame, condition: str, reason: str) -> DataFrame:
    return records.withColumn(
        "fate", F.expr(f"IF(fate = 'accepted' AND ({condition}), '{reason}', fate)")
    )


def _mark_orphans(
    records: DataFrame,
    blocks: DataFrame,
    tables: Sequence[Table],
    parents: DataFrame,
    workload: Workload,
) -> DataFrame:
    """Mark child records without a parent as orphans, and other records with a null key as conflicts."""
    if child_tables := [table for table in tables if table.rules.is_child]:
        join_keys = ["packet_id", "record_key"]
        parents, is_broadcast = plan_broadcast(parents.distinct())
        if is_broadcast:
            lookup_df = parents
            is_orphan = "is_listed IS NULL"
        else:
            # Look up the orphan keys instead: there are far fewer, and finding them needs only the key column.
            child_keys = csv_files.extract_distinct_cells(
                blocks.where(_table_filter_sql(child_tables)),
                {"record_key": "record_key_position"},
            )
            lookup_df, is_broadcast = plan_broadcast(
                child_keys.select(join_keys)
                .distinct()
                .join(parents, join_keys, "left_anti")
            )
            is_orphan = "is_listed OR record_key IS NULL"
        flagged_df = lookup(
            records, lookup_df.withColumn("is_listed", lit(True)), join_keys
        )
        records = _mark_rejected(
            flagged_df, f"({is_orphan}) AND {_table_filter_sql(child_tables)}", "orphan"
        ).drop("is_listed")
        if not is_broadcast:
            records = workload.deal(records, "record_no")
    return _mark_rejected(records, "record_key IS NULL", "conflict")


def _mark_conflicts(records: DataFrame, rivals: DataFrame | None) -> DataFrame:
    """Mark all but the first accepted record per key as conflicts, ordering by packet and record number.

    The first record is also a conflict if a claim in ``rivals`` takes precedence over it.
    """
    key_columns = ["table_name", "record_key"]
    load_order = "struct(packet_id, record_no)"
    candidates_df = records.where("fate = 'accepted'").select(
        *key_columns, "packet_id", "record_no"
    )
    if rivals is not None:
        candidates_df = candidates_df.union(
            rivals.where("rank IS NOT NULL").selectExpr(*key_columns, "rank", "0L")
        )
    first_per_key_df = candidates_df.groupBy(*key_columns).agg(
        F.expr(f"min({load_order}) AS winner")
    )
    return _mark_rejected(
        lookup(records, first_per_key_df, key_columns),
        f"NOT winner <=> {load_order}",
        "conflict",
    ).drop("winner")
