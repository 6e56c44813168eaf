"""Constraint checks to run on staged tables before loading.

Parquet does not enforce key, type or length constraints, so each is checked by a job that lists its violations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotmill.functions.text import literal, quoted
from plotmill.model import Field
from plotmill.operators import cleaning
from plotmill.operators.cleaning import has_bad_cell, raw_column
from plotmill.operators.joins import union_all
from plotmill.operators.keys import drop_orphans, flag_orphans, find_orphans
from plotmill.operators.near_keys import find_nearest_matches
from plotmill.operators.visits import HAS_KEY, KEY
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dictionary import Dictionary
from plotmill.sources.staged import Staged, project_keys
from plotmill.storage import checkpoint

INGEST_LEDGER = "ingest_ledger"
DOMAIN_QUARANTINE = "domain_quarantine"

_TABLE_PACKET_KEY = ["table_name", "packet_id"]


def count_rows_by_key(tables: Sequence[Staged]) -> DataFrame:
    """Compute ``n_rows`` per table, packet and key. Key checks use this aggregate instead of individual rows."""
    keys = union_all(table.keys() for table in tables)
    return keys.groupBy(*_TABLE_PACKET_KEY, KEY).agg(F.expr("count(*) AS n_rows"))


def get_loadable_rows(child: Staged, header: Staged) -> DataFrame:
    """Return a child table's valid, deduplicated rows that have a header row in the same packet."""
    deduplicated = cleaning.deduplicate_valid_rows(child.judged(), child.table.names)
    return drop_orphans(deduplicated.drop("n_copies"), header.keys())


def find_orphan_keys(child_tables: Sequence[Staged], header: Staged) -> DataFrame:
    """Return the keys with no header row, and their row counts, per child table and packet."""
    return find_orphans(count_rows_by_key(child_tables), header.keys())


def suggest_keys(child_tables: Sequence[Staged], header: Staged) -> DataFrame:
    """For each orphan key, suggest the closest header key in its packet within an edit distance of two."""
    join_keys = ["packet_id", KEY]
    header_keys = header.keys().where(HAS_KEY).select(*join_keys).distinct()
    child_keys = (
        union_all(child.keys() for child in child_tables)
        .where(HAS_KEY)
        .select(*join_keys)
        .distinct()
    )
    orphans = checkpoint(child_keys.join(header_keys, join_keys, "left_anti"))
    suggestions = (
        find_nearest_matches(
            orphans.toDF("packet_id", "typo"),
            header_keys.toDF("packet_id", "candidate"),
        )
        .groupBy("packet_id", F.expr(f"typo AS {KEY}"))
        .agg(
            F.expr("min(candidate) AS suggested_key"),
            F.expr("min(distance) AS distance"),
            F.expr("count(*) AS n_tied"),
        )
    )
    return orphans.join(suggestions, join_keys, "left").fillna({"n_tied": 0})


def find_duplicate_keys(tables: Sequence[Staged]) -> DataFrame:
    """Find keys shared by multiple distinct rows. Null keys are also violations, except in child tables."""

    def find_violations(staged: Staged) -> DataFrame:
        null_is_violation = "false" if staged.table.rules.is_child else "true"
        return (
            staged.typed()
            .distinct()
            .groupBy(KEY)
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count(DISTINCT packet_id) AS n_packets"),
                F.expr("min(packet_id) AS first_packet_id"),
            )
            .where(f"IF({HAS_KEY}, n_rows > 1, {null_is_violation})")
            .selectExpr(staged.name_column, "*")
        )

    return union_all(map(find_violations, tables))


def find_foreign_key_violations(
    child_tables: Sequence[Staged], header: Staged, packets: DataFrame
) -> DataFrame:
    """Find child keys with no header row in any packet, and projects whose packets have no header rows."""
    orphan_keys = (
        count_rows_by_key(child_tables)
        .where(HAS_KEY)
        .groupBy("table_name", KEY)
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("count(*) AS n_packets"))
        .join(header.keys().select(KEY).distinct(), KEY, "left_anti")
        .selectExpr("table_name", f"{KEY} AS key_value", "n_rows", "n_packets")
    )
    header_flags = header.raw.selectExpr("packet_id", "true AS has_header").distinct()
    orphan_projects = (
        project_keys(packets)
        .where("projectkey IS NOT NULL")
        .join(header_flags, "packet_id", "left")
        .groupBy("projectkey")
        .agg(
            F.expr("count(*) AS n_packets"),
            F.expr("count(has_header) AS n_with_header"),
        )
        .where("n_with_header = 0")
        .selectExpr(
            "'tblProject' AS table_name",
            "projectkey AS key_value",
            "n_packets AS n_rows",
            "n_packets",
        )
    )
    return orphan_keys.unionByName(orphan_projects)


def count_nulls(required_columns: Sequence[tuple[Staged, Sequence[str]]]) -> DataFrame:
    """For each table's required columns, count the rows and packets with a null value after casting."""

    def count_table_nulls(staged: Staged, columns: Sequence[str]) -> DataFrame:
        packet_counts = (
            staged.typed(*columns)
            .groupBy("packet_id")
            .agg(
                F.expr("count(*) AS n_rows"),
                *(
                    F.expr(f"count_if({quoted(name)} IS NULL) AS {quoted(name)}")
                    for name in columns
                ),
            )
        )
        totals = ", ".join(f"""named_struct(
                'column_name', {literal(name)},
                'n_rows', coalesce(sum(n_rows), 0),
                'n_null', coalesce(sum({quoted(name)}), 0),
                'n_packets', count_if({quoted(name)} > 0))""" for name in columns)
        return packet_counts.selectExpr(staged.name_column, f"inline(array({totals}))")

    return union_all(
        count_table_nulls(*entry) for entry in required_columns
    ).selectExpr("*", "n_null = 0 AS passed")


def find_domain_violations(staged: Staged, dictionary: Dictionary) -> DataFrame:
    """Return rows that fail type or length checks, each as a JSON ``record`` with its ``violations``."""
    declared_fields = dictionary[staged.table.name].fields
    fields = [
        replace(field, name=field.name.lower())
        for field in declared_fields
        if field.is_known and field.name.lower() in staged.table.names
    ]

    def has_violation(field: Field) -> str:
        if field.kind == "text" and field.length is not None:
            return f"length({quoted(field.name)}) > {field.length}"
        return has_bad_cell(field)

    violations = ", ".join(
        f"""IF({has_violation(field)}, named_struct(
            'column_name', {literal(field.name)},
            'raw_cell', {raw_column(field)},
            'violation', '{"length" if field.kind == "text" else "type"}'), NULL)"""
        for field in fields
    )
    record_fields = ", ".join(
        f"{literal(field.name)}, {raw_column(field)}" for field in fields
    )
    return (
        cleaning.cast_rows(staged.raw, fields)
        .where(" OR ".join(map(has_violation, fields)))
        .selectExpr(
            staged.name_column,
            "packet_id",
            f"to_json(named_struct({record_fields})) AS record",
            f"array_compact(array({violations})) AS violations",
        )
    )


def check_domains(
    tables: Sequence[Staged], dictionary: Dictionary, warehouse: Warehouse
) -> DataFrame:
    """Quarantine rows that violate the data dictionary and return row counts per invalid value."""
    invalid_rows = union_all(
        find_domain_violations(staged, dictionary) for staged in tables
    )
    warehouse.replace(DOMAIN_QUARANTINE, invalid_rows)
    return (
        warehouse.read(DOMAIN_QUARANTINE)
        .selectExpr(*_TABLE_PACKET_KEY, "inline(violations)")
        .groupBy(*_TABLE_PACKET_KEY, "column_name", "raw_cell", "violation")
        .agg(F.expr("count(*) AS n_rows"))
    )


def log_row_outcomes(
    tables: Sequence[Staged],
    header: Staged,
    packets: DataFrame,
    warehouse: Warehouse,
    logged_at: datetime,
) -> DataFrame:
    """Log each packet's invalid, duplicate, orphan and loadable row counts, and return the full ledger.

    Any (packet, table) pair already in the ledger is skipped.
    """

    def count_table_duplicates(staged: Staged) -> DataFrame:
        duplicate_counts = cleaning.count_duplicates(
            staged.judged(), staged.table.names
        )
        return duplicate_counts.selectExpr(
            staged.name_column, "packet_id", KEY, "n_rows", "n_copies"
        )

    key_counts = (
        union_all(map(count_table_duplicates, tables))
        .groupBy(*_TABLE_PACKET_KEY, KEY)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_copies) AS n_sound"),
            F.expr("count_if(n_copies > 0) AS n_distinct"),
        )
    )
    count_exprs = {
        "rows_read": "n_rows",
        "rows_bad": "n_rows - n_sound",
        "rows_duplicate": "n_sound - n_distinct",
        "rows_orphan": "IF(is_orphan, n_distinct, 0)",
        "rows_loadable": "IF(is_orphan, 0, n_distinct)",
    }
    entries = (
        flag_orphans(key_counts, header.judged().where("is_sound"))
        .groupBy(*_TABLE_PACKET_KEY)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()))
        .join(project_keys(packets), "packet_id", "left")
        .select("packet_id", "table_name", "projectkey", *count_exprs)
        .withColumn("logged_at", cleaning.utc_timestamp_literal(logged_at))
    )
    if warehouse.exists(INGEST_LEDGER):
        entries = entries.join(
            warehouse.read(INGEST_LEDGER), _TABLE_PACKET_KEY, "left_anti"
        )
    warehouse.append(INGEST_LEDGER, entries)
    return warehouse.read(INGEST_LEDGER)
