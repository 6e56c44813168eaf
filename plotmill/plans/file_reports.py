"""Reports on the files in the drop folder, for operators and for the crews who sent them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions import cells, csv_text
from plotmill.functions.text import ascii_lower, literal
from plotmill.model import UTF_8, WINDOWS_1252, Table
from plotmill.operators.joins import lookup, repartition_for_expansion, union_all
from plotmill.operators.ordered import (
    MEDIAN,
    OrderedGroups,
    agg_following,
    with_middle_values,
)
from plotmill.plans.assemble import FILE_KEY, MaterializedScan, ScanResult
from plotmill.sinks.exports import read_json_lines, write_json_lines
from plotmill.sources import csv_chunks, csv_files, file_access
from plotmill.sources.csv_files import case_by_table_sql
from plotmill.sources.drop_folder import table_files

# A header file with this many columns or fewer is considered truncated.
NARROW_HEADER_COLUMNS = 8

_ASCII = bytes(range(128))
_UTF8_CONTINUATION_BYTES = re.compile(rb"[\x80-\xbf]*")


def find_files_to_load(
    files: DataFrame, table_names: Iterable[str], load_log: DataFrame
) -> DataFrame:
    """Return table files that are ``new``, ``unfinished`` or ``changed`` since their last load."""
    load_history = load_log.groupBy(*FILE_KEY).agg(
        expr("count(*) AS n_entries"),
        expr("max(IF(status = 'loaded', logged_at, NULL)) AS last_loaded_at"),
    )
    load_reason = """CASE
        WHEN n_entries IS NULL THEN 'new'
        WHEN last_loaded_at IS NULL THEN 'unfinished'
        WHEN landed_at > last_loaded_at THEN 'changed'
    END"""
    return (
        lookup(table_files(files, table_names), load_history, FILE_KEY)
        .selectExpr(
            "packet_id",
            "file_name",
            "table_name",
            f"{load_reason} AS need",
            "landed_at",
            "last_loaded_at",
        )
        .where("need IS NOT NULL")
    )


def summarize_load_latency(
    files: DataFrame, table_names: Iterable[str], load_log: DataFrame
) -> DataFrame:
    """Summarize file counts and landing-to-load latency by table and landing month."""
    group_columns = ["table_name", "landed_month"]
    landing_events = table_files(files, table_names).selectExpr(
        *FILE_KEY, "landed_at AS moment", "false AS is_load", "file_name"
    )
    load_events = (
        load_log.where("status = 'loaded'")
        .selectExpr(*FILE_KEY, "logged_at AS moment", "true AS is_load")
        .distinct()
    )
    # Union landing and load events into one timeline to avoid joining every file to every log entry.
    latency_counts = (
        OrderedGroups.of(
            union_all([landing_events, load_events]),
            FILE_KEY,
            ["moment", "is_load", "file_name"],
        )
        .with_running(next_load=agg_following("min", "IF(is_load, moment, NULL)"))
        .rows.where("NOT is_load")
        .selectExpr(
            "*",
            "trunc(date(moment), 'month') AS landed_month",
            "bigint(next_load - moment) AS wait",
        )
        .groupBy(*group_columns, "wait")
        .agg(expr("count(*) AS n_files"), expr("count(wait) AS n_loaded"))
    )
    return (
        with_middle_values(latency_counts, group_columns, "wait", "n_loaded")
        .groupBy(*group_columns)
        .agg(
            expr("sum(n_files) AS n_files"),
            expr("sum(n_loaded) AS n_loaded"),
            expr(f"{MEDIAN} AS median_wait_s"),
            expr("max(wait) AS max_wait_s"),
        )
    )


def nonempty_tables(files: DataFrame, scanned: ScanResult) -> DataFrame:
    """Classify each scanned table in each packet as ``absent``, ``unreadable``, ``empty`` or ``ok``."""
    table_names_sql = ", ".join(map(literal, scanned.tables))
    expected_df = (
        files.select("packet_id")
        .distinct()
        .selectExpr("*", f"explode(array({table_names_sql})) AS table_name")
    )
    outcome = """CASE
        WHEN readable IS NULL THEN 'absent'
        WHEN NOT readable THEN 'unreadable'
        WHEN rows_loaded = 0 THEN 'empty'
        ELSE 'ok'
    END"""
    return expected_df.join(scanned.counts(), FILE_KEY, "left").selectExpr(
        *FILE_KEY, f"{outcome} AS outcome", "coalesce(rows_loaded, 0) AS n_rows"
    )


def count_rejections_by_project(scan: MaterializedScan) -> DataFrame:
    """Count affected packets and rejected records by project, table, reason and invalid fields."""
    return (
        lookup(scan.rejects(), scan.templates, ["packet_id"])
        .groupBy(
            "projectkey",
            "table_name",
            "reason",
            expr("IF(reason = 'bad', detail, NULL) AS bad_fields"),
        )
        .agg(
            expr("count(DISTINCT packet_id) AS n_packets"),
            expr("coalesce(sum(n_copies), 0) AS n_records"),
        )
    )


def detect_column_drift(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Report columns of each file's header row that are ``extra``, in the wrong ``case`` or ``absent``."""

    def field_names_sql(fields) -> str:
        return f"array({', '.join(literal(field.name) for field in fields)})"

    def finding_sql(column_name: str, finding: str, expected_name: str) -> str:
        return f"named_struct('column_name', {column_name}, 'finding', {finding}, 'expected_name', {expected_name})"

    names_match = f"{ascii_lower('name')} = {ascii_lower('field')}"
    matched_field = f"get(filter(fields, field -> {names_match}), 0)"
    unexpected_columns = f"""transform(array_except(column_names, fields),
        name -> {finding_sql("name", f"nvl2({matched_field}, 'case', 'extra')", matched_field)})"""
    missing_columns = f"""transform(
        filter(array_except(required, column_names), field -> NOT exists(column_names, name -> {names_match})),
        field -> {finding_sql("field", "'absent'", "string(NULL)")})"""
    selected_files = table_files(files, [table.name for table in tables])
    return (
        csv_files.with_column_names(
            selected_files, csv_files.expected_encoding_sql(tables)
        )
        .selectExpr(
            "*",
            f"{case_by_table_sql({table.name: field_names_sql(table.fields) for table in tables})} AS fields",
            f"{case_by_table_sql({table.name: field_names_sql(table.required) for table in tables})} AS required",
        )
        .selectExpr(
            "packet_id",
            "file_name",
            f"inline(concat({unexpected_columns}, {missing_columns}))",
        )
    )


def audit_encodings(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Compare each table file's expected encoding with the encoding detected from its bytes."""
    chunk_bytes = file_access.CHUNK_BYTES

    def check_chunk_encodings(
        content: file_access.Content, file: dict
    ) -> Iterator[tuple]:
        def align_to_char_boundary(offset: int) -> int:
            return (
                offset
                and offset
                + _UTF8_CONTINUATION_BYTES.match(content[offset : offset + 3]).end()
            )

        for offset in (
            [file["offset"]]
            if "offset" in file
            else range(0, len(content) + 1, chunk_bytes)
        ):
            chunk = content[
                align_to_char_boundary(offset) : align_to_char_boundary(
                    offset + chunk_bytes
                )
            ]
            yield len(chunk.translate(None, _ASCII)), *(
                csv_chunks.is_valid(chunk, encoding)
                for encoding in (UTF_8, WINDOWS_1252)
            )

    selected_files = table_files(files, [table.name for table in tables])
    chunks = (
        selected_files
        if file_access.is_archive(selected_files)
        else file_access.split_into_chunks(selected_files, chunk_bytes)
    )
    detected_encoding = f"""CASE
        WHEN sum(n_high) = 0 THEN 'ascii'
        WHEN every(is_utf_8) THEN '{UTF_8}'
        WHEN every(is_windows_1252) THEN '{WINDOWS_1252}'
        ELSE 'unknown'
    END"""
    return (
        file_access.map_files(
            chunks,
            check_chunk_encodings,
            "n_high bigint, is_utf_8 boolean, is_windows_1252 boolean",
        )
        .groupBy(
            "packet_id",
            "file_name",
            expr(f"{csv_files.expected_encoding_sql(tables)} AS expected"),
        )
        .agg(
            expr(f"{detected_encoding} AS detected"),
            expr("sum(n_high) AS n_high_bytes"),
        )
        .selectExpr("*", "detected NOT IN ('ascii', expected) AS is_suspect")
    )


def infer_types(files: DataFrame, table: Table) -> DataFrame:
    """Infer the type of each column in each readable file from its values alone."""
    blocks = repartition_for_expansion(
        csv_files.read_table_blocks(files, [table]), "packet_id", "first_record"
    )
    # Keep the header row as record 0 so that a file with no data rows still reports its columns.
    exploded_df = csv_files.to_records(blocks, with_first_line=True).selectExpr(
        "packet_id",
        "record_no",
        "cells",
        "posexplode(column_names) AS (position, column_name)",
    )
    is_integer = f"{cells.matches_pattern('cell', cells.DIGITS)} AND try_cast(cell AS bigint) IS NOT NULL"
    cell_types_df = csv_files.extract_cells(
        exploded_df, {"cell": "position + 1"}
    ).selectExpr(
        "packet_id",
        "position + 1 AS column_no",
        "column_name",
        f"""CASE
            WHEN record_no = 0 THEN NULL
            WHEN {cells.is_missing("cell")} THEN 'missing'
            WHEN {is_integer} THEN 'whole'
            WHEN {cells.as_number("cell")} IS NOT NULL THEN 'number'
            ELSE 'text'
        END AS form""",
    )
    inferred_type = """CASE
        WHEN every(form = 'whole') THEN 'bigint'
        WHEN every(form != 'text') THEN 'double'
        ELSE 'string'
    END"""
    return cell_types_df.groupBy("packet_id", "column_no", "column_name").agg(
        expr(f"{inferred_type} AS inferred_type"),
        expr("count_if(form = 'missing') AS n_missing"),
    )


def stage_and_check_column_count(
    files: DataFrame, file_name: str, json_folder: str
) -> DataFrame:
    """Stage each packet's file as JSON, without using the data dictionary, and validate its column count.

    Each staged record lists all of the file's columns with their values. The header row is staged
    as record 0 so that a file with no data rows keeps its columns.
    """
    selected_files = files.where(f"file_name = {literal(file_name)}")
    blocks = repartition_for_expansion(
        csv_files.to_blocks(selected_files, literal(WINDOWS_1252)),
        "packet_id",
        "first_record",
    )
    cell_expr = cells.as_text(csv_text.unquote("get(cells, i)"))
    records = csv_files.to_records(blocks, with_first_line=True).selectExpr(
        "packet_id",
        "record_no",
        f"transform(column_names, (name, i) -> named_struct('name', name, 'cell', {cell_expr})) AS columns",
    )
    schema = write_json_lines(records, json_folder)

    counts_df = (
        read_json_lines(files.sparkSession, json_folder, schema)
        .groupBy("packet_id")
        .agg(
            expr("max(size(columns)) AS n_columns"),
            expr("count_if(record_no > 0) AS n_rows"),
        )
    )
    return (
        selected_files.select("packet_id")
        .join(counts_df, "packet_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"IF(n_columns > {NARROW_HEADER_COLUMNS}, 'accurate', 'inaccurate') AS verdict",
        )
    )
