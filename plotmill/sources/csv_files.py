"""Read CSV files from many packets, resolving columns by name.

Spark's CSV source binds columns by position, so it misaligns files with different column orders,
and it cannot split a file with quoted line breaks. This module splits each file into blocks of
complete records, each tagged with the file's column names. A large file can then be parsed in
parallel, and files with different layouts share one query plan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotmill.functions import csv_text
from plotmill.functions.text import literal, quoted
from plotmill.model import Table
from plotmill.operators.joins import repartition_for_expansion, union_all
from plotmill.sources import csv_chunks, file_access
from plotmill.sources.drop_folder import flag_duplicate_stems, table_files
from plotmill.sources.file_access import Content

# Keep row groups small: stored blocks are distributed to tasks by row group and are expensive to parse.
ROW_GROUP_BYTES = 2**20


def case_by_table_sql(exprs_by_table: Mapping[str, str | int]) -> str:
    """Build a SQL CASE expression on ``table_name`` that evaluates to null for unlisted tables."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {expr}" for name, expr in exprs_by_table.items()
    )
    return f"CASE table_name {cases} END"


def expected_encoding_sql(tables: Sequence[Table]) -> str:
    return case_by_table_sql(
        {table.name: literal(table.rules.encoding) for table in tables}
    )


def field_position_sql(table: Table, field_name: str) -> str:
    """Build SQL for the 1-based position of a field or its alias in ``column_names``, or 0 if missing."""
    aliases = [alias for alias, name in table.rules.aliases if name == field_name]
    position_exprs = [
        f"array_position(column_names, {literal(name)})"
        for name in (field_name, *aliases)
    ]
    preferred_exprs = [f"nullif({position}, 0)" for position in position_exprs[:-1]]
    return f"coalesce({', '.join([*preferred_exprs, position_exprs[-1]])})"


def with_column_names(files: DataFrame, encoding_expr: str) -> DataFrame:
    """Add ``column_names`` by parsing only each file's header row, skipping any byte-order mark."""

    def read_header(content: Content, file: dict) -> list[tuple]:
        return [
            (csv_chunks.first_record(content, file["encoding"], skip_any_mark=True),)
        ]

    return _parse_column_names(
        file_access.map_files(
            files.withColumn("encoding", F.expr(encoding_expr)),
            read_header,
            "first_line string",
        )
    )


def to_blocks(files: DataFrame, encoding_expr: str) -> DataFrame:
    """Return one row per ``block``, with its file's ``column_names`` and any file-level error in ``fault``.

    ``first_record`` is the number of the block's first record. Every file has a block starting at
    record 0, although it may be null. Non-archived files larger than one chunk are read in parallel.
    """
    chunk_bytes = file_access.CHUNK_BYTES

    def read_blocks(content: Content, file: dict) -> Iterator[tuple]:
        byte_ranges = (
            [csv_chunks.ByteRange(**file["span"])] if file.get("span") else None
        )
        first_line = csv_chunks.first_record(content, file["encoding"])
        for byte_range in byte_ranges or csv_chunks.split_into_ranges(
            content, chunk_bytes, file["encoding"]
        ):
            for block in list(
                csv_chunks.iter_blocks(content, byte_range, file["encoding"])
            ) or [(0, None)]:
                yield byte_range.fault, first_line, *block

    files = files.withColumn("encoding", F.expr(encoding_expr))
    if not file_access.is_archive(files):
        is_large = f"size_bytes > {chunk_bytes}"
        ranges_df = union_all(
            [
                files.where(f"NOT {is_large}"),
                _with_byte_ranges(files.where(is_large), chunk_bytes),
            ]
        )
        files = repartition_for_expansion(ranges_df, "path", "span.start")
    blocks = file_access.map_files(
        files,
        read_blocks,
        "fault string, first_line string, first_record bigint, block string",
    )
    return _parse_column_names(blocks).drop("span")


def _with_byte_ranges(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Expand each non-archived file into one row per byte range (``span``) of complete records."""

    def summarize(content: Content, chunk: dict) -> list[tuple]:
        return [
            csv_chunks.summarize_chunk(
                content, chunk["offset"], chunk_bytes, chunk["encoding"]
            )
        ]

    def build_ranges(file: dict) -> Iterator[tuple]:
        summaries = (
            (summary["is_valid"], summary["readings"]) for summary in file["summaries"]
        )
        return zip(
            csv_chunks.build_ranges_from_summaries(
                summaries, file["size_bytes"], chunk_bytes, file["encoding"]
            )
        )

    summaries_df = (
        file_access.map_files(
            file_access.split_into_chunks(files, chunk_bytes),
            summarize,
            csv_chunks.SUMMARY_SCHEMA,
        )
        .groupBy(files.columns)
        .agg(
            F.expr(
                "array_sort(collect_list(struct(offset, is_valid, readings))) AS summaries"
            )
        )
    )
    return file_access.map_rows(
        summaries_df,
        build_ranges,
        f"span struct<{csv_chunks.RANGE_SCHEMA}>",
        consumed=["summaries"],
    )


def _parse_column_names(df: DataFrame) -> DataFrame:
    names_expr = (
        f"coalesce({csv_text.parse_record('first_line')}, array()) AS column_names"
    )
    return df.selectExpr("* EXCEPT (first_line, encoding)", names_expr)


def read_table_blocks(
    files: DataFrame, tables: Sequence[Table], listing: DataFrame | None = None
) -> DataFrame:
    """Read the tables' files as blocks. An unreadable file yields one null block with a ``problem``.

    Pass a ``listing`` of packet IDs and file names to avoid rescanning ``files`` for duplicate stems.
    """

    def missing_fields_sql(table: Table) -> str:
        required = ", ".join(literal(field.name) for field in table.required)
        columns_expr = "column_names"
        for alias, name in table.rules.aliases:
            columns_expr = f"transform({columns_expr}, c -> IF(c = {literal(alias)}, {literal(name)}, c))"
        return f"array_join(array_except(array({required}), {columns_expr}), ', ')"

    table_names = [table.name for table in tables]
    matched_files = table_files(files, table_names)
    matched_listing = table_files(files if listing is None else listing, table_names)
    missing_fields_expr = case_by_table_sql(
        {table.name: missing_fields_sql(table) for table in tables}
    )
    problem_expr = f"""IF(stem_repeated, 'the packet has several files for this table',
        coalesce(fault, concat('lacks ', nullif({missing_fields_expr}, ''))))"""
    return (
        flag_duplicate_stems(
            to_blocks(matched_files, expected_encoding_sql(tables)),
            matched_listing,
            "table_name",
        )
        .selectExpr("*", f"explode(array({problem_expr})) AS problem")
        .where("problem IS NULL OR first_record = 0")
        .selectExpr(
            "* EXCEPT (block, fault, stem_repeated)",
            "IF(problem IS NULL, block, NULL) AS block",
        )
    )


def to_records(blocks: DataFrame, with_first_line: bool = False) -> DataFrame:
    """Explode blocks into one row per ``record``, split into ``cells``. The header row has ``record_no`` 0."""
    return (
        blocks.selectExpr(
            "*", f"posexplode({csv_text.split_records('block')}) AS (line, record)"
        )
        .selectExpr(
            "*",
            "first_record + line AS record_no",
            f"{csv_text.split_cells('record')} AS cells",
        )
        .where("true" if with_first_line else "record_no > 0")
        .drop("block", "first_record", "line")
    )


def extract_cells(records: DataFrame, positions: Mapping[str, str]) -> DataFrame:
    """Add a raw string column for each name in ``positions``, from the cell at its 1-based position."""
    cell_exprs = (
        f"{csv_text.unquote(f'get(cells, int({position}) - 1)')} AS {quoted(name)}"
        for name, position in positions.items()
    )
    return records.selectExpr("*", *cell_exprs)


def extract_distinct_cells(
    blocks: DataFrame, positions: Mapping[str, str]
) -> DataFrame:
    """Add a column per name with each block's distinct values at that position, including the header.

    Columns are deduplicated independently and then zipped, so values in the same row are unrelated.
    """

    def distinct_values_sql(position: str) -> str:
        raw_values_expr = (
            f"array_distinct({csv_text.extract_column('block', position)})"
        )
        return f"coalesce(flatten(transform({raw_values_expr}, written -> {csv_text.parse_record('written')})), array())"

    arrays = ", ".join(map(distinct_values_sql, positions.values()))
    names = ", ".join(map(quoted, positions))
    return blocks.selectExpr("*", f"inline(arrays_zip({arrays})) AS ({names})")
