"""Stage each file type, across all packets, as a single table of raw values for downstream steps.

Unlike a load, staging keeps every record and every column that a sender included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from plotmill.functions import csv_text
from plotmill.functions.cells import as_text
from plotmill.functions.text import literal, is_in, quoted
from plotmill.operators.joins import union_all
from plotmill.session import run_concurrently
from plotmill.sinks.warehouse import TARGET_FILE_BYTES, Warehouse
from plotmill.sources import csv_files
from plotmill.sources.dictionary import Dictionary
from plotmill.sources.file_access import limit_arrow_batch_size
from plotmill.storage import ScratchSpace, checkpoint

STAGED_FILES = "staged_files"

# Column names come from the files, so cap them to stop a malformed header from bloating the query
# plan. Once a table reaches this limit, any further columns go into a single map column.
MAX_COLUMNS = 500
OTHER_CELLS = "other_cells"

# Minimum number of packet range partitions, even for small inputs.
MIN_RANGES = 4

_RESERVED_COLUMNS = ("packet_id", OTHER_CELLS, "load_id", "part_no", "write_no", "")


@dataclass(frozen=True)
class StagedTable:
    """Metadata for downstream steps: a staged table's folders and the source names of its columns."""

    name: str
    folders: Sequence[str]
    columns: Sequence[str]


def escape_column_name(column: str) -> str:
    """Escape a source column name so that it cannot collide with the columns that staging adds."""
    return (
        f"sender:{column}"
        if column.startswith("sender:") or column in _RESERVED_COLUMNS
        else column
    )


def stage_tables(
    files_df: DataFrame, dictionary: Dictionary, staging: Warehouse
) -> list[StagedTable]:
    """Union each table's readable files, matching columns by lowercase name.

    Tables are range-partitioned by ``packet_id``. Restaging a packet replaces its existing rows
    in every table, and only the affected partitions are rewritten.
    """
    spark = staging.spark
    blocks = (
        csv_files.read_table_blocks(files_df, list(dictionary.values()))
        .where("problem IS NULL")
        .withColumn(
            "column_names", expr("transform(column_names, name -> lower(name))")
        )
        .select("packet_id", "table_name", "column_names", "first_record", "block")
    )
    packets = checkpoint(files_df.select("packet_id").distinct())
    with ScratchSpace(spark) as scratch, limit_arrow_batch_size(spark):
        blocks = scratch.keep(
            blocks, "table_name", row_group_bytes=csv_files.ROW_GROUP_BYTES
        )
        file_columns_df = blocks.where("first_record = 0").selectExpr(
            "packet_id",
            "table_name",
            "explode(array_distinct(column_names)) AS column_name",
        )
        table_bytes = dict(
            blocks.groupBy("table_name").agg(expr("sum(octet_length(block))")).collect()
        )
        table_columns = _get_most_common_columns(file_columns_df)
        jobs = (
            partial(
                _stage_table,
                staging,
                name,
                blocks,
                table_columns.get(name, []),
                table_bytes.get(name, 0),
                packets,
            )
            for name in dictionary
            if name in table_columns or staging.exists(name)
        )
        staged_tables = run_concurrently(spark, jobs)
        staging.merge(STAGED_FILES, file_columns_df, packets)
        return staged_tables


def _get_most_common_columns(file_columns_df: DataFrame) -> dict[str, list[str]]:
    """Return up to ``MAX_COLUMNS`` column names per table, ordered by descending file count."""
    rank_sql = "row_number() OVER (PARTITION BY table_name ORDER BY count DESC, column_name) AS place"
    counts_df = file_columns_df.groupBy("table_name", "column_name").count()
    top_columns_df = counts_df.selectExpr("*", rank_sql).where(
        f"place <= {MAX_COLUMNS}"
    )
    sorted_names = expr(
        "array_sort(collect_list(struct(place, column_name))).column_name"
    )
    return dict(top_columns_df.groupBy("table_name").agg(sorted_names).collect())


def _stage_table(
    staging: Warehouse,
    name: str,
    blocks: DataFrame,
    names: Sequence[str],
    n_bytes: int,
    packets: DataFrame,
) -> StagedTable:
    stored_columns = staging.schema(name).names if staging.exists(name) else []
    known_columns = [
        column.removeprefix("sender:")
        for column in stored_columns
        if column not in _RESERVED_COLUMNS
    ]
    columns = list(dict.fromkeys([*known_columns, *names]))[:MAX_COLUMNS]
    cell_columns = {f"cell_{i}": column for i, column in enumerate(columns)}
    positions = {
        cell: f"array_position(column_names, {literal(column)})"
        for cell, column in cell_columns.items()
    }
    select_exprs = [
        f"{as_text(cell)} AS {quoted(escape_column_name(column))}"
        for cell, column in cell_columns.items()
    ]

    partitioned_df = (
        blocks.where(f"table_name = {literal(name)}")
        .repartitionByRange(
            MIN_RANGES + n_bytes // TARGET_FILE_BYTES, "packet_id", "first_record"
        )
        .sortWithinPartitions("packet_id")
    )
    if len(columns) == MAX_COLUMNS:
        partitioned_df = _with_extra_column_positions(partitioned_df, columns)
        cell = as_text(csv_text.unquote("get(cells, other.place)"))
        select_exprs.append(
            f"map_from_arrays(others.name, transform(others, other -> {cell})) AS {OTHER_CELLS}"
        )
    df = csv_files.extract_cells(
        csv_files.to_records(partitioned_df), positions
    ).selectExpr("packet_id", *select_exprs)
    if not staging.create(name, df.schema):
        staging.add_columns(name, df.schema)
    staging.merge(name, df, packets)
    return StagedTable(
        name, [staging.folder_of(name, part) for part in staging.parts(name)], columns
    )


def _with_extra_column_positions(
    blocks: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``others``: the name and first position of each header column that is not in ``columns``."""
    sorted_columns_sql = (
        "array_sort(transform(column_names, (name, place) -> struct(name, place)))"
    )
    is_extra_sql = f"NOT get(named, n - 1).name <=> each.name AND NOT {is_in('each.name', columns)}"
    return (
        blocks.selectExpr("*", f"explode(array({sorted_columns_sql})) AS named")
        .selectExpr("*", f"filter(named, (each, n) -> {is_extra_sql}) AS others")
        .drop("named")
    )


def summarize_staged(staging: Warehouse, tables: Sequence[StagedTable]) -> DataFrame:
    """Read staged tables from their folders and count files, rows and non-null values per column."""

    def count_non_nulls(table: StagedTable) -> DataFrame:
        """Count non-null values per column. The total row count is returned under a null column name."""
        escaped = {
            literal(column): quoted(escape_column_name(column))
            for column in table.columns
        }
        schema = ", ".join(
            [
                *(f"{name} string" for name in escaped.values()),
                f"{OTHER_CELLS} map<string, string>",
            ]
        )
        df = staging.spark.read.schema(schema).parquet(*table.folders)
        counts_sql = ", ".join(
            f"struct({column}, count({name}))"
            for column, name in (escaped | {"NULL": "*"}).items()
        )
        extra_counts_df = (
            df.select(explode(OTHER_CELLS)).groupBy("key").agg(count("value"))
        )
        result_df = (
            df.selectExpr(f"inline(array({counts_sql}))")
            .union(extra_counts_df)
            .toDF("column_name", "n_filled")
        )
        return result_df.withColumn("table_name", lit(table.name))

    keys = ["table_name", "column_name"]
    file_counts_df = (
        staging.read(STAGED_FILES).groupBy(*keys).agg(expr("count(*) AS n_files"))
    )
    counts_df = checkpoint(
        union_all(
            [
                file_counts_df.limit(0).toDF(*keys, "n_filled"),
                *map(count_non_nulls, tables),
            ]
        )
    )
    row_counts_df = counts_df.where("column_name IS NULL").selectExpr(
        "table_name", "n_filled AS n_rows"
    )
    return file_counts_df.join(row_counts_df, "table_name").join(counts_df, keys)
