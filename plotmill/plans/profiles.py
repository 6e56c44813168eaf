"""Profile staged tables as submitted, before any validation rules are enforced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions import cells
from plotmill.functions.text import literal, quoted
from plotmill.operators import cleaning
from plotmill.operators.joins import union_all
from plotmill.operators.visits import HAS_KEY, KEY
from plotmill.session import create_metadata_df
from plotmill.sources.staged import Staged

# Distinct values are compared as doubles or as text. Bigints need both, as large ones lose precision as doubles.
_NUMERIC_KINDS = ("smallint", "int", "bigint", "number")
_TEXTUAL_KINDS = ("text", "bigint", "date", "timestamp")


def compute_key_coverage(tables: Mapping[str, Staged]) -> DataFrame:
    """Count each key's rows per table and flag the keys present in every table.

    ``tables`` maps output column names to staged tables.
    """
    counts = (
        expr(f"count_if(table_name = {literal(staged.table.name)}) AS {name}")
        for name, staged in tables.items()
    )
    keys = union_all(staged.keys() for staged in tables.values())
    return (
        keys.where(HAS_KEY)
        .groupBy(KEY)
        .agg(*counts, expr("count(DISTINCT packet_id) AS n_packets"))
        .selectExpr(
            "*", f"{' AND '.join(f'{name} > 0' for name in tables)} AS is_complete"
        )
    )


def profile_bit_values(tables: Sequence[Staged]) -> DataFrame:
    """Report the boolean encodings found and the inferred ``tokens`` for each packet and bit column."""

    def detect_tokens(staged: Staged, columns: Sequence[str]) -> DataFrame:
        stack_args = ", ".join(
            ", ".join([literal(column), *cleaning.bit_token_flags(column).values()])
            for column in columns
        )
        stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, {', '.join(cells.BIT_TOKENS)})"
        return cleaning.detect_bit_tokens(staged.raw, columns).selectExpr(
            "packet_id", staged.name_column, stack_expr
        )

    tokens = "CASE WHEN has_true_false THEN 'TRUE/FALSE' WHEN has_y_n THEN 'Y/N' ELSE 'none' END"
    return union_all(
        detect_tokens(staged, columns)
        for staged in tables
        if (columns := cleaning.bit_columns(staged.table.fields))
    ).selectExpr("*", f"{tokens} AS tokens")


def profile_date_values(tables: Sequence[Staged]) -> DataFrame:
    """Parse each table's distinct raw date values once and return their parse outcomes and row counts."""
    raw_dates = union_all(
        staged.raw.selectExpr(staged.name_column, f"{quoted(field.name)} AS raw_cell")
        for staged in tables
        for field in staged.table.fields
        if field.kind == "date"
    )
    outcome = (
        f"IF({cells.is_missing('raw_cell')}, 'missing', nvl2(parsed, 'ok', 'bad'))"
    )
    return (
        raw_dates.groupBy("table_name", "raw_cell")
        .agg(expr("count(*) AS n_rows"))
        .selectExpr("*", f"{cells.as_date('raw_cell')} AS parsed")
        .selectExpr(
            "table_name", "raw_cell", "parsed", f"{outcome} AS outcome", "n_rows"
        )
    )


def _unpivot_cells(staged: Staged, first_column_no: int) -> DataFrame:
    """Unpivot to one row per cell. Bit columns include the parsed ``bit``, since parsing depends on the packet."""
    bit_columns = cleaning.bit_columns(staged.table.fields)
    stack_args = [
        (
            f"{column_no}, {cleaning.raw_column(field)}, {quoted(field.name)}"
            if field.name in bit_columns
            else f"{column_no}, {quoted(field.name)}, int(NULL)"
        )
        for column_no, field in enumerate(staged.table.fields, first_column_no)
    ]
    rows = staged.judged(*bit_columns) if bit_columns else staged.raw
    return rows.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, cell, bit)"
    )


def profile_columns(tables: Sequence[Staged]) -> DataFrame:
    """Compute each column's missing, invalid and exact distinct counts, numeric range and maximum length.

    Raw values are aggregated before casting, since most of them repeat many times.
    """
    fields = [
        (staged.table.name, field.name, field.kind)
        for staged in tables
        for field in staged.table.fields
    ]
    column_metadata = create_metadata_df(
        tables[0].raw.sparkSession,
        [(column_no, *field) for column_no, field in enumerate(fields)],
        "column_no int, table_name string, column_name string, kind string",
    )
    column_offsets = accumulate(
        (len(staged.table.fields) for staged in tables), initial=0
    )
    raw_value_counts = (
        union_all(map(_unpivot_cells, tables, column_offsets))
        .groupBy("column_no", "cell", "bit")
        .agg(expr("count(*) AS n"))
        .join(column_metadata, "column_no")
    )

    as_number = " ".join(
        f"WHEN '{kind}' THEN {cells.as_typed_value('cell', kind)}"
        for kind in _NUMERIC_KINDS
    )
    as_text = " ".join(
        f"WHEN '{kind}' THEN string({cells.as_typed_value('cell', kind)})"
        for kind in _TEXTUAL_KINDS
    )
    value_stats = raw_value_counts.groupBy(
        "column_no",
        expr(f"CASE kind {as_number} ELSE bit END AS number"),
        expr(f"CASE kind {as_text} END AS text"),
    ).agg(
        expr("sum(n) AS n_rows"),
        expr(f"sum(IF({cells.is_missing('cell')}, n, 0)) AS n_missing"),
        expr(f"max(length({cells.as_text('cell')})) AS max_length"),
    )

    has_value = "number IS NOT NULL OR text IS NOT NULL"
    profiles = value_stats.groupBy("column_no").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_missing) AS n_missing"),
        expr(f"sum(IF({has_value}, 0, n_rows - n_missing)) AS n_bad"),
        expr(f"count_if({has_value}) AS n_distinct"),
        expr("min(number) AS min_value"),
        expr("max(number) AS max_value"),
        expr("max(max_length) AS max_length"),
    )
    return (
        column_metadata.join(profiles, "column_no", "left")
        .drop("column_no", "kind")
        .fillna(0, ["n_rows", "n_missing", "n_bad", "n_distinct"])
    )
