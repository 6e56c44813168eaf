"""Type casting, deduplication and preparation of rows for storage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotmill.functions import cells
from plotmill.functions.text import is_in, quoted, strip_control
from plotmill.model import LOAD_TIME, Field
from plotmill.operators import joins
from plotmill.operators.joins import lookup, broadcast_if_small
from plotmill.operators.workload import Workload


def raw_column(field: Field) -> str:
    """Return the quoted name of the column that preserves a field's raw value after casting."""
    return quoted(f"{field.name}_raw")


def has_bad_cell(field: Field) -> str:
    """Return a SQL predicate for typed rows where this field is invalid. Always false for text."""
    return (
        "false"
        if field.kind == "text"
        else cells.is_invalid(raw_column(field), quoted(field.name))
    )


def bit_columns(fields: Sequence[Field]) -> list[str]:
    return [field.name for field in fields if field.kind == "bit"]


def bit_token_flags(column: str) -> dict[str, str]:
    """Map each token flag of a bit column to its output column in ``detect_bit_tokens``."""
    return {flag: quoted(f"{column}_{flag}") for flag in cells.BIT_TOKENS}


def detect_bit_tokens(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ("packet_id",)
) -> DataFrame:
    """Flag which true/false tokens occur in each bit column, grouped by ``group_cols``."""
    return df.groupBy(*group_cols).agg(
        *(
            F.expr(
                f"count_if({is_in(quoted(column), cells.BIT_TOKENS[flag])}) > 0 AS {name}"
            )
            for column in columns
            for flag, name in bit_token_flags(column).items()
        )
    )


def cast_cells(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast fields to their declared types. ``df`` must already have the bit token flags.

    Each field's column is replaced by its typed value, ``<field>_raw`` preserves the raw value, and
    ``is_sound`` is true if the row has no invalid values.
    """

    def build_cast_expr(field: Field) -> str:
        if field.kind == "bit":
            return cells.as_bit(raw_column(field), **bit_token_flags(field.name))
        return cells.as_typed_value(raw_column(field), field.kind)

    return (
        df.withColumnsRenamed({field.name: f"{field.name}_raw" for field in fields})
        .selectExpr(
            "*",
            *(f"{build_cast_expr(field)} AS {quoted(field.name)}" for field in fields),
        )
        .selectExpr("*", f"NOT ({' OR '.join(map(has_bad_cell, fields))}) AS is_sound")
    )


def cast_rows(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast raw rows, parsing bit columns with the tokens detected in each row's packet."""
    if bit_cols := bit_columns(fields):
        df = lookup(
            df, broadcast_if_small(detect_bit_tokens(df, bit_cols)), ["packet_id"]
        )
    return cast_cells(df, fields)


def count_duplicates(typed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count total (``n_rows``) and valid (``n_copies``) occurrences of each distinct typed row per packet.

    Rows are shuffled by their first two columns, such as visit and line, so they compress well.
    Large packets are salted by source partition and value hash, so neither a large packet nor a row
    duplicated millions of times ends up in a single task.
    """
    return Workload.of(typed_df, "1", joins.ROWS_PER_TASK).group(
        typed_df,
        key=["packet_id", *columns],
        totals={"n_rows": ("sum", "1"), "n_copies": ("sum", "int(is_sound)")},
        piece=f"hash(spark_partition_id(), hash({', '.join(map(quoted, columns))}) & 255)",
        together=["packet_id", *columns[:2]],
    )


def deduplicate_valid_rows(typed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each packet's valid rows, deduplicated on typed values rather than raw text."""
    # Filtering after the aggregation keeps Spark from casting every value twice.
    return count_duplicates(typed_df, columns).where("n_copies > 0").drop("n_rows")


def row_hash(exprs: Iterable[str]) -> str:
    """Return SQL for a row hash that can be summed into a checksum to compare groups of rows."""
    # Spark's hash skips nulls, so add null flags to detect a value that shifts to an adjacent column.
    hash_args = ", ".join(f"{expr} IS NULL, {expr}" for expr in exprs)
    return f"CAST(xxhash64({hash_args}) AS decimal(20))"


def sanitize_text(df: DataFrame) -> DataFrame:
    """Remove backslashes, line breaks and tabs from every string column."""
    return df.withColumns(
        {
            name: F.expr(strip_control(quoted(name)))
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )


def utc_now() -> datetime:
    return datetime.now(UTC)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal truncated to seconds. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S}'")


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add or overwrite the load time, which is the same on every row of a run."""
    return df.withColumn(LOAD_TIME, utc_timestamp_literal(load_time))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))
