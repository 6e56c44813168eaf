"""Contiguous row ID generation without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from plotmill.operators import joins
from plotmill.storage import checkpoint

# ``serial`` holds the row number in its lower 33 bits and the partition ID in the upper bits.
_PARTITION_ID_EXPR = "int(shiftright(serial, 33))"


def with_monotonic_id(df: DataFrame) -> DataFrame:
    """Add ``serial``, which is consecutive within each partition. Materialize the result before using it."""
    return df.selectExpr("*", "monotonically_increasing_id() AS serial")


def serial_runs(df: DataFrame, *group_cols: str) -> list[Row]:
    """Collect ``first_serial`` and ``n_rows`` from a materialized ``df``: only one row per group and partition."""
    return (
        df.groupBy(*group_cols, expr(f"{_PARTITION_ID_EXPR} AS partition"))
        .agg(expr("min(serial) AS first_serial"), expr("count(*) AS n_rows"))
        .collect()
    )


def assign_contiguous_ids(
    df: DataFrame, after: int, runs: Iterable[Row] | None = None, id_col: str = "rid"
) -> DataFrame:
    """Replace ``serial`` with a leading column of contiguous IDs starting at ``after + 1``.

    ``serial`` must be consecutive within each partition. ``df`` must be materialized so that a
    retried task assigns the same IDs.
    """
    offsets, next_id = {0: 0}, after + 1
    for run in sorted(
        serial_runs(df) if runs is None else runs, key=lambda run: run.partition
    ):
        offsets[run.partition] = next_id - run.first_serial
        next_id += run.n_rows
    offset_literals = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    return df.selectExpr(
        f"serial + array({offset_literals})[{_PARTITION_ID_EXPR}] AS {id_col}", "*"
    ).drop("serial")


def assign_ids(df: DataFrame, order: Sequence[str], after: int = 0) -> DataFrame:
    """Add a leading ``rid`` column of contiguous IDs starting at ``after + 1``, ordered by ``order``."""
    partition_args = joins.num_partitions_args(df, df.count() / joins.ROWS_PER_TASK)
    # Breaking ties by source partition spreads equal sort keys over several ranges. Unlike a random
    # salt, it is deterministic, so each row goes to the same range when a lost task is retried.
    range_df = df.selectExpr("*", "spark_partition_id() AS _source").repartitionByRange(
        *partition_args, *order, "_source"
    )
    return assign_contiguous_ids(
        checkpoint(
            with_monotonic_id(range_df.drop("_source").sortWithinPartitions(*order))
        ),
        after,
    )


def count_ids_by_range(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows (``n_rows``), non-null IDs (``n_filled``) and distinct IDs (``n_rids``) per group and 64-ID range.

    The counts are exact and can be summed. Distinct IDs are tracked in a bitmap, using one bit of memory each.
    """
    return df.groupBy(*group_cols, expr("shiftright(rid, 6) AS id_range")).agg(
        expr("count(*) AS n_rows"),
        expr("count(rid) AS n_filled"),
        expr("coalesce(bit_count(bit_or(shiftleft(1L, int(rid & 63)))), 0) AS n_rids"),
    )
