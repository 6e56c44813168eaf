"""Joins, unions and partitioning shared by the other operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from plotmill.functions.text import quoted
from plotmill.storage import checkpoint

BROADCAST_BYTES = 64 * 2**20
_HASH_ENTRY_BYTES = 48

# Target rows per task for operations that buffer their input, such as sorts and aggregations.
ROWS_PER_TASK = 2**19


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    try:
        estimated_bytes = (
            rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
    except ValueError:
        # Estimates multiply across joins and can exceed Python's digit limit for parsing integers.
        return False
    return estimated_bytes <= _broadcast_threshold(rows)


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(
    agg_df: DataFrame, row_size_expr: str | None = None
) -> DataFrame:
    """Mark an aggregate of a large table for broadcast if its measured size is small enough.

    Spark estimates an aggregate to be about as large as its input, and by the time adaptive query
    execution (AQE) has the actual size, the other side of the join has already been shuffled. So
    unless Spark would broadcast it anyway, the aggregate is checkpointed and measured first. Nested
    columns require ``row_size_expr``, a SQL expression for the size of one row in bytes.

    If it is only small enough per partition, hint a shuffle hash join to avoid sorting the other side.
    """
    return plan_broadcast(agg_df, row_size_expr)[0]


def plan_broadcast(
    agg_df: DataFrame, row_size_expr: str | None = None
) -> tuple[DataFrame, bool]:
    """Return the ``broadcast_if_small`` result and whether it will be broadcast."""
    if _broadcast_threshold(agg_df) < 0 or is_broadcastable(agg_df):
        return agg_df, _broadcast_threshold(agg_df) >= 0
    agg_df = checkpoint(agg_df)
    row_size_expr = row_size_expr or " + ".join(
        (
            f"8 + coalesce(octet_length({quoted(name)}), 0)"
            if data_type == "string"
            else "8"
        )
        for name, data_type in agg_df.dtypes
    )
    n_bytes = agg_df.selectExpr(
        f"coalesce(sum({_HASH_ENTRY_BYTES} + {row_size_expr}), 0)"
    ).first()[0]
    if n_bytes <= BROADCAST_BYTES:
        return broadcast(agg_df), True
    n_partitions = int(agg_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        agg_df.hint("shuffle_hash")
        if n_bytes <= n_partitions * BROADCAST_BYTES
        else agg_df
    ), False


def repartition_for_expansion(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition for full parallelism before a step that greatly expands the data, such as an explode."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key
    )


def num_partitions_args(rows: DataFrame, estimated_tasks: float) -> tuple[int, ...]:
    """Return the ``numPartitions`` argument as a tuple, left empty for small inputs so Spark chooses."""
    if estimated_tasks < 1 / 8:
        return ()
    return (
        max(
            math.ceil(estimated_tasks),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
    )


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a DataFrame with few rows per key, tolerating skewed join keys.

    Spark broadcasts ``other`` only if it is under the session's broadcast threshold. Otherwise the
    join shuffles, and AQE splits skewed partitions, provided that both sides come directly from a
    shuffle. A side that was just grouped by the join key does not, so a plain equi-join would leave
    a hot key in one task. Null-safe equality hashes differently, which gives ``other`` its own
    shuffle and enables the skew join optimization.
    """
    key_aliases = {key: f"_other_{i}" for i, key in enumerate(on)}
    other = other.withColumnsRenamed(key_aliases)
    if not nulls_match:
        other = other.where(
            " AND ".join(f"{alias} IS NOT NULL" for alias in key_aliases.values())
        )
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(other, expr(join_condition), how).drop(*key_aliases.values())


def update_from(rows: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add or overwrite columns with those of ``source``, joined by key. Unmatched rows get nulls."""
    join_keys = {key.lower() for key in on}
    update_cols = [name for name in source.columns if name.lower() not in join_keys]
    return lookup(rows.drop(*update_cols), source, on)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
