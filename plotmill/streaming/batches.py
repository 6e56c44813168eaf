"""Write streaming micro-batches to warehouse tables with exactly-once semantics.

Field data can arrive months late and must never be dropped, which rules out watermarks. Unbounded
state is therefore stored in tables rather than in executor memory. Each batch uses its batch ID
as the load ID, which makes replays after a restart idempotent. This also means that a stream
must not share such a table with any other job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from plotmill.operators.joins import lookup, union_all
from plotmill.operators.keys import filter_by_packets
from plotmill.sinks.warehouse import LOAD_ID, PART_NO, TARGET_FILE_BYTES, Warehouse

# Maximum number of small parts a table can accumulate before compaction.
MAX_SMALL_PARTS = 16


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    job: str | None,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handle`` per micro-batch, every ``interval`` or with ``availableNow`` if unset.

    The checkpoint is stored alongside the tables because its batch IDs are their load IDs. Without a
    ``job`` name, every run starts from a new checkpoint.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handle)
        .option(
            "checkpointLocation",
            f"{warehouse.location}/_checkpoints/{job or uuid.uuid4().hex}",
        )
        .trigger(**trigger)
        .start()
    )


def compact_batches(
    warehouse: Warehouse, table: str, batch_id: int | None = None
) -> None:
    """Compact small parts from completed batches so that listing cost doesn't grow with every batch."""
    completed_parts = [
        part
        for part in warehouse.parts(table)
        if batch_id is None or part.load_id < batch_id
    ]
    small_parts = [
        part for part in completed_parts if part.n_bytes < TARGET_FILE_BYTES // 8
    ]
    if len(small_parts) > MAX_SMALL_PARTS:
        warehouse.pack(table, small_parts)


def store_batch(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch's rows and read them back, so that downstream steps don't recompute them."""
    compact_batches(warehouse, table, batch_id)
    warehouse.append(table, df, batch_id)
    return read_batches(warehouse, table, range(batch_id, batch_id + 1))


def read_batches(warehouse: Warehouse, table: str, batch_ids: range) -> DataFrame:
    """Read the rows written by ``batch_ids``. Compacted rows belong to the latest batch they were merged with."""
    parts = [part for part in warehouse.parts(table) if part.load_id in batch_ids]
    return warehouse.read_parts(table, parts).drop(LOAD_ID, PART_NO)


def read_previous_rows(
    warehouse: Warehouse, table: str, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read the rows that earlier batches wrote for the packets in ``batch_df``."""
    previous_df = read_batches(warehouse, table, range(batch_id))
    return filter_by_packets(previous_df, batch_df) if batch_id else previous_df


def append_new_rows(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate within and across batches, then append and return the new rows. Nulls compare equal."""
    warehouse.create(table, df.schema)
    previous_df = read_previous_rows(warehouse, table, df, batch_id)
    new_df = (
        union_all(
            [
                df.selectExpr("*", "true AS is_new"),
                previous_df.selectExpr("*", "false AS is_new"),
            ]
        )
        .groupBy(*df.columns)
        .agg(expr("every(is_new) AS is_new"))
        .where("is_new")
    )
    return store_batch(warehouse, table, new_df.drop("is_new"), batch_id)


def upsert_aggregates(
    warehouse: Warehouse,
    table: str,
    partial_aggs: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Apply ``combine`` to ``partial_aggs`` and the stored rows with matching keys, and upsert the result.

    Without a ``batch_id``, replays are not detected, so ``combine`` must be idempotent.
    """
    if any(part.load_id == batch_id for part in warehouse.parts(table)):
        return
    compact_batches(warehouse, table, batch_id)
    batch_keys = partial_aggs.select(*key).distinct()
    if warehouse.parts(table):
        partial_aggs = partial_aggs.unionByName(
            lookup(
                warehouse.read(table), batch_keys, key, "left_semi", nulls_match=True
            )
        )
    warehouse.merge(table, combine(partial_aggs), batch_keys, batch_id)
