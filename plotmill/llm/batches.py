"""Running vectorized Python over a corpus in pieces of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotmill.session import ship_package

# How much text is worked on at a time. A longer document makes a piece of its own.
MAX_BATCH_BYTES = 4 * 2**20

# A row is known by its id and a hash of its text, so rows that share an id are still told apart.
ROW_KEY = ("doc_id", "variant")
VARIANT = "xxhash64(text)"

Columns = Sequence[Sequence]


def select_keyed_text(docs: DataFrame, *more: str) -> DataFrame:
    """The row key and text of each document, and any further SQL expressions."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{VARIANT} AS variant", "text", *more
    )


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    docs: DataFrame, record: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same names.

    The struct passes through a generator, which keeps the optimizer from copying its expression
    into each field and into later filters.
    """
    drafts = [temp_column_name() for _ in names]
    widened = docs.select("*", inline(F.array(record)).alias(*drafts))
    return widened.withColumns(
        {name: col(draft) for name, draft in zip(names, drafts)}
    ).drop(*drafts)


def with_arrow_columns(
    docs: DataFrame, function: Callable[..., Columns], ddl: str, *inputs: str | Column
) -> DataFrame:
    """Add the columns ``ddl``, which ``function`` computes from Arrow arrays of the inputs.

    The first input, a text or an array, decides how many rows make a piece.
    """
    ship_package(docs.sparkSession)
    fields = StructType.fromDDL(ddl)
    schema = to_arrow_schema(fields)

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for rows in _slice_by_size(arrays[0]):
                yield _as_batch(
                    function(*(array[rows] for array in arrays)), schema
                ).to_struct_array()

    return with_struct_fields(docs, arrow_udf(compute, fields)(*inputs), fields.names)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain sequences of columns."""
    ship_package(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return rows.mapInArrow(
        lambda batches: (_as_batch(made, schema) for made in function(batches)), ddl
    )


def map_bounded_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Replace each piece of rows with a ``text`` by the columns that ``function`` makes of it."""
    return map_batches(rows, lambda batches: map(function, split_batches(batches)), ddl)


def map_groups(
    rows: DataFrame, key: str, function: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Hand ``function`` many whole groups at a time, sorted by key. The caller bounds their size."""
    together = rows.repartition(key).sortWithinPartitions(key)
    return map_batches(
        together,
        lambda batches: map(function, _align_batches_to_groups(batches, key)),
        ddl,
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[rows] for rows in _slice_by_size(batch["text"]))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as UTF-8 ``bytes``; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Each text as ``str``; null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return (text.decode(errors="replace") for text in as_bytes(texts))


def as_lists(values, sizes) -> pa.ListArray:
    """Consecutive values gathered into lists of the given sizes."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def _slice_by_size(values: pa.Array) -> Iterator[slice]:
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(measure(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        before = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, before + MAX_BATCH_BYTES, "right"))
        )
        yield slice(start, stop)
        start = stop


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    unfinished = []
    for batch in batches:
        step = max(1, batch.num_rows * MAX_BATCH_BYTES // (2 * max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            rows = pa.concat_batches([*unfinished, batch.slice(start, step)])
            keys = rows[key].to_numpy()
            last_group = int(np.searchsorted(keys, keys[-1]))
            if last_group:
                yield rows[:last_group]
            unfinished = [rows[last_group:]]
    yield from unfinished


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
        for column, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
