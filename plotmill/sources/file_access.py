"""List and read files inside Spark tasks, in bounded-size chunks.

Spark's built-in file source skips empty files and names starting with ``_`` or ``.``, and only returns
a file as a single value, so directories are listed and read through PyArrow filesystems instead.
Filesystem-backed rows have ``path`` and ``size_bytes``; archive rows have ``file_bytes``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotmill import storage
from plotmill.functions.text import literal
from plotmill.operators.joins import repartition_for_expansion
from plotmill.session import configured, ship_package

# Chunk size for processing a file and for transferring it between the JVM and Python.
CHUNK_BYTES = 8 * 2**20

# Target Arrow batch size when sending small files to Python workers.
BATCH_BYTES = 2**20

# Hadoop URI schemes mapped to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_ROW_BYTES = 256


class FileContent:
    """A file wrapper that supports ``bytes``-style slicing, capped at the file's size when listed."""

    def __init__(self, stream: pa.NativeFile, size: int):
        self._stream = stream
        self._size = min(size, stream.size())

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        return self._stream.read_at(max(stop - start, 0), start)


Content = bytes | bytearray | FileContent


def is_archive(files: DataFrame) -> bool:
    return "path" not in files.columns


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at ``BATCH_BYTES`` instead of relying on the 10,000-row default."""
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def with_size(files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` if it is missing. The value is null for deletion records in an archive."""
    return (
        files
        if "size_bytes" in files.columns
        else files.selectExpr("*", "bigint(length(file_bytes)) AS size_bytes")
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``path``, ``relative_path``, ``landed_at`` and ``size_bytes`` for every file under ``root``.

    A single task lists the root, then its subdirectories are listed in parallel.
    """
    root = storage.qualify_path(spark, root)

    def list_entries(relative_path: str, recursive: bool) -> Iterator[tuple]:
        file_system, fs_path = _resolve_filesystem(root)
        for entry in file_system.get_file_info(
            fs.FileSelector(f"{fs_path}/{relative_path}", recursive=recursive)
        ):
            if entry.is_file:
                yield entry.path[len(fs_path) + 1 :], entry.mtime_ns // 1000, entry.size
            elif entry.type == fs.FileType.Directory and not recursive:
                yield entry.base_name, None, None

    def expand_entry(entry: dict) -> Iterable[tuple]:
        return (
            list_entries(entry["name"], recursive=True)
            if entry["size"] is None
            else [tuple(entry.values())]
        )

    root_entries = map_rows(
        spark.range(0, 1, 1, 1),
        lambda _: list_entries("", False),
        "name string, micros bigint, size bigint",
    )
    files = map_rows(
        repartition_for_expansion(root_entries.drop("id"), "name"),
        expand_entry,
        "relative_path string, landed_at timestamp_ntz, size_bytes bigint",
    )
    return files.selectExpr(
        f"concat({literal(root)}, '/', relative_path) AS path",
        "relative_path",
        "landed_at",
        "size_bytes",
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading from inside a task."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def write_file(path: str, content: bytes) -> None:
    """Write a file from inside a task, creating parent directories as needed."""
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    with file_system.open_output_stream(fs_path, compression=None) as stream:
        stream.write(content)


def with_bytes(files: DataFrame) -> DataFrame:
    """Add each file's full content as ``file_bytes``, for formats that can't be read in chunks."""
    return (
        files
        if is_archive(files)
        else map_files(files, lambda content, _: [(content[:],)], "file_bytes binary")
    )


def split_into_chunks(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode filesystem-backed files into one row per chunk ``offset``, repartitioned across tasks."""
    offset_expr = (
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {chunk_bytes}L)) AS offset"
    )
    return repartition_for_expansion(
        files.selectExpr("*", offset_expr), "path", "offset"
    )


def map_files(
    files: DataFrame, func: Callable[[Content, dict], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Like ``map_rows``, but also pass each file's content to ``func`` and drop any ``file_bytes`` column."""
    if not is_archive(files):

        def process_file(row: dict) -> Iterator[tuple]:
            with open_file(row["path"]) as stream:
                yield from func(FileContent(stream, row["size_bytes"]), row)

        return map_rows(files, process_file, ddl)

    # Chunk binary values right after the scan so the JVM never copies or converts a large value in full.
    chunks = files.selectExpr(
        "*",
        f"explode(sequence(0, greatest(length(file_bytes) - 1, 0), {CHUNK_BYTES})) AS _offset",
    ).selectExpr(
        "* EXCEPT (file_bytes, _offset)",
        f"substring(file_bytes, _offset + 1, {CHUNK_BYTES}) AS _chunk",
        f"length(file_bytes) - _offset <= {CHUNK_BYTES} AS _is_last",
    )
    buffer = bytearray()

    def process_chunk(row: dict) -> Iterator[tuple]:
        buffer.extend(row["_chunk"] or b"")
        if row["_is_last"]:
            yield from func(buffer, row)
            buffer.clear()

    return map_rows(chunks, process_chunk, ddl, consumed=["_chunk", "_is_last"])


def map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[tuple]],
    ddl: str,
    consumed: Iterable[str] = (),
) -> DataFrame:
    """Flat-map ``func`` over rows, appending each result tuple to its input row as the columns in ``ddl``."""
    ship_package(df.sparkSession)
    passthrough_schema = df.drop(*consumed).schema
    added_schema = StructType.fromDDL(ddl)
    arrow_types = to_arrow_schema(added_schema).types

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*results)
        arrays = [
            *batch.select(passthrough_schema.names).take(list(row_indices)).columns,
            *map(pa.array, columns, arrow_types),
        ]
        return pa.record_batch(arrays, passthrough_schema.names + added_schema.names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            results, n_bytes = [], 0
            for row_index, row in enumerate(batch.to_pylist()):
                for values in func(row):
                    results.append((row_index, *values))
                    n_bytes += _ROW_BYTES + sum(
                        len(value) for value in values if isinstance(value, str | bytes)
                    )
                    if n_bytes >= CHUNK_BYTES:
                        yield build_output_batch(batch, results)
                        results, n_bytes = [], 0
            if results:
                yield build_output_batch(batch, results)

    return df.mapInArrow(
        process_partition, StructType([*passthrough_schema, *added_schema])
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of about ``BATCH_BYTES`` to avoid converting a large batch to Python objects at once."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    scheme, _, authority, relative_path = f"{path}/".split("/", 3)
    file_system, base_path = _connect(
        f"{_SCHEMES.get(scheme[:-1], scheme[:-1])}://{authority}/"
    )
    return file_system, f"{base_path.rstrip('/')}/{relative_path}".rstrip("/")


@cache
def _connect(store: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store)
