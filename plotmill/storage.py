"""Shared storage utilities for listing directories and persisting intermediate results across executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from plotmill.session import configured

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Without concurrent output writers, each task sorts all its rows before a partitioned write.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob, on any filesystem that Spark can access."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def list_file_sizes(spark: SparkSession, pattern: str) -> dict[str, list[int]]:
    """Return the sizes of the files matching a glob, grouped by parent directory."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    sizes_by_dir = defaultdict(list)
    for status in file_system.globStatus(hadoop_path) or []:
        sizes_by_dir[status.getPath().toString().rpartition("/")[0]].append(
            status.getLen()
        )
    return sizes_by_dir


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.rename(hadoop_path, _resolve_filesystem(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another job has written {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="plotmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, freezing its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class ManagedFolders:
    """Writes and tracks new directories, restricting deletes to paths under those directories."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[str] = []

    def write(
        self, df: DataFrame, output_dir: str, partition_by: Sequence[str]
    ) -> None:
        with configured(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            df.write.parquet(
                output_dir, mode="errorifexists", partitionBy=list(partition_by)
            )
        self._written.append(f"{output_dir}/")

    def remove_if_own(self, path: str) -> None:
        if path.startswith(tuple(self._written)):
            file_system, hadoop_path = _resolve_filesystem(self._spark, path)
            file_system.delete(hadoop_path, True)


class ScratchSpace:
    """A temporary directory for one job's intermediate tables.

    When used as a context manager, it deletes only that directory on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder_path(spark, "scratch")
        self._kept: dict[DataFrame, str] = {}

    def new_path(self) -> str:
        """Return a unique path that is cleaned up when the job ends."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(
        self, df: DataFrame, *partition_by: str, row_group_bytes: int = 2**27
    ) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, so downstream scans can be pruned."""
        path = self.new_path()
        writer = df.write.option("parquet.block.size", row_group_bytes)
        with configured(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.parquet(path, partitionBy=list(partition_by), compression="zstd")
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        self._kept[materialized_df] = path
        return materialized_df

    def discard(self, *materialized_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``keep``. They must not be read afterwards."""
        for df in materialized_dfs:
            self._remove(self._kept.pop(df))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def _remove(self, scratch_path: str) -> None:
        file_system, hadoop_path = _resolve_filesystem(self._spark, scratch_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def phases(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space for a job that materializes each phase before starting the next.

    A materialized phase is never recomputed, so its shuffle files are cleaned up as soon as it ends.
    Peak local disk usage is then that of the largest phase rather than the sum of all phases.
    """
    with ScratchSpace(spark) as scratch, configured(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        yield scratch
