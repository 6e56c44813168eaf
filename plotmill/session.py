"""SparkSession configuration and job submission helpers."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# The JVM does not JIT-compile methods above this size, which casting a wide table can easily exceed.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Performance tuning only; these settings do not affect results.
DEFAULT_SETTINGS = {
    # Field data compresses to a few bytes per row, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(256 * 1024),
    # With few partitions, a join key holding a third of the rows can fall below Spark's default
    # skew factor of 5. Split its partition anyway, even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **CODEGEN_LIMIT_SETTINGS,
}

MAX_CONCURRENT_JOBS = 8

_SHIP_PACKAGE_LOCK = threading.Lock()
_CONFIG_LOCK = threading.Lock()

# Active ``configured`` overrides per (session, config key), newest first, followed by the original value.
_CONFIG_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("plotmill")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings that are not already set on the session."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit.

    If contexts overlap across threads, the original values are restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_config(spark, key, value))
        yield


@contextmanager
def _override_config(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _CONFIG_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values = _CONFIG_OVERRIDES.setdefault((spark, key), [previous_value])
        values.insert(0, value)
    try:
        yield
    finally:
        with _CONFIG_LOCK:
            values.remove(value)
            if len(values) == 1:
                del _CONFIG_OVERRIDES[spark, key]
            if values[0] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[0])


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so tasks can import it without installing it."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-tasks.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small tables don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small set of in-memory rows, such as a catalog listing."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
