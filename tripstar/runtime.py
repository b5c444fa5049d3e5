"""Runtime utilities for Spark session configuration, scratch storage, caching and concurrency."""

import atexit
import io
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstar.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 8

# These settings don't affect results, so jobs also work in a session without them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep per-group sketches in memory instead of falling back to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # There are many small batch and week partitions. List a few hundred on the driver, or several per task beyond that.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # Every load uses the same few hundred generated classes. Cache them to avoid recompiling between loads.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps each shared folder used by this process to the process's scratch root within it.
_scratch_roots: dict[str, str] = {}


def session_builder(app_name: str = "tripstar") -> SparkSession.Builder:
    """Return a session builder with ``SESSION_SETTINGS``. The master and resource sizing are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a session on one machine may leave that unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _create_scratch_root(spark: SparkSession, shared_dir: str) -> str:
    """Return a unique path under ``shared_dir`` and register it for removal at process exit."""
    root = Folder(spark, f"{shared_dir}/tripstar-{uuid.uuid4().hex}")

    @atexit.register
    def remove_root() -> None:
        with suppress(
            Py4JError, ConnectionError
        ):  # The Spark JVM may already have shut down.
            root.remove()

    return root.path


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on storage shared by all executors. Its contents are removed at process exit."""
    shared_dir = _get_shared_folder(spark)
    if shared_dir not in _scratch_roots:
        _scratch_roots[shared_dir] = _create_scratch_root(spark, shared_dir)
    return f"{_scratch_roots[shared_dir]}/{purpose}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so the result survives executor loss and input changes.

    This also gives Spark accurate size statistics. Joins broadcast a table below
    ``spark.sql.autoBroadcastJoinThreshold`` without first shuffling the other side. For larger tables, Spark shuffles
    both sides and splits skewed partitions.
    """
    spark = rows.sparkSession
    path = path or new_scratch_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a ``new_scratch_folder`` path and remove it on exit, so long-running jobs don't accumulate files."""
    scratch_dir = Folder(spark, new_scratch_folder(spark, purpose))
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a ``materialized`` copy of ``rows`` and remove its files on exit."""
    with temporary_folder(rows.sparkSession, "block") as path:
        yield materialized(rows, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from metadata rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def to_parquet_bytes(rows: Iterable[tuple], schema: StructType) -> bytes:
    """Serialize metadata rows to Parquet bytes without running a Spark job."""
    buffer = io.BytesIO()
    pq.write_table(_to_arrow_table(rows, schema), buffer)
    return buffer.getvalue()


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_threads: int = MAX_THREADS,
) -> list[Result]:
    """Run independent actions concurrently in the caller's job group. Wait for all before raising the first error."""
    with ThreadPoolExecutor(max_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
