"""Spark session utilities: shared scratch space, size estimates, caching and concurrent actions."""

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

ARCHIVE = "tabwright-tasks.zip"
_SHIP_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder. The folder is also made the
    context's checkpoint folder, which MLlib needs to cut the lineage of long boosting runs.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tabwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that lasts for the lifetime of the application."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"tabwright-{purpose}"
    )


def ship_library(spark: SparkSession) -> None:
    """Ship this library to executors so tasks can import it. If it runs from an archive, it is already shipped."""
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        path = f"{create_scratch_folder(spark, 'library')}/{ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a scratch Parquet table, which survives lost executors and is read by column."""
    path = f"{create_scratch_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset session config keys for the duration of the ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of ``spark.sql.shuffle.partitions`` and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap and off-heap storage memory of the active executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(
        executor.totalOnHeapStorageMemory() + executor.totalOffHeapStorageMemory()
        for executor in executors
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return df.hint("broadcast") if fits_broadcast(df) else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of rules or statistics. Using Arrow makes it a local relation that needs no tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a small result, such as one row per column, into a local DataFrame to avoid recomputing it."""
    return create_local_df(df.sparkSession, df.collect(), df.schema)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so that the resulting Spark jobs share the cluster.

    After a failure, actions that have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
