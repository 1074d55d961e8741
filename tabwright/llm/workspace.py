"""Intermediate tables on shared storage. They cut lineage, survive lost executors and have a known size."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.runtime import default_settings, create_scratch_folder, get_shared_folder
from tabwright.sources import files

Materializer = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_IDS = 1_000_000
# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.options(**COMPRESSION_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table that persists for the lifetime of the application."""
    return _write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, purpose)}/rows"
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, which are deleted when the context exits."""
    table_ids = count()
    with files.temporary_folder(
        spark, get_shared_folder(spark), f"tabwright-{purpose}"
    ) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{next(table_ids)}")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table if it is small enough, so joins avoid shuffling the texts."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
