"""Helpers for running restartable streaming queries.

Each job passes its micro-batches to the batch operators. On restart, Spark replays at most the last micro-batch,
with the same batch ID and input. Every sink here is idempotent: it overwrites any earlier output for that batch ID, so
output is neither lost nor duplicated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tabwright.runtime import default_settings
from tabwright.sources import files

# Late rows are never dropped, so there is no watermark and state grows with each new ID. RocksDB keeps it off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Approximate input bytes per cluster core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20

BATCH_COLUMN = "micro_batch"


@dataclass(frozen=True)
class StreamFolder:
    """Storage layout of a streaming job. The output and checkpoint are only valid together."""

    path: str

    @property
    def output(self) -> str:
        return f"{self.path}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.path}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Stream the Parquet files in a folder or glob. Without ``schema``, at least one file must already exist."""
    return (
        create_stream_reader(spark)
        .schema(schema or spark.read.parquet(path).schema)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, regardless of how often or how late rows are redelivered.

    Streaming deduplication has no map-side step, so a heavily duplicated ID would send all its rows to one task. To
    limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_column].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def start(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: StreamFolder,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if omitted."""
    writer = stream_df.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.option("checkpointLocation", folder.checkpoint).start()


def batch_path(path: str, batch_id: int) -> str:
    """Return the path of a micro-batch's partition within an append-only output."""
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def read_appended(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the rows appended by completed micro-batches. Without ``schema``, at least one batch must be complete."""
    folders = files.list_completed_folders(spark, f"{path}/{BATCH_COLUMN}=*")
    return spark.read.load(folders, file_format, schema, basePath=path, **options).drop(
        BATCH_COLUMN
    )
