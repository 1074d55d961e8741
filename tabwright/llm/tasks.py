"""Helpers for running NumPy code on bounded-size Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.runtime import ship_library, get_shuffle_partitions

Columns = Sequence[Sequence]

BYTES_PER_ROW = 256
GROUPS_PER_BATCH = 256


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``. It must yield sequences of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def rebatch_by_key(
    keyed_batches: Iterable[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches with per-row keys into one batch per run of consecutive equal keys."""
    buffer, current_key = [], None
    for batch, keys in keyed_batches:
        if not len(keys):
            continue
        boundaries = [
            0,
            *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(),
            len(keys),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if buffer and keys[start] != current_key:
                group, buffer = pa.concat_batches(buffer), []
                yield group
            buffer.append(batch.slice(start, end - start))
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size. A batch may exceed ``target_bytes``, but by less than the size of its last row."""

    def iter_keyed_batches() -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        byte_offset = 0
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + BYTES_PER_ROW
            )
            yield batch, (byte_offset + sizes.cumsum() - sizes) // target_bytes
            byte_offset += sizes.sum()

    return rebatch_by_key(iter_keyed_batches())


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group by an integer key and apply ``work`` to each group's sorted rows. The caller must bound group sizes.

    Unlike ``applyInArrow``, many groups share one Arrow batch, which matters when most have two or three rows.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = []
        for group in rebatch_by_key(
            (batch, batch[key].to_numpy()) for batch in batches
        ):
            results.append(work(group))
            if len(results) == GROUPS_PER_BATCH:
                yield [np.concatenate(column) for column in zip(*results)]
                results = []
        if results:
            yield [np.concatenate(column) for column in zip(*results)]

    sorted_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key, *order_by)
    return map_batches(sorted_df, process_partition, schema)


def binary_to_matrix(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode equal-length binary values into a matrix with one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)
