"""Split a table into fixed-size batches in key order, shuffling the full rows only once.

A first pass numbers only the keys to find range boundaries aligned with batch boundaries. No batch then spans two
ranges, so each task can deduplicate, number and batch the rows of its ranges independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabwright.functions.columns import (
    quoted_col,
    double_array_literal,
    string_array_literal,
)
from tabwright.functions.search import with_bucket_index
from tabwright.operators.ordering import (
    deduplicate_by_key,
    compute_range_boundaries,
    with_range_number,
    with_row_number,
)
from tabwright.operators.skew import find_hot_keys, is_in_keys
from tabwright.runtime import get_shuffle_partitions


def _deduplicate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate hot keys map-side, since their duplicates would otherwise all be shuffled to one range."""
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df
    is_hot = is_in_keys(key, hot_keys)
    return df.filter(~is_hot).unionByName(deduplicate_by_key(df.filter(is_hot), key))


def _partition_ranges_round_robin(
    ranged_df: DataFrame, key: str, deduplicate: bool
) -> DataFrame:
    """Assign ranges to partitions round-robin. Hash partitioning so few ranges would double the load on some tasks."""
    partitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(ranged_df.sparkSession), "__range_no"
    )
    return (
        deduplicate_by_key(partitioned_df, key, within=["__range_no"])
        if deduplicate
        else partitioned_df
    )


def _find_batch_boundaries(
    keys: DataFrame, batch_size: int, boundaries: Sequence[float], deduplicate: bool
) -> list[Row]:
    """Return the offset (``rows_before``) and ``key``, as a string, of the first batch start in each range, in order.

    A batch that starts within a run of equal keys is skipped, since a range boundary cannot separate them.
    """
    partitioned_df = _partition_ranges_round_robin(
        with_range_number(keys, "__range_no", "key", boundaries), "key", deduplicate
    )
    range_window = Window.partitionBy("__range_no").orderBy("key")
    batch_starts = (
        with_row_number(
            partitioned_df, "place", "key", range_number=F.col("__range_no")
        )
        .withColumns(
            {
                "place_in_range": F.row_number().over(range_window),
                "previous": F.lag("key").over(range_window),
            }
        )
        .filter(
            f"place_in_range <= {batch_size} AND (place - 1) % {batch_size} = 0 AND key IS DISTINCT FROM previous"
        )
        .selectExpr("place - 1 AS rows_before", "string(key) AS key")
    )
    return sorted(batch_starts.collect())


def collect_batches(
    df: DataFrame,
    key: str,
    row: Column,
    batch_size: int,
    boundaries: Sequence[float] | None = None,
    deduplicate: bool = False,
) -> DataFrame:
    """Return one row per 1-based ``batch_no``, with ``rows`` as (``key``, ``row``) structs sorted by a numeric key.

    With ``deduplicate``, rows sharing a key are treated as duplicates and only one is kept. ``boundaries`` (see
    ``compute_range_boundaries``) only affect load balancing.
    """
    if deduplicate:
        df = _deduplicate_hot_keys(df, key)
    keys = df.select(quoted_col(key).alias("key"))
    batch_starts = _find_batch_boundaries(
        keys,
        batch_size,
        compute_range_boundaries(keys, "key") if boundaries is None else boundaries,
        deduplicate,
    )
    # Keep these boundaries in the key's type, because adjacent keys can be equal when cast to double.
    first_keys = F.expr(string_array_literal(start.key for start in batch_starts)).cast(
        ArrayType(keys.schema["key"].dataType)
    )
    ranged_df = with_bucket_index(
        df, "__range_no", first_keys, quoted_col(key), len(batch_starts)
    )
    range_offset = F.expr(
        f"bigint({double_array_literal([0, *[start.rows_before for start in batch_starts]])}[__range_no])"
    )
    global_row_number = range_offset + F.row_number().over(
        Window.partitionBy("__range_no").orderBy(quoted_col(key))
    )
    entry = F.struct(quoted_col(key).alias("key"), row.alias("row"))
    return (
        _partition_ranges_round_robin(ranged_df, key, deduplicate)
        .withColumn("__place", global_row_number)
        .select(
            "__range_no",
            F.expr(f"(__place - 1) DIV {batch_size} + 1 AS batch_no"),
            entry.alias("entry"),
        )
        .groupBy("__range_no", "batch_no")
        .agg(F.sort_array(F.collect_list("entry")).alias("rows"))
        .drop("__range_no")
    )
