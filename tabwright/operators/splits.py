"""Holdout sets and cross-validation folds.

An exact stratified split orders each class by a seeded random draw and splits it at given ranks. Only the draws at
those ranks are needed, so they are located with a histogram instead of a full sort. The result is a plain predicate:
feature rows are never shuffled, and no single task has to process an entire class.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted_col
from tabwright.functions.draws import DEFAULT_SEED, draw, is_sampled
from tabwright.runtime import get_shuffle_partitions, create_local_df

HOLDOUT_FRACTION = 0.1
MAX_BUCKET_BITS = 17


def _collect_rows_at_ranks(
    draws_df: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> list[Row]:
    """Collect ``positive``, ``draw`` and ``key`` for the rows at the requested zero-based ranks in each class."""
    spark = draws_df.sparkSession
    bucket_bits = min(
        (16 * get_shuffle_partitions(spark)).bit_length(), MAX_BUCKET_BITS
    )
    draws_df = draws_df.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    histogram = sorted(draws_df.groupBy("positive", "bucket").count().collect())

    bucket_ranks = []
    for is_positive in (False, True):
        buckets = [row for row in histogram if row.positive == is_positive]
        offsets = list(accumulate((row["count"] for row in buckets), initial=0))
        for rank in get_ranks(offsets[-1]):
            if rank < offsets[-1]:
                bucket_index = bisect_right(offsets, rank) - 1
                bucket_ranks.append(
                    (
                        is_positive,
                        buckets[bucket_index].bucket,
                        rank - offsets[bucket_index],
                    )
                )

    bucket_ranks_df = create_local_df(
        spark, bucket_ranks, "positive boolean, bucket long, rank long"
    )
    bucket_window = Window.partitionBy("positive", "bucket").orderBy("draw", "key")
    return (
        draws_df.filter(F.col("bucket").isin([bucket for _, bucket, _ in bucket_ranks]))
        .groupBy("positive", "bucket", "draw", "key")
        .agg(F.count("*").alias("copies"))
        .withColumn("reached", F.sum("copies").over(bucket_window))
        .join(F.broadcast(bucket_ranks_df), ["positive", "bucket"])
        .filter("rank >= reached - copies AND rank < reached")
        .select("positive", "draw", "key")
        .collect()
    )


def _assign_stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    get_boundaries: Callable[[int], Sequence[int]],
    purpose: str,
    seed: int,
) -> Column:
    """Return each row's zero-based split index.

    ``get_boundaries`` maps a class size to the starting rank of each split after the first.
    """
    is_positive = quoted_col(label).cast("double").eqNullSafe(1.0)
    random_draw = draw(key, purpose, seed)
    split_index = F.lit(0)
    draws_df = df.select(
        is_positive.alias("positive"),
        random_draw.alias("draw"),
        quoted_col(key).alias("key"),
    )
    for boundary in _collect_rows_at_ranks(draws_df, get_boundaries):
        at_or_after = (random_draw > boundary.draw) | (
            (random_draw == boundary.draw) & (quoted_col(key) >= boundary.key)
        )
        split_index += F.when(
            (is_positive == boundary.positive) & at_or_after, 1
        ).otherwise(0)
    return split_index


def stratified_holdout(
    df: DataFrame,
    key: str,
    label: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    purpose: str = "holdout",
) -> Column:
    """Return a predicate selecting exactly ``fraction`` (rounded half up) of each class: label 1 and all other rows.

    Rows with the same key stay in the same split. Splits with different ``purpose`` values are independent.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a holdout fraction must lie between 0 and 1, not {fraction}")
    if fraction == 0:
        return F.lit(False)

    def get_holdout_boundary(class_size: int) -> list[int]:
        return [math.floor(class_size * Fraction(str(fraction)) + Fraction(1, 2))]

    return (
        _assign_stratified_split(df, key, label, get_holdout_boundary, purpose, seed)
        == 0
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and holdout DataFrames, keeping all columns."""
    in_holdout = stratified_holdout(df, key, label, fraction, seed)
    return df.filter(~in_holdout), df.filter(in_holdout)


def stratified_fold(
    df: DataFrame, key: str, label: str, folds: int = 3, seed: int = DEFAULT_SEED
) -> Column:
    """Return each row's zero-based fold index. Within each class, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")

    def get_fold_boundaries(class_size: int) -> list[int]:
        return [
            math.ceil(Fraction(class_size * fold, folds)) for fold in range(1, folds)
        ]

    return _assign_stratified_split(df, key, label, get_fold_boundaries, "folds", seed)


def stable_holdout(
    key: str, fraction: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate selecting approximately ``fraction`` of each class.

    A key's assignment is unaffected by label changes or by adding or removing other keys.
    """
    return is_sampled(key, fraction, "holdout", seed)
