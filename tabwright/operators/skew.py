"""Skew-aware joins for tables in which a few keys account for a large share of the rows.

Hot keys are detected from a sample and joined separately. The sample only determines the join strategy for each key.
Both strategies are exact, so a misclassified key affects performance but not correctness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted_col
from tabwright.runtime import fits_broadcast, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
SALTS_PER_TASK = 4


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys, including null, estimated to have more rows than an average shuffle partition.

    The result is bounded for any input, as there are always fewer such keys than shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    top_counts = (
        df.select(quoted_col(key).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(F.grouping("key").alias("is_total"), F.count("*").alias("rows"))
        .filter(F.col("rows") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(num_partitions)
    )
    return [
        group.key
        for group in top_counts[1:]
        if group.rows * num_partitions > top_counts[0].rows
    ]


def is_in_keys(key: str, keys: list) -> Column:
    """Check whether the key is in ``keys``, which may include null. Never returns null, so it is safe to negate."""
    non_null_match = quoted_col(key).isNotNull() & quoted_col(key).isin(
        [value for value in keys if value is not None]
    )
    return non_null_match | quoted_col(key).isNull() if None in keys else non_null_match


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is ``inner``, ``left`` or ``left_semi``.

    A small lookup table is broadcast in full. Otherwise only the lookup rows for hot keys are broadcast, so rows with
    hot keys avoid the shuffle while the rest use a shuffle join. If ``df`` is small, such as a micro-batch, a large
    lookup table is first filtered with a broadcast semi join, so the full table is scanned but not shuffled.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    if fits_broadcast(df):
        lookup = lookup.join(
            F.broadcast(df.select(quoted_col(key)).distinct()), key, "left_semi"
        )
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup, key, how)
    is_hot = is_in_keys(key, hot_keys)
    shuffle_joined = df.filter(~is_hot).join(lookup, key, how)
    return shuffle_joined.unionByName(
        df.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), key, how)
    )


def _add_salt(
    skewed: DataFrame, other: DataFrame, key: str, hot_keys: list
) -> tuple[DataFrame, DataFrame]:
    """Add ``__salt`` to both tables. Hot-key rows get one salt in ``skewed`` and are replicated per salt in ``other``.

    The salt is derived from the partition ID, so it also spreads exact duplicates and is stable across task retries.
    """
    is_hot = is_in_keys(key, hot_keys)
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(skewed.sparkSession)
    return (
        skewed.withColumn(
            "__salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
        ),
        other.withColumn(
            "__salt",
            F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
        ),
    )


def _salted_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    if fits_broadcast(right):
        return left.join(F.broadcast(right), key, "left")
    hot_keys = find_hot_keys(left, key)
    if not hot_keys:
        return left.join(right, key, "left")
    left, right = _add_salt(left, right, key, hot_keys)
    return left.join(right, [key, "__salt"], "left").drop("__salt")


def skew_aware_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two tables, either of which may have duplicate or skewed join keys.

    A hot key on the right fans a single left row out to many rows, even if the right side is small enough to
    broadcast. Such keys are guaranteed to match, so they use a salted inner join over a fixed number of partitions.
    """
    right = right.filter(quoted_col(key).isNotNull())
    hot_keys = find_hot_keys(right, key)
    if not hot_keys:
        return _salted_left_join(left, right, key)
    is_hot = is_in_keys(key, hot_keys)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_right, salted_left = _add_salt(
        right.filter(is_hot).repartition(SALTS_PER_TASK * num_partitions),
        left.filter(is_hot),
        key,
        hot_keys,
    )
    hot_joined = salted_left.join(
        salted_right.repartition(num_partitions, quoted_col(key), "__salt").hint(
            "merge"
        ),
        [key, "__salt"],
    ).drop("__salt")
    return _salted_left_join(
        left.filter(~is_hot), right.filter(~is_hot), key
    ).unionByName(hot_joined)
