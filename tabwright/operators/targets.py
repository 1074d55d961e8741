"""Join targets to features and audit the join keys for duplicates and unmatched rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted_col, quote_identifier, select_columns
from tabwright.operators.flags import fill_flags
from tabwright.operators.skew import skew_aware_left_join

# Matches the index columns that pandas writes to exported Parquet files.
INDEX_COLUMN_PATTERN = re.compile(r"_*index_level_\d+_*")


class DuplicateKeyError(ValueError):
    """Raised when a target table has multiple rows for the same key."""


def target_columns(targets: DataFrame, key: str) -> list[str]:
    """Return the target column names, excluding the key and any pandas index columns."""
    return [
        name
        for name in targets.columns
        if name != key and not INDEX_COLUMN_PATTERN.fullmatch(name)
    ]


def attach_targets(features: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Left-join targets to features, filling unmatched or null targets with 0. ``has_target`` flags matched rows.

    Duplicate keys on either side cause join fan-out; ``audit_target_keys`` lists them and ``with_labels`` avoids them.
    """
    target_cols = target_columns(targets, key)
    flagged_df = targets.selectExpr(
        quote_identifier(key), "true AS has_target", *map(quote_identifier, target_cols)
    )
    joined_df = skew_aware_left_join(features, flagged_df, key)
    return fill_flags(joined_df, target_cols).withColumn(
        "has_target", F.col("has_target").isNotNull()
    )


def with_labels(
    customers: DataFrame, targets: DataFrame, key: str, labels: Sequence[str]
) -> DataFrame:
    """Add a 0/1 column per label to a table with one row per key: 1 if any of the key's target rows has 1."""
    is_positive = {
        name: quoted_col(name).cast("double").eqNullSafe(1.0).cast("int")
        for name in labels
    }
    positives_df = (
        targets.where(F.array_max(F.array(*is_positive.values())) == 1)
        .groupBy(quoted_col(key))
        .agg(*[F.max(flag).alias(name) for name, flag in is_positive.items()])
    )
    return fill_flags(customers.join(positives_df, key, "left"), labels)


def build_ground_truth(
    features: DataFrame,
    targets: DataFrame,
    key: str,
    label: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key in ``features``, with ``y_true`` and ``extra_cols``, which must be constant per key.

    Both tables are reduced in a single aggregation, so duplicate keys on either side cause no fan-out.
    """
    keys_df = features.selectExpr(
        quote_identifier(key),
        *map(quote_identifier, extra_cols),
        "true AS __known",
        "0 AS y_true",
    )
    positives_df = targets.where(quoted_col(label).cast("double") == 1).selectExpr(
        quote_identifier(key), "1 AS y_true"
    )
    extra_aggs = [F.max(quoted_col(name)).alias(name) for name in extra_cols]
    return (
        keys_df.unionByName(positives_df, allowMissingColumns=True)
        .groupBy(quoted_col(key))
        .agg(
            F.bool_or("__known").alias("__known"),
            *extra_aggs,
            F.max("y_true").alias("y_true"),
        )
        .where("__known")
        .drop("__known")
    )


def find_duplicate_keys(targets: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys, with their row counts in ``target_rows``."""
    return (
        targets.groupBy(quoted_col(key))
        .agg(F.count("*").alias("target_rows"))
        .where("target_rows > 1")
    )


def validate_unique_keys(targets: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` with a few example keys if any key is duplicated."""
    examples = [row[key] for row in find_duplicate_keys(targets, key).take(5)]
    if examples:
        raise DuplicateKeyError(f"{key} repeats in the targets, for example {examples}")


def audit_target_keys(
    features: DataFrame, targets: DataFrame, key: str, strict: bool = False
) -> DataFrame:
    """List the keys that are duplicated in either table or appear only in the targets.

    ``joined_rows`` is the number of rows ``attach_targets`` produces for the key. ``conflicting`` flags keys whose
    target rows differ, treating null as 0. In ``strict`` mode, duplicate target keys raise ``DuplicateKeyError``.
    """
    if strict:
        validate_unique_keys(targets, key)
    target_cols = target_columns(targets, key)
    flagged_df = fill_flags(
        select_columns(targets, [key, *target_cols]), target_cols
    ).withColumn("__target", F.lit(True))
    conflict_exprs = [
        "false",
        *[
            f"NOT min({quote_identifier(name)}) <=> max({quote_identifier(name)})"
            for name in target_cols
        ],
    ]
    return (
        features.selectExpr(quote_identifier(key), "false AS __target")
        .unionByName(flagged_df, allowMissingColumns=True)
        .groupBy(quoted_col(key))
        .agg(
            F.expr("count_if(NOT __target) AS feature_rows"),
            F.expr("count_if(__target) AS target_rows"),
            F.expr(
                "count_if(NOT __target) * greatest(count_if(__target), 1) AS joined_rows"
            ),
            F.expr(" OR ".join(conflict_exprs)).alias("conflicting"),
        )
        .where("feature_rows <> 1 OR target_rows > 1")
    )
