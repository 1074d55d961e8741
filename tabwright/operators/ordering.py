"""Row numbers, running totals and top-N selection for groups of any size.

A window sends each group to one task, which fails on skewed data, such as a model, class or customer that accounts
for a third of the table. To avoid this, rows are first range-partitioned by the sort column. Windows run within one
range of one group, and the totals of preceding ranges are then added as offsets. The range boundaries (``cuts``)
affect only load balancing, never the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted_col, double_array_literal
from tabwright.functions.search import with_bucket_index
from tabwright.runtime import get_shuffle_partitions, create_local_df

SAMPLE_FRACTION = 0.01
RANGES_PER_TASK = 4
MAX_RANGES = 50_000


def compute_range_boundaries(df: DataFrame, order_by: str) -> list[float]:
    """Return ascending boundaries that split a numeric column into ranges with roughly equal row counts."""
    num_ranges = min(
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    sample = df.select(quoted_col(order_by).cast("double").alias("value")).sample(
        SAMPLE_FRACTION, seed=0
    )
    return sorted(
        set(
            sample.approxQuantile(
                "value",
                [i / num_ranges for i in range(1, num_ranges)],
                0.5 / num_ranges,
            )
        )
    )


def with_range_number(
    df: DataFrame, name: str, order_by: str, cuts: Sequence[float]
) -> DataFrame:
    """Add the index of the range containing each row's ``order_by`` value. Ranges are numbered in ascending order."""
    return with_bucket_index(
        df,
        name,
        F.expr(double_array_literal(cuts)),
        quoted_col(order_by).cast("double"),
        len(cuts),
    )


def _compute_range_offsets(
    subtotals: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each range's offsets (the sums over preceding ranges in its group) and the group totals."""
    if by:
        group_window = Window.partitionBy(*[F.col("__range")[name] for name in by])
        preceding_window = group_window.orderBy("__range.__number").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return subtotals.select(
            "__range",
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"__before_{name}"
                )
                for name in names
            ],
            *[F.sum(name).over(group_window).alias(f"total_{name}") for name in names],
        )
    # Safe to collect: without groups there are at most MAX_RANGES subtotals.
    rows, totals = [], [0] * len(names)
    for range_key, *amounts in sorted(subtotals.collect()):
        rows.append((range_key, *totals))
        totals = [total + amount for total, amount in zip(totals, amounts)]
    columns = [
        f"{prefix}{name} long" for prefix in ("__before_", "total_") for name in names
    ]
    schema = ", ".join(["__range int", *columns])
    return F.broadcast(
        create_local_df(
            subtotals.sparkSession, [(*row, *totals) for row in rows], schema
        )
    )


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: str,
    by: Sequence[str] = (),
    descending: bool = False,
    cuts: Sequence[float] | None = None,
    range_number: Column | None = None,
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``total_<name>`` for each integer amount.

    ``order_by`` must be numeric and unique within each group. Pass ``cuts`` if a cheaper table than ``df`` has a
    similar distribution. If the distribution is known, pass a ``range_number`` that is non-decreasing in ``order_by``.
    """
    if range_number is None:
        bucketed = with_range_number(
            df,
            "__range",
            order_by,
            compute_range_boundaries(df, order_by) if cuts is None else cuts,
        )
    else:
        bucketed = df.withColumn("__range", range_number.cast("int"))
    range_key = -F.col("__range") if descending else F.col("__range")
    # A struct join key makes null groups match and lets the join reuse the window's shuffle.
    bucketed = bucketed.withColumn(
        "__range", F.struct(*by, range_key.alias("__number")) if by else range_key
    )
    subtotals = bucketed.groupBy("__range").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    running_window = (
        Window.partitionBy("__range")
        .orderBy(quoted_col(order_by).desc() if descending else quoted_col(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(_compute_range_offsets(subtotals, list(amounts), by), "__range", "left")
        .withColumns(
            {name: F.col(name) + F.col(f"__before_{name}") for name in amounts}
        )
        .drop("__range", *[f"__before_{name}" for name in amounts])
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: str,
    by: Sequence[str] = (),
    cuts: Sequence[float] | None = None,
    range_number: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by a numeric column that is unique within the group."""
    numbered = with_running_totals(
        df, {name: F.lit(1)}, order_by, by, cuts=cuts, range_number=range_number
    )
    return numbered.drop(f"total_{name}")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str | Column],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, but only up to ``windowGroupLimitThreshold``. For
    larger limits, a salted pass does the same pruning.
    """

    def apply_group_limit(
        input_df: DataFrame, partition_cols: Sequence[str | Column]
    ) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col(rank_col) <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = apply_group_limit(
            df,
            [
                *by,
                F.pmod(
                    F.xxhash64(*map(quoted_col, df.columns)),
                    F.lit(get_shuffle_partitions(spark)),
                ),
            ],
        )
    return apply_group_limit(df, by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Map-side pruning keeps hot keys cheap."""
    descending_order = [quoted_col(name).desc() for name in order_by]
    return top_n_per_group(
        df, list(map(quoted_col, keys)), descending_order, 1, "__place"
    ).drop("__place")


def deduplicate_by_key(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key, assuming its rows are exact duplicates. Twice as fast as ``dropDuplicates`` on wide rows.

    If ``df`` is already partitioned by columns determined by the key, pass them as ``within`` to avoid a shuffle.
    """
    return latest_per_key(df, [*within, key], [key])
