"""Vocabulary tables, month-over-month vocabulary drift, and top-k estimation for high-cardinality columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.naming import build_indicator_names, sanitize_category_column
from tabwright.operators.summary import (
    TOP_CATEGORIES,
    unpivot_categories,
    rank_categories,
    with_column_name,
)
from tabwright.runtime import create_local_df

# A frequent-items sketch of this size has a count error of at most 0.0003 times the row count.
SKETCH_ITEMS = 10_000
SKETCH_MERGE_GROUPS = 256


def build_vocabulary_table(
    spark: SparkSession, categories: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Return one row per vocabulary entry, with its rank, row count and indicator name."""
    indicator_names = build_indicator_names(
        {column: list(counts) for column, counts in categories.items()}
    )
    rows = [
        (column, rank, category, counts[category], name)
        for column, counts in categories.items()
        for rank, (category, name) in enumerate(zip(counts, indicator_names[column]), 1)
    ]
    schema = "column_name string, slot int, category string, row_count long, indicator_name string"
    return create_local_df(spark, rows, schema)


def summarize_name_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the number of ``spellings``, row count and first spelling per column and sanitized, lowercase ``token``.

    Multiple spellings of a token are usually variants of the same category, yet each uses a vocabulary slot.
    """
    tokens_df = (
        unpivot_categories(df, columns)
        .filter("category IS NOT NULL")
        .groupBy("column_no", "category")
        .agg(F.count("*").alias("row_count"))
        .groupBy(
            "column_no",
            F.lower(sanitize_category_column(F.col("category"))).alias("token"),
        )
        .agg(
            F.count("*").alias("spellings"),
            F.sum("row_count").alias("row_count"),
            F.min("category").alias("first_spelling"),
        )
    )
    return with_column_name(tokens_df, columns)


def _count_old_and_new(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``old_count`` and ``new_count`` for each value in either table with one aggregation instead of a join."""
    old_values_df = unpivot_categories(old_df, columns).withColumn(
        "is_new", F.lit(False)
    )
    new_values_df = unpivot_categories(new_df, columns).withColumn(
        "is_new", F.lit(True)
    )
    counts_df = (
        old_values_df.unionByName(new_values_df)
        .groupBy("column_no", "category")
        .agg(
            F.expr("count_if(NOT is_new) AS old_count"),
            F.expr("count_if(is_new) AS new_count"),
        )
    )
    return with_column_name(counts_df, columns)


def compare_vocabularies(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    top: int = TOP_CATEGORIES,
) -> DataFrame:
    """Classify how a refit would affect each category: ``same``, ``moved``, ``added`` or ``dropped``."""
    candidates_df = (
        _count_old_and_new(old_df, new_df, columns)
        .selectExpr(
            "*", "stack(2, false, old_count, true, new_count) AS (is_new, row_count)"
        )
        .filter("category IS NOT NULL AND row_count > 0")
    )
    return (
        rank_categories(candidates_df, top, by=["is_new"])
        .groupBy("column_name", "category")
        .agg(
            F.expr("max(if(is_new, null, slot)) AS old_slot"),
            F.expr("max(if(is_new, slot, null)) AS new_slot"),
            F.max("old_count").alias("old_count"),
            F.max("new_count").alias("new_count"),
        )
        .withColumn(
            "change_kind",
            F.when(F.col("old_slot").isNull(), "added")
            .when(F.col("new_slot").isNull(), "dropped")
            .when(F.col("old_slot") == F.col("new_slot"), "same")
            .otherwise("moved"),
        )
    )


def compute_vocabulary_coverage(
    old_df: DataFrame,
    new_df: DataFrame,
    vocabularies: Mapping[str, Sequence[str]],
    columns: Sequence[str],
) -> DataFrame:
    """Measure, per column, how well the vocabularies fitted on ``old_df`` cover the rows of ``new_df``.

    A non-null value is either encoded, rare (in ``old_df`` but out of vocabulary) or unseen (not in ``old_df``).
    """
    vocabularies_df = create_local_df(
        old_df.sparkSession,
        [(name, list(vocabularies.get(name, []))) for name in columns],
        "column_name string, vocabulary array<string>",
    )
    conditions = {
        "null_rows": "category IS NULL",
        "encoded_rows": "array_contains(vocabulary, category)",
        "rare_rows": "NOT array_contains(vocabulary, category) AND old_count > 0",
        "unseen_rows": "category IS NOT NULL AND old_count = 0",
    }
    return (
        _count_old_and_new(old_df, new_df, columns)
        .join(F.broadcast(vocabularies_df), "column_name")
        # Add a placeholder row with null counts so each column appears even if both tables are empty.
        .unionByName(vocabularies_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *[
                F.expr(f"nvl(sum(new_count) FILTER (WHERE {cond}), 0) AS {name}")
                for name, cond in conditions.items()
            ],
            F.expr(f"count_if({conditions['unseen_rows']}) AS unseen_values"),
        )
    )


def _sample_distinct_values(df: DataFrame, column: str, min_values: int) -> list[str]:
    """Sample at least ``min_values`` distinct values from a high-cardinality column. The first rows usually suffice."""
    values_df = unpivot_categories(df, [column]).select("category").dropna()
    seen = {value for (value,) in values_df.take(SKETCH_ITEMS)}
    if len(seen) < min_values:
        buckets_df = values_df.groupBy(
            F.pmod(F.hash("category"), F.lit(2 * min_values))
        ).agg(F.min("category"))
        seen |= {value for _, value in buckets_df.collect()}
    return sorted(seen)


def estimate_categories(
    df: DataFrame, columns: Sequence[str], top: int = TOP_CATEGORIES
) -> dict[str, dict[str, int]]:
    """Estimate each column's most frequent values and their counts, shuffling fixed-size sketches instead of values.

    Sketches are merged in two stages so that no task receives one from every other task. A sketch reports only values
    whose counts exceed its error bound. If a column is too uniform to yield ``top`` such values, the rest are equally
    rare within that bound, so the remaining slots are padded with arbitrary observed values, each with a count of 1.
    """
    estimate_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {SKETCH_ITEMS}), {SKETCH_ITEMS})"
    ranked_expr = f"array_sort(transform({estimate_expr}, entry -> struct(-entry.count AS negated, entry.item)))"
    estimates = (
        unpivot_categories(df, columns)
        .filter("category IS NOT NULL")
        .groupBy(
            "column_no",
            (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group"),
        )
        .agg(
            F.expr(f"approx_top_k_accumulate(category, {SKETCH_ITEMS}) AS sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("column_no")
        .agg(
            F.expr(f"slice({ranked_expr}, 1, {top}) AS leaders"),
            F.sum("rows").alias("rows"),
        )
        .collect()
    )
    categories = {name: {} for name in columns}
    for column_no, top_items, row_count in estimates:
        name, counts = columns[column_no], {
            category: -negated_count for negated_count, category in top_items
        }
        if len(counts) < top and sum(counts.values()) != row_count:
            counts = dict.fromkeys(_sample_distinct_values(df, name, top), 1) | counts
        categories[name] = dict(
            sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:top]
        )
    return categories
