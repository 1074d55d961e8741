"""Dataset profiling (count, mean, standard deviation, minimum, maximum) and profile comparison."""

from collections.abc import Collection, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted_col
from tabwright.operators.schemas import align_schemas, columns_by_type
from tabwright.operators.summary import (
    STATISTICS,
    TOP_CATEGORIES,
    Moments,
    TableSummary,
    compute_numeric_stats,
    summarize,
    summarize_with_vocabularies,
)
from tabwright.runtime import create_local_df

CONTROL = "ctl"
TEST = "test"
FEATURE_KEYS = ("column_name", "slot", "category")
PROFILE_SCHEMA = "column_name string, slot int, category string, count long, mean double, stddev double, min double, max double"


def with_prefix(profile: DataFrame, prefix: str) -> DataFrame:
    """Rename the summary statistic columns to ``<prefix>_<statistic>``."""
    return profile.withColumnsRenamed({name: f"{prefix}_{name}" for name in STATISTICS})


def _build_profile_table(spark: SparkSession, summary: TableSummary) -> DataFrame:
    rows = [
        (name, 0, None, *astuple(moments)) for name, moments in summary.moments.items()
    ]
    rows += [
        (name, slot, category, *astuple(Moments.of_indicator(count, summary.row_count)))
        for name, counts in summary.categories.items()
        for slot, (category, count) in enumerate(counts.items(), 1)
    ]
    return create_local_df(spark, rows, PROFILE_SCHEMA)


def profile(
    df: DataFrame, exclude: Collection[str] = (), max_categories: int = TOP_CATEGORIES
) -> DataFrame:
    """Compute summary statistics for each numeric column (slot 0) and each frequent category's indicator.

    Indicator statistics are derived from category counts, so indicator columns are never materialized.
    """
    return _build_profile_table(
        df.sparkSession, summarize(df, *columns_by_type(df, exclude), max_categories)
    )


def join_profiles(
    control: DataFrame, test: DataFrame, on: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two profiles into ``ctl_`` and ``test_`` columns. The join is null-safe; a missing side has count 0."""

    def prepare_for_join(df: DataFrame, prefix: str) -> DataFrame:
        return (
            with_prefix(df, prefix)
            .withColumn("__key", F.struct(*map(quoted_col, on)))
            .drop(*on)
        )

    joined = prepare_for_join(control, CONTROL).join(
        prepare_for_join(test, TEST), "__key", how
    )
    return (
        joined.select("__key.*", "*")
        .drop("__key")
        .fillna(0, [f"{CONTROL}_count", f"{TEST}_count"])
    )


def extract_profile(comparison: DataFrame, side: str) -> DataFrame:
    """Extract the ``CONTROL`` or ``TEST`` profile from a comparison."""
    return comparison.select(
        *FEATURE_KEYS, *[F.col(f"{side}_{name}").alias(name) for name in STATISTICS]
    )


def compare(
    control: DataFrame,
    test: DataFrame,
    exclude: Collection[str] = (),
    max_categories: int = TOP_CATEGORIES,
) -> DataFrame:
    """Profile the compatible columns of both datasets using the control's vocabularies, scanning each once."""
    spark = control.sparkSession
    aligned = align_schemas(control, test)
    numeric, categorical = columns_by_type(aligned.control, exclude)
    control_summary = summarize(aligned.control, numeric, categorical, max_categories)
    test_summary = summarize_with_vocabularies(
        aligned.test, numeric, control_summary.vocabularies
    )
    return join_profiles(
        _build_profile_table(spark, control_summary),
        _build_profile_table(spark, test_summary),
        FEATURE_KEYS,
        "left",
    )


def compare_groups(
    control: DataFrame,
    test: DataFrame,
    by: Sequence[str],
    exclude: Collection[str] = (),
) -> DataFrame:
    """Compare the shared numeric columns for every group present in either dataset."""
    numeric = columns_by_type(
        align_schemas(control, test).control, {*exclude, *by}
    ).numeric
    profiles = [compute_numeric_stats(df, numeric, by) for df in (control, test)]
    return join_profiles(*profiles, [*by, "column_name"])


def compare_months(
    df: DataFrame, date_col: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Compare numeric columns month over month, for consecutive calendar months that both have rows.

    ``date_col`` is a date or timestamp column. Each month is profiled once and used as both test and control.
    """
    numeric = columns_by_type(df, exclude).numeric
    profiles = compute_numeric_stats(
        df.withColumn("test_month", F.trunc(quoted_col(date_col), "month")),
        numeric,
        ["test_month"],
    )
    previous_profiles = profiles.withColumn("test_month", F.add_months("test_month", 1))
    comparison = join_profiles(
        previous_profiles, profiles, ["test_month", "column_name"], "inner"
    )
    return comparison.withColumn("test_month", F.date_format("test_month", "yyyy-MM"))
