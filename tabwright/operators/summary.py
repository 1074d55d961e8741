"""Single-pass column statistics for fitting preprocessing rules and building profiles.

Each row is unpivoted into one row per column, and a single aggregation computes category counts and numeric
statistics. The plan is the same for five columns or five hundred: one scan, map-side pre-aggregation, and a result of
at most ``top + 1`` rows per column. A small, all-numeric set of columns is aggregated in wide format without grouping.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifier, string_array_literal
from tabwright.operators.ordering import top_n_per_group

TOP_CATEGORIES = 50
STATISTICS = ("count", "mean", "stddev", "min", "max")

# Above this limit, the aggregates no longer fit in a single codegen method, and unpivoting is faster.
MAX_WIDE_AGG_COLUMNS = 20


@dataclass(frozen=True)
class Moments:
    """Count, mean, sample standard deviation, min and max. Adding two instances gives the combined statistics."""

    count: int = 0
    mean: float | None = None
    stddev: float | None = None
    min: float | None = None
    max: float | None = None

    @classmethod
    def of_copies(cls, value: float, count: int) -> "Moments":
        return (
            cls(count, value, 0.0 if count > 1 else None, value, value)
            if count
            else cls()
        )

    @classmethod
    def of_indicator(cls, positive_count: int, row_count: int) -> "Moments":
        return cls.of_copies(0.0, row_count - positive_count) + cls.of_copies(
            1.0, positive_count
        )

    def _squared_deviations(self) -> float:
        return self.stddev * self.stddev * (self.count - 1) if self.stddev else 0.0

    def __add__(self, other: "Moments") -> "Moments":
        """Merge with the pairwise update of Chan, Golub and LeVeque (1979), numerically stable for large means."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = delta * delta * (self.count * other.count / count)
        stddev = math.sqrt(
            (self._squared_deviations() + other._squared_deviations() + correction)
            / (count - 1)
        )
        mean = self.mean + delta * (other.count / count)
        return Moments(
            count, mean, stddev, min(self.min, other.min), max(self.max, other.max)
        )


@dataclass(frozen=True)
class TableSummary:
    """Moments for numeric columns, and null counts and top categories for categorical columns.

    ``categories`` maps each column to its categories (as strings) and their row counts, most frequent first.
    """

    row_count: int
    moments: dict[str, Moments]
    categories: dict[str, dict[str, int]]
    null_counts: dict[str, int]

    @property
    def vocabularies(self) -> dict[str, list[str]]:
        return {
            name: list(counts) for name, counts in self.categories.items() if counts
        }


def _statistic_exprs() -> list[Column]:
    """Build the ``STATISTICS`` aggregates for the ``number`` column.

    Constant values are special-cased to avoid floating-point error in the mean and standard deviation.
    """
    is_constant = "min(number) = max(number)"
    return [
        F.expr("count(number) AS count"),
        F.expr(f"if({is_constant}, min(number), avg(number)) AS mean"),
        F.expr(
            f"if(count(number) < 2, null, if({is_constant}, 0D, stddev_samp(number))) AS stddev"
        ),
        F.expr("min(number) AS min"),
        F.expr("max(number) AS max"),
    ]


def _numeric_expr(name: str) -> str:
    return f"nanvl(double({quote_identifier(name)}), null)"


def _string_expr(name: str) -> str:
    return f"string({quote_identifier(name)})"


def _unpivot(
    df: DataFrame,
    exprs: Sequence[str],
    value_col: str,
    value_type: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per value, tagged with its column index, which is cheaper to shuffle than a column name."""
    array_expr = (
        f"array({', '.join(exprs)})"
        if exprs
        else f"cast(array() AS array<{value_type}>)"
    )
    return df.selectExpr(
        *map(quote_identifier, id_cols),
        f"posexplode({array_expr}) AS (column_no, {value_col})",
    )


def with_column_name(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index with the corresponding ``column_name``."""
    name_expr = F.expr(f"{string_array_literal(names)}[column_no]")
    return df.withColumn("column_no", name_expr).withColumnRenamed(
        "column_no", "column_name"
    )


def unpivot_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``column_no`` and ``category`` (cast to string)."""
    return _unpivot(df, [_string_expr(name) for name in columns], "category", "string")


def compute_numeric_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``STATISTICS`` per group and ``column_name``, ignoring null and NaN. Supports streaming DataFrames."""
    unpivoted_df = _unpivot(
        df, [_numeric_expr(name) for name in columns], "number", "double", by
    )
    return with_column_name(
        unpivoted_df.groupBy(*map(quote_identifier, by), "column_no").agg(
            *_statistic_exprs()
        ),
        columns,
    )


def rank_categories(
    counts_df: DataFrame, top: int = TOP_CATEGORIES, by: Sequence[str] = ()
) -> DataFrame:
    """Keep each column's most frequent categories and number them in ``slot``; ties go to the smaller text.

    A row for null takes no slot from the others and is kept as well.
    """
    group_cols = [*by, "column_name", F.col("category").isNull()]
    return top_n_per_group(
        counts_df, group_cols, [F.desc("row_count"), F.asc("category")], top, "slot"
    )


def compute_column_stats(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return one row per category of each categorical column, and one stats row (null category) per numeric column."""
    exprs = [
        f"named_struct('category', string(null), 'number', {_numeric_expr(name)})"
        for name in numeric
    ]
    exprs += [
        f"named_struct('category', {_string_expr(name)}, 'number', double(null))"
        for name in categorical
    ]
    stats_df = (
        _unpivot(df, exprs, "cell", "struct<category: string, number: double>")
        .select("column_no", "cell.*")
        .groupBy("column_no", "category")
        .agg(F.count("*").alias("row_count"), *_statistic_exprs())
    )
    return with_column_name(stats_df, [*numeric, *categorical])


def _summarize_wide(df: DataFrame, numeric: Sequence[str]) -> TableSummary:
    numeric_df = df.selectExpr(
        *[
            f"{_numeric_expr(name)} AS number_{index}"
            for index, name in enumerate(numeric)
        ]
    )
    agg_funcs = ("count", "avg", "stddev_samp", "min", "max")
    agg_exprs = [
        f"struct({', '.join(f'{func}({name})' for func in agg_funcs)})"
        for name in numeric_df.columns
    ]
    row_count, *column_stats = numeric_df.selectExpr("count(*)", *agg_exprs).first()
    moments = [Moments(*values) for values in column_stats]
    corrected = [
        Moments.of_copies(stats.min, stats.count) if stats.min == stats.max else stats
        for stats in moments
    ]
    return TableSummary(row_count, dict(zip(numeric, corrected)), {}, {})


def summarize(
    df: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    top: int = TOP_CATEGORIES,
) -> TableSummary:
    """Summarize the given columns with a single action."""
    if not categorical and 0 < len(numeric) <= MAX_WIDE_AGG_COLUMNS:
        return _summarize_wide(df, numeric)
    moments = dict.fromkeys(numeric, Moments())
    categories = {name: {} for name in categorical}
    null_counts = dict.fromkeys(categorical, 0)
    row_count = 0
    # The row count comes from any numeric column; fall back to a constant column if there are none.
    numeric_cols = list(numeric) or ["__one"]
    ranked_df = rank_categories(
        compute_column_stats(
            df.withColumn("__one", F.lit(1)), numeric_cols, categorical
        ),
        top,
    )
    for row in sorted(ranked_df.collect(), key=lambda row: row.slot):
        if row.category is not None:
            categories[row.column_name][row.category] = row.row_count
        elif row.column_name in null_counts:
            null_counts[row.column_name] = row.row_count
        else:
            row_count = row.row_count
            if row.column_name in moments:
                moments[row.column_name] = Moments(*(row[name] for name in STATISTICS))
    return TableSummary(row_count, moments, categories, null_counts)


def summarize_with_vocabularies(
    df: DataFrame, numeric: Sequence[str], vocabularies: Mapping[str, Sequence[str]]
) -> TableSummary:
    """Summarize using fixed vocabularies, preserving their order.

    Out-of-vocabulary values are counted as null and are never shuffled.
    """
    masked_cols = {
        name: F.expr(
            f"if(array_contains({string_array_literal(categories)}, {_string_expr(name)}), {quote_identifier(name)}, null)"
        )
        for name, categories in vocabularies.items()
    }
    max_vocabulary_size = max(map(len, vocabularies.values()), default=1)
    summary = summarize(
        df.withColumns(masked_cols), numeric, list(vocabularies), max_vocabulary_size
    )
    categories = {
        name: {
            category: summary.categories[name].get(category, 0)
            for category in vocabulary
        }
        for name, vocabulary in vocabularies.items()
    }
    return TableSummary(
        summary.row_count, summary.moments, categories, summary.null_counts
    )
