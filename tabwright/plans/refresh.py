"""Refresh preprocessing rules incrementally each month without rescanning historical data.

The overall top categories cannot be derived from each month's top categories, so full column statistics (every
category's count and every numeric column's moments) are stored per month as a Parquet table alongside the rules.
``tallies.json`` lists the included months and their schemas, and records whether scalers use imputed or raw values.
"""

import logging
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType, StructType

from tabwright.functions.columns import is_numeric
from tabwright.operators.rules import PreprocessingRules, fit_rules_from_summary
from tabwright.operators.scaling import fit_scalers
from tabwright.operators.schemas import columns_by_type
from tabwright.operators.summary import (
    STATISTICS,
    Moments,
    TableSummary,
    rank_categories,
    compute_column_stats,
)
from tabwright.sources import files
from tabwright.sources.rule_files import RuleFolder

log = logging.getLogger(__name__)

MONTH_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


class MissingColumnStatsError(ValueError):
    """Raised when a folder has rules but not the column statistics they were fitted from."""


@dataclass(frozen=True)
class _RefreshHistory:
    """The schema of each month's summarized columns, oldest first, and whether scalers are fitted on imputed values."""

    months: dict[str, dict]
    scales_filled_values: bool

    def column_types(self) -> dict[str, DataType]:
        """Resolve each column's type across all months, omitting columns that mix numeric and string types."""
        observed_types: dict[str, set[DataType]] = {}
        for schema in self.months.values():
            for field in StructType.fromJson(schema):
                observed_types.setdefault(field.name, set()).add(field.dataType)
        types = {}
        for name, dtypes in observed_types.items():
            if len(dtypes) == 1:
                (types[name],) = dtypes
            elif all(map(is_numeric, dtypes)):
                types[name] = (
                    LongType()
                    if all(isinstance(dtype, IntegralType) for dtype in dtypes)
                    else DoubleType()
                )
            else:
                log.warning(
                    "%s is numeric in some months and text in others; it gets no rules",
                    name,
                )
        return types


def _merge_monthly_stats(
    stats_df: DataFrame, types: dict[str, DataType]
) -> TableSummary:
    """Merge the monthly statistics for the given columns, preserving column order."""
    moments = {name: Moments() for name, dtype in types.items() if is_numeric(dtype)}
    categories = {name: {} for name in types if name not in moments}
    null_counts = dict.fromkeys(categories, 0)
    row_counts = dict.fromkeys(moments, 0)
    categorical_df = stats_df.filter(F.col("column_name").isin(list(categories)))
    counts_df = categorical_df.groupBy("column_name", "category").agg(
        F.sum("row_count").alias("row_count")
    )
    numeric_df = stats_df.filter(F.col("column_name").isin(list(moments)))
    rows = (
        rank_categories(counts_df)
        .unionByName(numeric_df, allowMissingColumns=True)
        .collect()
    )
    for row in sorted(rows, key=lambda row: (row.month or "", row.slot or 0)):
        if row.column_name in moments:
            moments[row.column_name] += Moments(*(row[name] for name in STATISTICS))
            row_counts[row.column_name] += row.row_count
        elif row.category is None:
            null_counts[row.column_name] = row.row_count
        else:
            categories[row.column_name][row.category] = row.row_count
    return TableSummary(
        max(row_counts.values(), default=0), moments, categories, null_counts
    )


def _add_month(
    df: DataFrame,
    month: str,
    rule_folder: str,
    exclude: Collection[str],
    history: _RefreshHistory,
) -> tuple[PreprocessingRules, TableSummary]:
    if not MONTH_NAME.fullmatch(month):
        raise ValueError(
            f"name the month with letters, digits, '-' and '_', not {month!r}"
        )
    spark, (numeric, categorical) = df.sparkSession, columns_by_type(df, exclude)
    month_stats_df = compute_column_stats(df, numeric, categorical)
    month_stats_df.write.parquet(
        f"{rule_folder}/tallies/month={month}", mode="overwrite"
    )
    schema = StructType([df.schema[name] for name in [*numeric, *categorical]])
    history = replace(history, months=history.months | {month: schema.jsonValue()})
    files.write_json(spark, f"{rule_folder}/tallies.json", asdict(history))

    all_stats_df = spark.read.schema(
        f"{month_stats_df.schema.toDDL()}, month string"
    ).parquet(f"{rule_folder}/tallies")
    types = history.column_types()
    summary = _merge_monthly_stats(
        all_stats_df.filter(F.col("month").isin(list(history.months))), types
    )
    rules = fit_rules_from_summary(summary, types)
    if not history.scales_filled_values:
        rules = replace(rules, scalers=fit_scalers(summary.moments))
    RuleFolder(spark, rule_folder).save(rules)
    return rules, summary


def initialize_rules(
    df: DataFrame, month: str, rule_folder: str, exclude: Collection[str] = ()
) -> PreprocessingRules:
    """Fit rules by column type and save them with the statistics a refresh needs, resetting the folder's history."""
    return _add_month(
        df, month, rule_folder, exclude, _RefreshHistory({}, scales_filled_values=True)
    )[0]


def refresh_rules(
    spark: SparkSession,
    input_path: str,
    month: str,
    rule_folder: str,
    exclude: Collection[str] = (),
) -> TableSummary:
    """Update the saved rules with one month's Parquet table. Equivalent to a full refit on all months so far.

    Reprocessing a month overwrites its statistics. Columns keep their first-seen order. The folder's scaler mode is
    preserved: imputed values if it was initialized by a fit, raw values if it was initialized by a refresh. A folder
    with rules but no statistics raises ``MissingColumnStatsError``, because its earlier months would be lost.
    """
    try:
        history = _RefreshHistory(
            **files.read_json(spark, f"{rule_folder}/tallies.json")
        )
    except FileNotFoundError:
        if files.glob_names(spark, f"{rule_folder}/*.json"):
            raise MissingColumnStatsError(
                f"{rule_folder} has rules without tallies; fit them again first"
            ) from None
        history = _RefreshHistory({}, scales_filled_values=False)
    return _add_month(
        spark.read.parquet(input_path), month, rule_folder, exclude, history
    )[1]
