"""Queries that fit, save and refresh preprocessing rules."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.imputation import fit_means, fit_modes
from tabwright.operators.rules import fit_rules_by_type
from tabwright.operators.scaling import fit_scalers
from tabwright.operators.schemas import columns_by_type
from tabwright.operators.summary import Moments, summarize
from tabwright.operators.vocabularies import (
    estimate_categories,
    summarize_name_tokens,
    build_vocabulary_table,
)
from tabwright.plans import refresh
from tabwright.queries.tables import (
    CATEGORICAL_COLUMNS,
    CORE_NUMERIC_COLUMNS,
    CORE_STRING_COLUMNS,
    ID_COLUMNS,
    load_base_month,
    table,
    table_path,
)
from tabwright.runtime import create_scratch_folder, create_local_df
from tabwright.sources.rule_files import RuleFolder

ACTIVITY_CATEGORIES = ["activity_type", "channel", "reason_code", "terminal_code"]


def create_rule_folder(spark: SparkSession) -> RuleFolder:
    return RuleFolder(spark, create_scratch_folder(spark, "rules"))


def save_base_rules(spark: SparkSession, folder: str) -> RuleFolder:
    """Fit all four rule sets on the base month and save them."""
    rule_folder = create_rule_folder(spark)
    rule_folder.save(fit_rules_by_type(load_base_month(spark, folder), ID_COLUMNS))
    return rule_folder


def fit_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save each categorical column's mode, returning it with its frequency and the column's null count."""
    features_df = load_base_month(spark, folder)
    summary = summarize(
        features_df, categorical=columns_by_type(features_df, ID_COLUMNS).categorical
    )
    modes = fit_modes(summary)
    create_rule_folder(spark).save_modes(modes)
    rows = [
        (
            name,
            modes.get(name),
            counts.get(modes.get(name), 0),
            summary.null_counts[name],
        )
        for name, counts in summary.categories.items()
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, mode_value string, mode_count long, null_count long",
    )


def fit_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save each numeric column's mean, returning it with the non-missing and missing value counts."""
    features_df = load_base_month(spark, folder)
    summary = summarize(features_df, columns_by_type(features_df, ID_COLUMNS).numeric)
    create_rule_folder(spark).save_means(fit_means(summary))
    rows = [
        (name, stats.mean, stats.count, summary.row_count - stats.count)
        for name, stats in summary.moments.items()
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, mean_value double, value_count long, missing_count long",
    )


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save each categorical column's 50 most frequent values, returning them with unique indicator names."""
    summary = summarize(load_base_month(spark, folder), categorical=CATEGORICAL_COLUMNS)
    create_rule_folder(spark).save_vocabularies(summary.vocabularies)
    return build_vocabulary_table(spark, summary.categories)


def sanitize_token(spark: SparkSession, folder: str) -> DataFrame:
    """List each sanitized category token with the number of raw values that would collide on its indicator name."""
    return summarize_name_tokens(load_base_month(spark, folder), CATEGORICAL_COLUMNS)


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the mean and sample standard deviation of each numeric column in the wide household table."""
    households_df = table(spark, folder, "household_attributes")
    summary = summarize(
        households_df, columns_by_type(households_df, ID_COLUMNS).numeric
    )
    create_rule_folder(spark).save_scalers(fit_scalers(summary.moments))
    rows = [
        (name, stats.count, stats.mean, stats.stddev)
        for name, stats in summary.moments.items()
    ]
    return create_local_df(
        spark, rows, "column_name string, value_count long, mu double, sigma double"
    )


def rules_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the base month's rules, reload them as a downstream job would, and return them as a table."""
    return save_base_rules(spark, folder).load().as_table(spark)


def refresh_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the core fields' scalers and vocabularies on the base month, then incrementally update them with the next."""
    rules_path = create_rule_folder(spark).path
    for table_name in ("customer_features", "customer_features_next"):
        excluded_columns = set(table(spark, folder, table_name).columns) - {
            *CORE_NUMERIC_COLUMNS,
            *CORE_STRING_COLUMNS,
        }
        summary = refresh.refresh_rules(
            spark,
            table_path(folder, table_name),
            table_name,
            rules_path,
            excluded_columns,
        )
    moments = dict.fromkeys(CORE_NUMERIC_COLUMNS, Moments()) | summary.moments
    rows = [
        (name, 0, None, stats.count, stats.mean, stats.stddev)
        for name, stats in moments.items()
    ]
    for name, counts in summary.categories.items():
        rows += [
            (name, slot, category, count, None, None)
            for slot, (category, count) in enumerate(counts.items(), 1)
        ]
    schema = "column_name string, slot int, category string, value_count long, mu double, sigma double"
    return create_local_df(spark, rows, schema)


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50 most frequent values of each categorical activity column using sketches."""
    activity_df = table(spark, folder, "account_activity")
    estimates_df = build_vocabulary_table(
        spark, estimate_categories(activity_df, ACTIVITY_CATEGORIES)
    )
    return estimates_df.selectExpr(
        "column_name", "slot", "category", "row_count AS estimated_count"
    )
