"""Queries for data profiling, month-over-month dataset and vocabulary drift, and training-serving skew."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import profiling, vocabularies
from tabwright.operators.summary import summarize
from tabwright.plans import comparison
from tabwright.queries.tables import (
    CORE_FIELDS,
    CORE_STRING_COLUMNS,
    ID_COLUMNS,
    KEY,
    NODE,
    load_base_core,
    load_base_month,
    load_next_core,
    load_next_month,
    register_tables,
    table,
    table_path,
)
from tabwright.runtime import create_scratch_folder
from tabwright.sources.intake import get_valid_rows
from tabwright.sources.json_records import parse_records
from tabwright.sources.reports import read_report_profiles
from tabwright.sources.tables import read_stored_query

MONTHLY_ACTIVITY_QUERY = (
    f"file:{Path(__file__).resolve().with_name('monthly_activity.sql')}"
)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five summary statistics for each numeric column and frequent category in the activity table."""
    activity_df = table(spark, folder, "account_activity")
    return profiling.with_prefix(
        profiling.profile(activity_df, exclude=["activity_id", KEY, "agent_note"]),
        "value",
    )


def _compare_snapshots(
    spark: SparkSession, folder: str, report_folder: str
) -> DataFrame:
    register_tables(spark, folder, "customer_features", "customer_features_next")
    return comparison.compare_datasets(
        spark,
        control_sql="SELECT * FROM customer_features",
        test_sql="SELECT * FROM customer_features_next",
        report_folder=report_folder,
        drop=[KEY],
    )


def compare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the next month's profile with the base month's and publish the result as a report."""
    return _compare_snapshots(spark, folder, create_scratch_folder(spark, "report"))


def published_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the comparison report and read both months' profiles back from its CSV files."""
    report_folder = create_scratch_folder(spark, "report")
    _compare_snapshots(spark, folder, report_folder)
    return read_report_profiles(spark, report_folder)


def compare_by_node(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both months' numeric profiles per network node to help locate a broken or drifting feed."""
    return profiling.compare_groups(
        load_base_month(spark, folder),
        load_next_month(spark, folder),
        [NODE],
        exclude=[KEY],
    )


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stored query that aggregates three activity features per customer and month."""
    return comparison.load_sql_dataset(
        spark, MONTHLY_ACTIVITY_QUERY, [table_path(folder, "account_activity")]
    )


def compare_activity_months(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month's customer activity profile with the previous month's."""
    register_tables(spark, folder, "account_activity")
    dataset_sql = read_stored_query(spark, MONTHLY_ACTIVITY_QUERY)
    return comparison.compare_monthly_dataset(spark, dataset_sql, "month", drop=[KEY])


def compare_serving_to_training(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the profile of the valid scoring records with that of the training data."""
    records_df = (
        table(spark, folder, "scoring_records").select("record_id", "vals").distinct()
    )
    return profiling.compare(
        load_base_core(spark, folder),
        get_valid_rows(parse_records(records_df, CORE_FIELDS, KEY)),
        ID_COLUMNS,
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the next month's values that the base vocabularies cover and those that encode as all zeros."""
    base_df = load_base_core(spark, folder)
    base_vocabularies = summarize(base_df, categorical=CORE_STRING_COLUMNS).vocabularies
    return vocabularies.compute_vocabulary_coverage(
        base_df, load_next_core(spark, folder), base_vocabularies, CORE_STRING_COLUMNS
    )


def compare_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Report which indicators would be added, dropped or moved if the encoder were refitted on the next month."""
    return vocabularies.compare_vocabularies(
        load_base_core(spark, folder),
        load_next_core(spark, folder),
        CORE_STRING_COLUMNS,
    )
