"""Queries for customer lookups and JSON exports for scoring."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import records
from tabwright.operators.imputation import impute_missing, fit_modes
from tabwright.operators.lookups import rows_of_ids
from tabwright.operators.ordering import deduplicate_by_key, compute_range_boundaries
from tabwright.operators.schemas import columns_by_type
from tabwright.operators.summary import summarize
from tabwright.plans import exports
from tabwright.plans.lookups import answer_ids
from tabwright.queries.rules import create_rule_folder
from tabwright.queries.tables import (
    ID_COLUMNS,
    KEY,
    load_base_core,
    load_base_month,
    load_next_core,
    register_tables,
    table,
    table_path,
)
from tabwright.runtime import create_scratch_folder

CUSTOMER_ACTIVITY_QUERY = (
    f"file:{Path(__file__).resolve().with_name('customer_activity.sql')}"
)


def keyed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return all activity rows for the requested customers as a typed table."""
    return rows_of_ids(
        table(spark, folder, "account_activity"),
        table(spark, folder, "lookup_requests"),
        KEY,
    )


def answer_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested customer's activity as JSON arrays of up to 1,000 records."""
    register_tables(spark, folder, "account_activity")
    return answer_ids(
        spark,
        CUSTOMER_ACTIVITY_QUERY,
        table_path(folder, "lookup_requests"),
        KEY,
        "activity_id",
    )


def rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each activity row to JSON in both the compact scoring format and the full lookup format."""
    return records.rows_to_json(table(spark, folder, "account_activity"), "activity_id")


def scoring_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return a self-describing JSON record and its decoded values for each customer in the next month."""
    customers_df = deduplicate_by_key(load_next_core(spark, folder), KEY)
    return records.from_envelopes(
        records.to_envelopes(customers_df), customers_df.schema
    )


def _fit_base_modes(features_df: DataFrame) -> dict[str, str]:
    return fit_modes(
        summarize(
            features_df,
            categorical=columns_by_type(features_df, ID_COLUMNS).categorical,
        )
    )


def _save_base_modes(spark: SparkSession, folder: str) -> str:
    rule_folder = create_rule_folder(spark)
    rule_folder.save_modes(_fit_base_modes(load_base_month(spark, folder)))
    return rule_folder.path


def first_record(spark: SparkSession, folder: str) -> DataFrame:
    """Export the oldest account as a sample scoring record with categorical columns imputed, and read it back."""
    features_path = table_path(folder, "customer_features")
    output_folder = create_scratch_folder(spark, "sample-record")
    return exports.export_sample_record(
        spark, features_path, _save_base_modes(spark, folder), output_folder, KEY
    )


def export_scoring_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export the next month as JSON scoring records with categorical columns imputed, and read them back."""
    features_path = table_path(folder, "customer_features_next")
    output_folder = create_scratch_folder(spark, "export")
    return exports.export_scoring_records(
        spark, features_path, _save_base_modes(spark, folder), output_folder
    )


def columnar_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the base month's categorical columns and build columnar JSON payloads of 1,000 customers in key order."""
    features_df = load_base_core(spark, folder)
    imputed_df = impute_missing(features_df, _fit_base_modes(features_df))
    return records.to_columnar_payloads(
        imputed_df,
        KEY,
        cuts=compute_range_boundaries(features_df, KEY),
        drop_copies=True,
    )
