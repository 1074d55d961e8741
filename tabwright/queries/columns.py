"""Queries for column classification, schema alignment and target joins."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import schemas
from tabwright.operators import targets as outcomes
from tabwright.plans.comparison import align_tables
from tabwright.queries.tables import (
    ID_COLUMNS,
    KEY,
    load_base_month,
    table,
    table_path,
    load_targets,
)
from tabwright.runtime import run_concurrently, create_scratch_folder, create_local_df
from tabwright.sources.rule_files import RuleFolder


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the columns of both feature tables and save each table's numeric and categorical column lists."""
    scratch_folder = create_scratch_folder(spark, "column-lists")

    def classify_table(table_name: str) -> list[tuple]:
        columns = schemas.classify_columns(table(spark, folder, table_name), ID_COLUMNS)
        column_lists = [
            [column.column_name for column in columns if column.kind == kind]
            for kind in ("numeric", "categorical")
        ]
        RuleFolder(spark, f"{scratch_folder}/{table_name}").save_columns(*column_lists)
        return [(table_name, *column) for column in columns]

    rows_per_table = run_concurrently(
        spark, classify_table, ["customer_features", "household_attributes"]
    )
    schema = "table_name string, column_name string, column_no int, data_type string, present_count long, kind string"
    return create_local_df(
        spark, [row for rows in rows_per_table for row in rows], schema
    )


def align_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Compare column presence and types between the two months. ``align_tables`` also outputs both aligned tables."""
    return align_tables(
        spark,
        table_path(folder, "customer_features"),
        table_path(folder, "customer_features_next"),
    )


def attach_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Left join targets to the base month, labelling customers without a target as negative."""
    return outcomes.attach_targets(
        load_base_month(spark, folder), load_targets(spark, folder), KEY
    )


def audit_target_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers with duplicate join keys, conflicting labels, or targets with no matching feature row."""
    return outcomes.audit_target_keys(
        load_base_month(spark, folder), load_targets(spark, folder), KEY
    )
