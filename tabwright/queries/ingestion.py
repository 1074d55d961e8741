"""Queries that ingest raw CSV lines and JSON records into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.ingestion import ingest_csv, ingest_records
from tabwright.queries.tables import CORE_FIELDS, KEY, table, table_path
from tabwright.runtime import create_scratch_folder
from tabwright.sources import files
from tabwright.sources.csv_lines import infer_types
from tabwright.sources.intake import STATUS


def ingest_feature_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV data line with its validation status and, if valid, its typed core fields."""
    lines_path = table_path(folder, "feature_csv_lines")
    result = ingest_csv(
        spark,
        lines_path,
        f"{create_scratch_folder(spark, 'csv')}/intake",
        KEY,
        CORE_FIELDS,
        archived=True,
    )
    return result.data_rows().selectExpr(
        "file_name", "line_no", f"{STATUS} AS status", *CORE_FIELDS.names
    )


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV column's type, showing where non-numeric values force a numeric column to string."""
    return infer_types(table(spark, folder, "feature_csv_lines"))


def read_scoring_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated scoring records with their status and, if they match the saved schema, typed core fields."""
    scratch_folder = create_scratch_folder(spark, "records")
    files.write_schema(spark, f"{scratch_folder}/schema.json", CORE_FIELDS)
    result = ingest_records(
        spark,
        table_path(folder, "scoring_records"),
        f"{scratch_folder}/schema.json",
        f"{scratch_folder}/intake",
        KEY,
    )
    return result.data_rows().selectExpr(
        "record_id", f"{STATUS} AS status", *CORE_FIELDS.names
    )
