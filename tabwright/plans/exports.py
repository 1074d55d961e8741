"""Export rows as JSON for scoring, imputing missing categorical values with the saved modes."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.imputation import impute_missing
from tabwright.operators.records import get_first_record
from tabwright.operators.schemas import columns_by_type
from tabwright.sources.json_records import (
    read_export,
    read_sample_record,
    write_export,
    write_sample_record,
)
from tabwright.sources.rule_files import RuleFolder


def _load_with_imputed_categories(
    spark: SparkSession, input_path: str, rule_folder: str
) -> DataFrame:
    df = spark.read.parquet(input_path)
    return impute_missing(
        df, RuleFolder(spark, rule_folder).load_modes(), columns_by_type(df).categorical
    )


def export_scoring_records(
    spark: SparkSession, input_path: str, rule_folder: str, output_folder: str
) -> DataFrame:
    """Export a Parquet table as JSON records along with its schema, then read back and return the export."""
    write_export(
        _load_with_imputed_categories(spark, input_path, rule_folder), output_folder
    )
    return read_export(spark, output_folder)


def export_sample_record(
    spark: SparkSession, input_path: str, rule_folder: str, output_folder: str, key: str
) -> DataFrame:
    """Export the row with the smallest key as a sample payload for scorer developers, then read back and return it."""
    write_sample_record(
        get_first_record(
            _load_with_imputed_categories(spark, input_path, rule_folder), key
        ),
        output_folder,
    )
    return read_sample_record(spark, output_folder)
