"""Streaming queries. Each runs a job over all available input and returns the output that the job wrote."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.json_text import MICROSECOND_TIMESTAMPS
from tabwright.models.training import TrainingOptions
from tabwright.operators.profiling import CONTROL, TEST
from tabwright.operators.summary import STATISTICS
from tabwright.queries.rules import save_base_rules
from tabwright.queries.tables import (
    CORE_FIELDS,
    CORE_NUMERIC_COLUMNS,
    KEY,
    TABLE_SCHEMAS,
    load_base_core,
    load_churn_labels,
    register_tables,
    write_labelled_customers,
    table_path,
)
from tabwright.queries.training import SETTINGS, save_churn_package
from tabwright.queries.views import scaled_view
from tabwright.runtime import create_scratch_folder
from tabwright.sources import files
from tabwright.streaming import lookups, monitors, records
from tabwright.streaming.runner import StreamFolder, read_appended, read_parquet_stream

ACTIVITY_TOTALS_QUERY = (
    f"file:{Path(__file__).resolve().with_name('activity_totals.sql')}"
)
RESPONSE_SCHEMA = """
    request_id bigint, customer_key bigint, status string,
    activity_count bigint, amount_total decimal(22,2), last_occurred_at timestamp_ntz
"""


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    # The file stream source requires a directory or a glob. Using a glob also supports single-file tables.
    return read_parquet_stream(
        spark, table_path(data_dir, f"{{{table_name}}}"), TABLE_SCHEMAS[table_name]
    )


def _create_stream_folder(spark: SparkSession) -> StreamFolder:
    return StreamFolder(create_scratch_folder(spark, "stream"))


def _save_core_schema(spark: SparkSession, stream_folder: StreamFolder) -> str:
    path = f"{stream_folder.path}/record_schema.json"
    files.write_schema(spark, path, CORE_FIELDS)
    return path


def stream_apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base month's saved preprocessing rules to the valid, deduplicated scoring records."""
    stream_folder = _create_stream_folder(spark)
    saved_rules = save_base_rules(spark, data_dir)
    records_df = _read_table_stream(spark, data_dir, "scoring_records")
    records.start_preparing(
        records_df,
        _save_core_schema(spark, stream_folder),
        saved_rules.path,
        stream_folder,
        KEY,
    ).awaitTermination()
    return scaled_view(
        read_appended(spark, stream_folder.output),
        saved_rules.load(),
        ["record_id", *CORE_FIELDS.names],
        CORE_NUMERIC_COLUMNS,
    )


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid record with a saved churn model package fitted on all customers."""
    stream_folder = _create_stream_folder(spark)
    customers_path = write_labelled_customers(spark, data_dir, CORE_FIELDS.names)
    package = save_churn_package(
        spark, customers_path, TrainingOptions.single_fit(SETTINGS, holdout_fraction=0)
    )
    records.start_scoring(
        _read_table_stream(spark, data_dir, "scoring_records"),
        package.path,
        stream_folder,
    ).awaitTermination()
    return read_appended(spark, stream_folder.output)


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid scoring record for each customer."""
    stream_folder = _create_stream_folder(spark)
    records_df = _read_table_stream(spark, data_dir, "scoring_records")
    records.start_upserting_latest(
        records_df, _save_core_schema(spark, stream_folder), stream_folder, KEY
    ).awaitTermination()
    return (
        records.get_latest_records_table(spark, stream_folder, KEY)
        .read()
        .select(KEY, "record_id", "sent_at", *CORE_FIELDS.names[1:])
    )


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily summary statistics for the scoring records alongside those of the training data."""
    stream_folder = _create_stream_folder(spark)
    records_df = _read_table_stream(spark, data_dir, "scoring_records")
    training_df = load_base_core(spark, data_dir)
    monitors.start_daily_profile(
        records_df,
        training_df,
        _save_core_schema(spark, stream_folder),
        stream_folder,
        KEY,
    ).awaitTermination()
    stat_cols = [
        f"{prefix}_{name}" for prefix in (CONTROL, TEST) for name in STATISTICS
    ]
    return (
        monitors.get_daily_profile_table(spark, stream_folder)
        .read()
        .select(*monitors.COLUMN_DAY_KEYS, *stat_cols)
    )


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts, accuracy, precision and recall per model and day."""
    stream_folder = _create_stream_folder(spark)
    predictions_df = _read_table_stream(spark, data_dir, "model_scores")
    monitors.start_daily_metrics(
        predictions_df, load_churn_labels(spark, data_dir), stream_folder, KEY
    ).awaitTermination()
    return monitors.get_daily_metrics_table(spark, stream_folder).read()


def stream_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per lookup request, with the customer's activity totals."""
    stream_folder = _create_stream_folder(spark)
    requests_df = _read_table_stream(spark, data_dir, "lookup_requests")
    register_tables(spark, data_dir, "account_activity")
    lookups.start_serving_lookups(
        requests_df, ACTIVITY_TOTALS_QUERY, stream_folder, KEY, {"activity_count": 0}
    ).awaitTermination()
    return read_appended(
        spark,
        stream_folder.output,
        RESPONSE_SCHEMA,
        "json",
        mode="FAILFAST",
        **MICROSECOND_TIMESTAMPS,
    )
