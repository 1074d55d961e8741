"""Streaming jobs for raw scoring records with ``record_id``, ``sent_at`` and the JSON payload ``vals``.

Records may be late or duplicated. Invalid records are quarantined with their raw text and rejection reason.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabwright.models.packages import load_package
from tabwright.operators.ordering import latest_per_key
from tabwright.runtime import cached
from tabwright.sources import files
from tabwright.sources.intake import get_rejected_rows, get_valid_rows
from tabwright.sources.json_records import parse_records
from tabwright.sources.rule_files import RuleFolder
from tabwright.streaming.merged_table import MergedTable
from tabwright.streaming.runner import (
    StreamFolder,
    batch_path,
    deduplicate_stream,
    start,
)

LATEST_SNAPSHOT_INTERVAL = 16


def _start_parsing(
    records: DataFrame,
    schema: StructType,
    key: str,
    handle_valid_rows: Callable[[DataFrame, int], None],
    folder: StreamFolder,
    interval: str | None,
) -> StreamingQuery:
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            get_rejected_rows(batch_df, schema).write.parquet(
                batch_path(folder.quarantine, batch_id), mode="overwrite"
            )
            handle_valid_rows(get_valid_rows(batch_df), batch_id)

    return start(parse_records(records, schema, key), handle_batch, folder, interval)


def _start_appending(
    records: DataFrame,
    schema: StructType,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    folder: StreamFolder,
    interval: str | None,
) -> StreamingQuery:
    def append_batch(valid_df: DataFrame, batch_id: int) -> None:
        transform(valid_df).write.parquet(
            batch_path(folder.output, batch_id), mode="overwrite"
        )

    deduped_df = deduplicate_stream(records.select("record_id", "vals"), "record_id")
    return _start_parsing(deduped_df, schema, key, append_batch, folder, interval)


def start_preparing(
    records: DataFrame,
    schema_path: str,
    rule_folder: str,
    folder: StreamFolder,
    key: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Impute, encode and scale each valid record with saved rules, and append it to the output exactly once."""
    spark = records.sparkSession
    rules = RuleFolder(spark, rule_folder).load()
    return _start_appending(
        records,
        files.read_schema(spark, schema_path),
        key,
        rules.apply,
        folder,
        interval,
    )


def start_scoring(
    records: DataFrame,
    package_path: str,
    folder: StreamFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each valid record with a saved package's model, rules and schema, and append the score exactly once."""
    package = load_package(records.sparkSession, package_path)

    def score(valid_df: DataFrame) -> DataFrame:
        return package.classifier.score(valid_df, ["record_id", package.key])

    return _start_appending(
        records, package.record_schema, package.key, score, folder, interval
    )


def get_latest_records_table(
    spark: SparkSession, folder: StreamFolder, key: str
) -> MergedTable:
    """Return the table maintained by ``start_upserting_latest``."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per_key(df, [key], ["sent_at", "record_id"])

    return MergedTable(
        spark, folder.output, get_latest_records, LATEST_SNAPSHOT_INTERVAL
    )


def start_upserting_latest(
    records: DataFrame,
    schema_path: str,
    folder: StreamFolder,
    key: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid record for each key, ordered by ``sent_at``, then ``record_id``.

    The table itself is the only state: older or duplicate records are discarded when merged with the stored record.
    """
    spark = records.sparkSession
    schema = files.read_schema(spark, schema_path)
    table = get_latest_records_table(spark, folder, key)
    return _start_parsing(
        records.select("record_id", "sent_at", "vals"),
        schema,
        key,
        table.update,
        folder,
        interval,
    )
