"""Daily monitoring tables for deployed models. Late rows count toward their event date, with no lateness limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions.columns import is_numeric
from tabwright.operators.metrics import (
    CONFUSION_CELLS,
    join_true_labels,
    confusion_counts,
    with_rates,
)
from tabwright.operators.ordering import latest_per_key
from tabwright.operators.profiling import join_profiles
from tabwright.operators.summary import compute_numeric_stats
from tabwright.runtime import materialize, collect_to_local_df
from tabwright.sources import files
from tabwright.sources.intake import get_valid_rows
from tabwright.sources.json_records import parse_records
from tabwright.streaming.merged_table import MergedTable
from tabwright.streaming.runner import StreamFolder, deduplicate_stream, start

MODEL_DAY_KEYS = ("model_name", "scored_day")
COLUMN_DAY_KEYS = ("sent_day", "column_name")


def get_daily_metrics_table(spark: SparkSession, folder: StreamFolder) -> MergedTable:
    """Return the table maintained by ``start_daily_metrics``."""

    def aggregate_metrics(counts_df: DataFrame) -> DataFrame:
        return with_rates(
            counts_df.groupBy(*MODEL_DAY_KEYS).agg(
                *[F.sum(name).alias(name) for name in CONFUSION_CELLS]
            )
        )

    return MergedTable(spark, folder.output, aggregate_metrics)


def start_daily_metrics(
    predictions: DataFrame,
    classes: DataFrame,
    folder: StreamFolder,
    key: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain confusion counts, accuracy, precision and recall per model and day.

    ``predictions`` must have the key, ``model_name``, ``scored_at`` and ``y_pred``. ``classes`` has one ``y_true`` per
    key and is snapshotted when the job starts.
    """
    classes = materialize(classes, "true-classes")
    table = get_daily_metrics_table(predictions.sparkSession, folder)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(
            confusion_counts(join_true_labels(batch_df, classes, key), MODEL_DAY_KEYS),
            batch_id,
        )

    dated_df = predictions.select(
        key, "model_name", F.col("scored_at").cast("date").alias("scored_day"), "y_pred"
    )
    return start(dated_df, handle_batch, folder, interval)


def get_daily_profile_table(spark: SparkSession, folder: StreamFolder) -> MergedTable:
    """Return the table maintained by ``start_daily_profile``. Daily counts only grow, so the highest is the latest."""
    return MergedTable(
        spark,
        folder.output,
        lambda df: latest_per_key(df, COLUMN_DAY_KEYS, ["test_count"]),
    )


def start_daily_profile(
    records: DataFrame,
    control: DataFrame,
    schema_path: str,
    folder: StreamFolder,
    key: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a daily profile of each numeric field in valid scoring records, alongside the ``control`` profile."""
    spark = records.sparkSession
    schema = files.read_schema(spark, schema_path)
    numeric_columns = [
        field.name
        for field in schema
        if is_numeric(field.dataType) and field.name != key
    ]
    control_profile_df = collect_to_local_df(
        compute_numeric_stats(control, numeric_columns)
    )
    table = get_daily_profile_table(spark, folder)

    def handle_batch(updated_profiles_df: DataFrame, batch_id: int) -> None:
        table.update(
            join_profiles(
                control_profile_df, updated_profiles_df, ["column_name"], "right"
            ),
            batch_id,
        )

    deduped_df = deduplicate_stream(
        records.selectExpr("record_id", "date(sent_at) AS sent_day", "vals"),
        "record_id",
    )
    profiles_df = compute_numeric_stats(
        get_valid_rows(parse_records(deduped_df, schema, key)),
        numeric_columns,
        ["sent_day"],
    )
    return start(profiles_df, handle_batch, folder, interval, output_mode="update")
