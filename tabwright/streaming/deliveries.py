"""Incrementally ingest CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabwright.sources import files
from tabwright.sources.csv_lines import (
    LineOrigins,
    keep_line_origins,
    ingest_lines,
    add_line_numbers,
    read_text_splits,
)
from tabwright.sources.intake import PARTITION_COLUMN, RAW_TEXT, STATUS, Intake
from tabwright.streaming.runner import (
    StreamFolder,
    batch_path,
    create_stream_reader,
    read_appended,
    start,
)


def start_loading_csv(
    spark: SparkSession,
    landing_path: str,
    fields: StructType,
    folder: StreamFolder,
    key: str,
    interval: str | None = None,
    *,
    as_delivered: LineOrigins = keep_line_origins,
) -> StreamingQuery:
    """Append each new file's typed rows to the output, and its invalid lines to the output's quarantine partition.

    Files must appear atomically, for example by a rename. Each is loaded once, with large files split across tasks. If
    files are renamed or split in transit, ``as_delivered`` restores each line's original ``file_name`` and ``line_no``.
    """

    def handle_batch(splits_df: DataFrame, batch_id: int) -> None:
        ingest_lines(
            as_delivered(add_line_numbers(splits_df)),
            fields,
            key,
            batch_path(folder.output, batch_id),
        )

    files.make_folder(spark, folder.output)
    return start(
        read_text_splits(create_stream_reader(spark), landing_path),
        handle_batch,
        folder,
        interval,
    )


def read_loaded_csv(
    spark: SparkSession, folder: StreamFolder, fields: StructType
) -> Intake:
    """Read all rows ingested so far by ``start_loading_csv``."""
    metadata_ddl = f"file_name string, line_no long, delivered_at timestamp, {STATUS} string, {RAW_TEXT} string"
    schema = StructType([*StructType.fromDDL(metadata_ddl), *fields]).add(
        PARTITION_COLUMN, "string"
    )
    return Intake(read_appended(spark, folder.output, schema), fields)
