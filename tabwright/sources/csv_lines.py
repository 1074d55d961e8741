"""Line-level CSV ingestion: strict parsing, type inference and per-file load statistics.

These functions operate on a lines DataFrame (``file_name``, ``line_no``, ``delivered_at``, ``line_text``) in which
line 1 of each file is its header. It is read from a directory of CSV files or a Parquet archive of delivered files.
"""

import csv
import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, LongType, StructField, StructType

from tabwright.functions.columns import (
    any_of,
    is_numeric,
    is_string,
    quote_identifier,
    with_non_inlined_column,
)
from tabwright.functions.csv_cells import NUMBER_PATTERN, parse_number, split_cells
from tabwright.runtime import (
    broadcast_if_small,
    default_settings,
    materialize,
    create_local_df,
)
from tabwright.sources.intake import (
    HEADER_MISMATCH,
    HEADER_OK,
    OK,
    RAW_TEXT,
    STATUS,
    Intake,
    write_intake,
)

log = logging.getLogger(__name__)

# Reasons for rejecting a data line, in order of precedence. Only the first match is reported.
REJECTION_REASONS = ("bad_shape", "bad_number", "no_key")

# Inferred types from narrowest to widest. A column gets the widest type required by any of its cells.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# A transform that assigns the ``file_name`` and ``line_no`` under which lines are stored and quarantined.
LineOrigins = Callable[[DataFrame], DataFrame]


def keep_line_origins(lines: DataFrame) -> DataFrame:
    return lines


def read_text_splits(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read every line of the files under ``path``, including blank lines, along with its file split metadata."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )


def add_line_numbers(splits_df: DataFrame) -> DataFrame:
    """Number the lines from ``read_text_splits`` without shuffling text or forcing each file into a single task.

    The first scan counts the lines in each split; the second offsets each line by the counts of the file's preceding
    splits. Both scans must use the same split boundaries, which holds within a micro-batch and inside ``open_lines``.
    """
    indexed_df = splits_df.withColumn("position", F.monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = materialize(
        indexed_df.groupBy("file_name", "split_start")
        .agg(F.max("position").alias("last_position"), F.count("*").alias("lines"))
        .select(
            "file_name",
            "split_start",
            (F.sum("lines").over(cumulative_window) - F.col("last_position")).alias(
                "shift"
            ),
        ),
        "line-counts",
    )
    return indexed_df.join(
        broadcast_if_small(offsets_df), ["file_name", "split_start"]
    ).select(
        "file_name", F.expr("position + shift AS line_no"), "delivered_at", "line_text"
    )


@contextmanager
def open_lines(
    spark: SparkSession, path: str, archived: bool = False
) -> Iterator[DataFrame]:
    """Yield a lines DataFrame for the CSV files or Parquet archive at ``path``, for use inside the ``with`` block."""
    if archived:
        yield spark.read.parquet(path)
        return
    # Without this setting, the split size depends on the number of active executors and could change between scans.
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        yield add_line_numbers(read_text_splits(spark.read, path))


def _cast_cell(position: int, data_type: DataType) -> Column:
    if is_string(data_type):
        return F.expr(f"nullif(get(__cells, {position}), '')")
    if is_numeric(data_type):
        return parse_number(F.get("__cells", position), data_type)
    raise TypeError(
        f"CSV fields must be text or numbers, not {data_type.simpleString()}"
    )


def parse_lines(lines: DataFrame, schema: StructType, key_col: str) -> DataFrame:
    """Assign a status to every line and parse valid lines into ``schema``, mapping cells to fields by position.

    Empty cells become null, whether quoted or not. See ``REJECTION_REASONS`` for the statuses of invalid data lines.
    Headers are only compared with the field names.
    """
    if key_col not in schema.names:
        raise ValueError(
            f"the key {key_col} is not among the CSV fields {schema.names}"
        )
    record = F.struct(
        *[
            _cast_cell(position, field.dataType).alias(field.name)
            for position, field in enumerate(schema)
        ]
    )
    type_mismatches = [
        f"__record.{quote_identifier(field.name)} IS NULL AND __cells[{position}] <> ''"
        for position, field in enumerate(schema)
        if is_numeric(field.dataType)
    ]
    header_status = F.when(
        F.col("__cells") == F.lit(schema.names), HEADER_OK
    ).otherwise(HEADER_MISMATCH)
    status = (
        F.when(F.col("line_no") == 1, header_status)
        .when(F.expr(f"__cells IS NULL OR size(__cells) <> {len(schema)}"), "bad_shape")
        .when(any_of(type_mismatches), "bad_number")
        .when(F.col("__record")[key_col].isNull(), "no_key")
        .otherwise(OK)
    )
    parsed_df = lines.withColumn("__cells", split_cells(F.col("line_text"))).withColumn(
        "__record", record
    )
    return with_non_inlined_column(parsed_df, STATUS, status).selectExpr(
        *[quote_identifier(name) for name in lines.columns if name != "line_text"],
        STATUS,
        f"if({STATUS} = '{OK}', null, line_text) AS {RAW_TEXT}",
        *[
            f"if({STATUS} = '{OK}', __record.{name}, null) AS {name}"
            for name in map(quote_identifier, schema.names)
        ],
    )


def ingest_lines(
    lines: DataFrame, schema: StructType, key_col: str, path: str
) -> Intake:
    """Parse ``lines`` into an ``Intake`` at ``path``, and log a warning if any file header does not match the schema."""
    intake = write_intake(parse_lines(lines, schema, key_col), schema, path)
    example_files = [
        row.file_name for row in intake.header_mismatches().select("file_name").take(5)
    ]
    if example_files:
        log.warning(
            "Headers differ from the schema, for example in %s; all are listed under %s",
            example_files,
            path,
        )
    return intake


def summarize_ingestion_by_file(intake: Intake) -> DataFrame:
    """Return per-file counts of data lines, loaded lines and rejected lines by reason."""
    status = F.col(STATUS)
    return intake.rows.groupBy("file_name").agg(
        F.count_if(status.isin(OK, *REJECTION_REASONS)).alias("data_lines"),
        F.count_if(status == OK).alias("loaded"),
        *[F.count_if(status == reason).alias(reason) for reason in REJECTION_REASONS],
    )


def _most_common_header(lines: DataFrame) -> list[str]:
    header = (
        lines.filter("line_no = 1")
        .groupBy("line_text")
        .count()
        .orderBy(F.desc("count"), "line_text")
        .first()
    )
    return (next(csv.reader([header.line_text])) or [""]) if header else []


def infer_types(lines: DataFrame, numeric_cols: Collection[str] = ()) -> DataFrame:
    """Infer the narrowest type that fits all cells of each column, and count its empty and non-numeric cells.

    Column names come from the most frequent header. Every correctly quoted data line with that many cells is used, so
    a single bad value can widen the type. In ``numeric_cols``, text values are ignored unless they outnumber numbers.
    """
    column_names = _most_common_header(lines)
    cell = F.col("cell")
    integer_value = F.col("whole")
    required_type_index = (
        F.when(cell == "", None)
        .when(integer_value.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(integer_value.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(cell.rlike(NUMBER_PATTERN), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("string"))
    )
    count_rows = (
        lines.filter("line_no <> 1")
        .select(split_cells(F.col("line_text")).alias("cells"))
        .selectExpr(
            f"posexplode(if(size(cells) = {len(column_names)}, cells, null)) AS (place, cell)"
        )
        .withColumn("whole", parse_number(cell, LongType()))
        .groupBy("place", required_type_index.alias("needed"))
        .count()
        .collect()
    )
    type_counts_by_column = [{} for _ in column_names]
    for position, type_index, count in count_rows:
        type_counts_by_column[position][
            None if type_index is None else INFERRED_TYPES[type_index]
        ] = count
    rows = []
    for column_no, (name, type_counts) in enumerate(
        zip(column_names, type_counts_by_column), 1
    ):
        candidate_types = INFERRED_TYPES[:-1]
        if name not in numeric_cols or type_counts.get("string", 0) > sum(
            type_counts.get(data_type, 0) for data_type in candidate_types
        ):
            candidate_types = INFERRED_TYPES
        widest_type = next(
            (
                data_type
                for data_type in reversed(candidate_types)
                if data_type in type_counts
            ),
            candidate_types[-1],
        )
        rows.append(
            (
                column_no,
                name,
                widest_type,
                type_counts.get(None, 0),
                type_counts.get("string", 0),
            )
        )
    schema = "column_no int, column_name string, inferred_type string, empty_cells long, text_cells long"
    return create_local_df(lines.sparkSession, rows, schema)


def infer_fields(lines: DataFrame, numeric_cols: Collection[str] = ()) -> StructType:
    """Return the result of ``infer_types`` as a schema for ``parse_lines``."""
    inferred_rows = sorted(infer_types(lines, numeric_cols).collect())
    return StructType(
        [
            StructField(row.column_name, DataType.fromDDL(row.inferred_type))
            for row in inferred_rows
        ]
    )
