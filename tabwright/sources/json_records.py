"""Export tables as JSON scoring records with their schema, and parse raw records into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.functions.columns import (
    any_of,
    quoted_col,
    is_floating,
    is_string,
    quote_identifier,
    with_non_inlined_column,
)
from tabwright.functions.json_text import (
    MICROSECOND_TIMESTAMPS,
    STRICT_SYNTAX,
    members_as_written,
    sole_object,
    to_json,
    writing_options,
)
from tabwright.operators.records import envelope, row_struct
from tabwright.sources import files
from tabwright.sources.intake import OK, RAW_TEXT, STATUS

# Matches string values in which Spark may have reserialized a number, either alone or inside an array or object.
RESERIALIZED_VALUE_PATTERN = r'^(?:[\[{]|(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")$)'


def write_json_lines(df: DataFrame, path: str, keep_nulls: bool = False) -> None:
    """Write one JSON object per row, overwriting existing output."""
    df.write.options(**writing_options(keep_nulls)).json(path, mode="overwrite")


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_json_lines`` with an explicit schema, failing on malformed records."""
    return spark.read.options(**MICROSECOND_TIMESTAMPS).json(
        path, schema, mode="FAILFAST"
    )


def write_export(df: DataFrame, folder: str) -> None:
    """Write ``records`` with null fields omitted, plus ``schema.json`` to restore those fields and all types."""
    write_json_lines(df, f"{folder}/records")
    files.write_schema(df.sparkSession, f"{folder}/schema.json", df.schema)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_json_lines(
        spark, f"{folder}/records", files.read_schema(spark, f"{folder}/schema.json")
    )


def write_sample_record(record_df: DataFrame, folder: str) -> None:
    """Write one row to ``values.json``, its schema to ``schema.json``, and both to ``record.json``.

    If the DataFrame has no rows, ``values.json`` and ``record.json`` are empty.
    """
    spark = record_df.sparkSession
    values_json = to_json(row_struct(record_df))
    payloads = record_df.select(
        values_json, envelope(values_json, record_df.schema)
    ).first() or ("", "")
    for file_name, payload in zip(("values.json", "record.json"), payloads):
        files.write_text(spark, f"{folder}/{file_name}", payload)
    files.write_schema(spark, f"{folder}/schema.json", record_df.schema)


def read_sample_record(spark: SparkSession, folder: str) -> DataFrame:
    return read_json_lines(
        spark,
        f"{folder}/values.json",
        files.read_schema(spark, f"{folder}/schema.json"),
    )


def _field_value_expr(field: StructField) -> str:
    name = quote_identifier(field.name)
    if is_floating(field.dataType):
        return f"if(__texts.{name} = 'NaN', cast('NaN' AS {field.dataType.simpleString()}), __typed.{name})"
    return (
        f"nvl(__written.{name}, __typed.{name})"
        if is_string(field.dataType)
        else f"__typed.{name}"
    )


def parse_records(
    records_df: DataFrame, schema: StructType, key: str, json_column: str = "vals"
) -> DataFrame:
    """Parse ``json_column`` against ``schema``, adding a status to every record and typed fields to valid ones.

    An invalid record gets the first applicable status of ``not_object``, ``bad_type`` and ``no_key``.
    Unknown fields are ignored and missing fields are null. String fields keep non-string values as JSON text. All other
    fields must be null or match their type, and floating-point fields also accept the string ``"NaN"``. Supports batch
    and streaming DataFrames.

    Records that parse cleanly are parsed once. The rest are also parsed as strings to distinguish type mismatches from
    missing fields. Records with a number in a string field are reparsed too, to preserve its original formatting.
    """
    raw_json = quoted_col(json_column)
    parse_failed = F.col("__clean").isNull()
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    parsed_df = records_df.withColumn(
        "__clean", sole_object(raw_json, schema)
    ).withColumns(
        {
            "__texts": F.when(parse_failed, sole_object(raw_json, string_schema)),
            "__typed": F.coalesce(
                "__clean", F.from_json(raw_json, schema, STRICT_SYNTAX)
            ),
        }
    )
    if string_columns := [field.name for field in schema if is_string(field.dataType)]:
        string_values = F.array(*[F.col("__typed")[name] for name in string_columns])
        reserialized = F.exists(
            string_values, lambda value: value.rlike(RESERIALIZED_VALUE_PATTERN)
        )
        parsed_df = parsed_df.withColumn(
            "__written",
            F.when(reserialized, members_as_written(raw_json, string_columns)),
        )
    type_mismatches = [
        f"__texts.{quote_identifier(field.name)} IS NOT NULL AND {_field_value_expr(field)} IS NULL"
        for field in schema
        if not is_string(field.dataType)
    ]
    status = (
        F.when(parse_failed & F.col("__texts").isNull(), "not_object")
        .when(parse_failed & any_of(type_mismatches), "bad_type")
        .when(F.expr(_field_value_expr(schema[key])).isNull(), "no_key")
        .otherwise(OK)
    )
    return with_non_inlined_column(parsed_df, STATUS, status).selectExpr(
        *[quote_identifier(name) for name in records_df.columns if name != json_column],
        STATUS,
        f"if({STATUS} = '{OK}', null, {quote_identifier(json_column)}) AS {RAW_TEXT}",
        *[
            f"if({STATUS} = '{OK}', {_field_value_expr(field)}, null) AS {quote_identifier(field.name)}"
            for field in schema
        ],
    )
