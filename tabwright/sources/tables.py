"""I/O for Parquet tables, plain CSV files, and the SQL files that define datasets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.runtime import run_concurrently
from tabwright.sources import files

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting existing output, and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run ``write_table`` concurrently for several tables, writing each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed CSV files with headers, inferring the schema unless one is given.

    With ``multi_line``, quoted fields may contain line breaks, but files cannot be split across tasks. Use
    ``csv_lines`` for input that may be malformed.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, inferSchema=schema is None, multiLine=multi_line
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting existing output."""
    df.write.options(**CSV_DIALECT).csv(path, mode="overwrite")


def read_stored_query(spark: SparkSession, path: str) -> str:
    """Return the contents of a SQL file without the trailing semicolon."""
    return files.read_text(spark, path).strip().removesuffix(";")
