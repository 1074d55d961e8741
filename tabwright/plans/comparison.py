"""Compare a dataset against a control dataset, feature by feature."""

import logging
from collections.abc import Collection, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import quote_identifier
from tabwright.operators.profiling import compare, compare_months
from tabwright.operators.schemas import align_schemas
from tabwright.sources.reports import write_comparison_report
from tabwright.sources.tables import read_stored_query, write_tables

log = logging.getLogger(__name__)


def load_sql_dataset(
    spark: SparkSession, query_path: str, table_paths: Sequence[str] = ()
) -> DataFrame:
    """Load a dataset by running the query in a SQL file against catalog tables.

    Each Parquet path in ``table_paths`` is first registered as a temp view named after the file, without its extension.
    """
    for path in table_paths:
        spark.read.parquet(path).createOrReplaceTempView(
            quote_identifier(PurePosixPath(path).stem)
        )
    return spark.sql(read_stored_query(spark, query_path))


def align_tables(
    spark: SparkSession,
    control_path: str,
    test_path: str,
    output_folder: str | None = None,
) -> DataFrame:
    """Report the shared columns, missing columns and type mismatches between two Parquet tables.

    If ``output_folder`` is set, both tables are written there as ``control`` and ``test`` with only the compatible
    columns. Otherwise only the schemas are read.
    """
    aligned = align_schemas(
        spark.read.parquet(control_path), spark.read.parquet(test_path)
    )
    if output_folder:
        write_tables({"control": aligned.control, "test": aligned.test}, output_folder)
    return aligned.report()


def compare_datasets(
    spark: SparkSession,
    control_sql: str,
    test_sql: str,
    report_folder: str,
    drop: Collection[str] = (),
) -> DataFrame:
    """Profile two datasets, each defined by a SQL query on catalog tables, and write a side-by-side report."""
    aligned = align_schemas(
        spark.sql(control_sql).drop(*drop), spark.sql(test_sql).drop(*drop)
    )
    for mismatch in aligned.mismatches:
        log.warning(
            "Cannot compare %s (control: %s, test: %s)",
            mismatch.column_name,
            mismatch.ctl_type,
            mismatch.test_type,
        )
    comparison_df = compare(aligned.control, aligned.test)
    write_comparison_report(comparison_df, aligned.mismatches, report_folder)
    return comparison_df


def compare_monthly_dataset(
    spark: SparkSession, dataset_sql: str, month: str, drop: Collection[str] = ()
) -> DataFrame:
    """Run a month-over-month comparison of a dataset defined by a SQL query on catalog tables."""
    return compare_months(spark.sql(dataset_sql), month, drop)
