"""Publish dataset comparisons as CSV and HTML reports."""

from collections.abc import Iterable, Sequence
from html import escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.profiling import CONTROL, PROFILE_SCHEMA, TEST, extract_profile
from tabwright.operators.schemas import ColumnMatch
from tabwright.runtime import run_concurrently, create_local_df
from tabwright.sources import files
from tabwright.sources.tables import read_csv, write_csv

PROFILE_FOLDERS = {CONTROL: "control_profile", TEST: "test_profile"}


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    return f"{value:.10g}" if isinstance(value, float) else escape(str(value))


def _render_html_table(
    title: str, headers: Sequence[str], rows: Iterable[Sequence]
) -> str:
    head = "".join(f"<th>{escape(header)}</th>" for header in headers)
    body = "\n".join(
        "<tr>" + "".join(f"<td>{_format_cell(value)}</td>" for value in row) + "</tr>"
        for row in rows
    )
    return f"<h2>{title}</h2>\n<table>\n<thead><tr>{head}</tr></thead>\n<tbody>\n{body}\n</tbody>\n</table>\n"


def write_comparison_report(
    comparison_df: DataFrame, mismatches: Sequence[ColumnMatch], folder: str
) -> None:
    """Write ``control_profile`` and ``test_profile`` as headed CSV, and both side by side as ``comparison.html``.

    A comparison has one row per numeric column and vocabulary entry, whatever the size of the datasets.
    """
    spark = comparison_df.sparkSession
    rows = sorted(comparison_df.collect(), key=lambda row: (row.column_name, row.slot))
    sorted_df = create_local_df(spark, rows, comparison_df.schema).coalesce(1)
    run_concurrently(
        spark,
        lambda side: write_csv(
            extract_profile(sorted_df, side), f"{folder}/{PROFILE_FOLDERS[side]}"
        ),
        PROFILE_FOLDERS,
    )
    page = '<!DOCTYPE html>\n<meta charset="utf-8">\n<title>Dataset comparison</title>\n' "<style>table { border-collapse: collapse } td, th { border: 1px solid; white-space: pre-wrap }</style>\n" + _render_html_table(
        "Control and test profiles", comparison_df.columns, rows
    ) + _render_html_table(
        "Columns that could not be compared", ColumnMatch._fields, mismatches
    )
    files.write_text(spark, f"{folder}/comparison.html", page)


def read_report_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report's two CSV profiles into one typed DataFrame, with a ``side`` column identifying each."""
    control_df, test_df = (
        read_csv(spark, f"{folder}/{name}", PROFILE_SCHEMA, multi_line=True).select(
            F.lit(side).alias("side"), "*"
        )
        for side, name in PROFILE_FOLDERS.items()
    )
    # The CSV reader turns empty-string categories into null, but only numeric columns (slot 0) have no category.
    return control_df.union(test_df).withColumn(
        "category", F.expr("if(slot = 0, null, nvl(category, ''))")
    )
