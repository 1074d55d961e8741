"""Command-line interface: ``tabwright <job> --option value ...``.

Each job's options are generated from its function signature, so the two stay in sync. Cluster settings come from
``spark-submit`` or ``spark-defaults.conf``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.models.settings import BoostingSettings
from tabwright.models.training import TrainingOptions
from tabwright.plans import (
    comparison,
    datasets,
    exports,
    ingestion,
    lookups,
    modeling,
    preparation,
    refresh,
)
from tabwright.sources import files
from tabwright.sources.database import Database
from tabwright.sources.tables import write_table
from tabwright.streaming import deliveries, monitors, records
from tabwright.streaming.lookups import start_serving_lookups
from tabwright.streaming.runner import StreamFolder, read_parquet_stream

JOBS: dict[str, Callable] = {
    "ingest-csv": ingestion.ingest_csv,
    "ingest-records": ingestion.ingest_records,
    "extract": ingestion.extract_from_database,
    "cut-by-roles": datasets.cut_by_roles,
    "build-dataset": datasets.build_modeling_dataset,
    "build-validation": datasets.build_validation_dataset,
    "fit-rules": preparation.fit_and_apply_rules,
    "apply-rules": preparation.apply_saved_rules,
    "refresh-rules": refresh.refresh_rules,
    "prepare-split": preparation.prepare_without_leakage,
    "export-records": exports.export_scoring_records,
    "export-sample": exports.export_sample_record,
    "run-sql": comparison.load_sql_dataset,
    "align": comparison.align_tables,
    "compare": comparison.compare_datasets,
    "compare-months": comparison.compare_monthly_dataset,
    "look-up": lookups.answer_id,
    "look-up-all": lookups.answer_ids,
    "deliver-answers": lookups.deliver_answers,
    "train": modeling.train_model_package,
    "train-per-target": modeling.train_per_target,
    "train-from-csv": modeling.train_from_csv,
    "score": modeling.score_table,
    "stream-csv": deliveries.start_loading_csv,
    "stream-prepare": records.start_preparing,
    "stream-score": records.start_scoring,
    "stream-latest": records.start_upserting_latest,
    "stream-profile": monitors.start_daily_profile,
    "stream-metrics": monitors.start_daily_metrics,
    "stream-look-up": start_serving_lookups,
}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _read_database(spark: SparkSession, path: str) -> Database:
    return Database(**files.read_json(spark, path))


def _read_training_options(spark: SparkSession, path: str) -> TrainingOptions:
    options = files.read_json(spark, path)
    return TrainingOptions(BoostingSettings(**options.pop("settings", {})), **options)


# Parameters passed as a path, mapped to their help text and loader.
FILE_ARGUMENT_LOADERS: dict[str, tuple[str, Callable[[SparkSession, str], Any]]] = {
    "fields": ("JSON file with the schema of the CSV fields", files.read_schema),
    "options": (
        "JSON file with training options, such as settings and grid",
        _read_training_options,
    ),
    "database": ("JSON file with the JDBC url and properties", _read_database),
    "defaults": ("JSON file with the answer for ids without a row", files.read_json),
    "folder": (
        "folder for the job's output, quarantine and checkpoint",
        lambda _, path: StreamFolder(path),
    ),
    "control": ("Parquet table of training data", _read_parquet),
    "classes": ("Parquet table with one y_true per key", _read_parquet),
    "records": (
        "folder in which Parquet files of scoring records arrive",
        read_parquet_stream,
    ),
    "predictions": (
        "folder in which Parquet files of predictions arrive",
        read_parquet_stream,
    ),
    "requests": (
        "folder in which Parquet files of requests arrive",
        read_parquet_stream,
    ),
}

# argparse settings for parameters that are not a single string.
ARGUMENT_OPTIONS: dict[str, dict[str, Any]] = {
    **dict.fromkeys(
        ("exclude", "drop", "ids", "targets"), {"nargs": "+", "metavar": "COLUMN"}
    ),
    **dict.fromkeys(("wanted_rows", "wanted_id", "page_rows", "seed"), {"type": int}),
    **dict.fromkeys(("archived", "strict", "with_inputs"), {"action": "store_true"}),
    "table_paths": {"nargs": "+", "metavar": "PATH"},
    "holdout_fraction": {"type": float},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Tabular modeling jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark" and parameter.kind != parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    help=(
                        FILE_ARGUMENT_LOADERS[parameter.name][0]
                        if parameter.name in FILE_ARGUMENT_LOADERS
                        else None
                    ),
                    **ARGUMENT_OPTIONS.get(parameter.name, {}),
                )
        if inspect.signature(job).return_annotation in (
            DataFrame,
            preparation.PreparedTable,
        ):
            subparser.add_argument(
                "--save-to",
                help="write the resulting table here as Parquet instead of previewing it",
            )
    return parser


def run(
    spark: SparkSession, job: str, save_to: str | None = None, **options: Any
) -> None:
    """Run the named job from ``JOBS`` and block until it finishes."""
    arguments = {
        name: (
            FILE_ARGUMENT_LOADERS[name][1](spark, value)
            if name in FILE_ARGUMENT_LOADERS
            else value
        )
        for name, value in options.items()
    }
    if "spark" in inspect.signature(JOBS[job]).parameters:
        arguments["spark"] = spark
    result = JOBS[job](**arguments)
    if isinstance(result, preparation.PreparedTable):
        result = result.table
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save_to:
        write_table(result, save_to)
    elif isinstance(result, DataFrame):
        result.show(5, vertical=True, truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    run(
        SparkSession.builder.appName(f"tabwright {options.job}").getOrCreate(),
        **vars(options),
    )
