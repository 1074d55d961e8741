"""Build training and validation tables from field roles."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.functions.columns import select_columns
from tabwright.operators.recipes import Recipe, fit_recipe_by_role
from tabwright.operators.roles import select_by_role
from tabwright.operators.sampling import sample_to_size
from tabwright.operators.targets import (
    attach_targets,
    validate_unique_keys,
    find_duplicate_keys,
    target_columns,
)
from tabwright.plans.ingestion import ingest_csv
from tabwright.runtime import materialize, create_local_df
from tabwright.sources import files
from tabwright.sources.csv_lines import LineOrigins, keep_line_origins
from tabwright.sources.role_lists import read_roles
from tabwright.sources.rule_files import RuleFolder
from tabwright.sources.tables import write_table, write_tables

log = logging.getLogger(__name__)


class ModelingDataset(NamedTuple):
    table: DataFrame
    recipe: Recipe


class DatasetPair(NamedTuple):
    training: DataFrame
    validation: DataFrame
    recipe: Recipe


def fit_recipe(
    features: DataFrame,
    roles_path: str,
    output_folder: str,
    key: str,
    exclude: Collection[str],
) -> Recipe:
    """Fit a recipe from the role list, save it to ``rules``, and write each field's status to ``fields.json``."""
    spark = features.sparkSession
    selection = select_by_role(features, read_roles(spark, roles_path), key, exclude)
    if missing_fields := selection.with_status("absent"):
        log.warning(
            "%s names fields that the features lack: %s", roles_path, missing_fields
        )
    if wrong_type_fields := selection.with_status("wrong_type"):
        log.warning(
            "Leaving out fields whose type does not suit their role: %s",
            wrong_type_fields,
        )
    files.write_json(
        spark,
        f"{output_folder}/fields.json",
        [status._asdict() for status in selection.statuses],
    )
    recipe = fit_recipe_by_role(features, selection)
    rule_store = RuleFolder(spark, f"{output_folder}/rules")
    rule_store.save_record_schema(features.schema)
    rule_store.save_recipe(recipe)
    return recipe


def _report_duplicate_keys(targets: DataFrame, key: str, path: str) -> None:
    if duplicate_count := write_table(find_duplicate_keys(targets, key), path).count():
        log.warning(
            "%d keys repeat in the targets and multiply their feature rows; see %s",
            duplicate_count,
            path,
        )


def build_modeling_dataset(
    spark: SparkSession,
    features_path: str,
    targets_path: str,
    roles_path: str,
    output_folder: str,
    key: str,
    exclude: Collection[str] = (),
    fields: StructType | None = None,
    archived: bool = False,
    strict: bool = False,
    wanted_rows: int | None = None,
    *,
    as_delivered: LineOrigins = keep_line_origins,
) -> ModelingDataset:
    """Build a model-ready training table from feature CSV files, Parquet targets and a role list.

    Rules are fitted on the joined rows. The output folder contains ``training``, ``intake`` (including quarantined
    rows), ``rules``, ``fields.json`` and ``repeated_target_keys``. See ``ingest_csv`` for ``fields``, ``archived``
    and ``as_delivered``. ``strict`` raises on duplicate target keys, and ``wanted_rows`` downsamples the output to
    approximately that many keys.
    """
    targets = spark.read.parquet(targets_path)
    if strict:
        validate_unique_keys(targets, key)
    _report_duplicate_keys(targets, key, f"{output_folder}/repeated_target_keys")

    ingest_path = f"{output_folder}/intake"
    ingested = ingest_csv(
        spark,
        features_path,
        ingest_path,
        key,
        fields,
        archived,
        roles_path,
        as_delivered=as_delivered,
    )
    joined_df = materialize(
        attach_targets(
            select_columns(ingested.sound(), ingested.fields.names), targets, key
        ),
        "joined",
    )
    recipe = fit_recipe(
        select_columns(joined_df, ingested.fields.names),
        roles_path,
        output_folder,
        key,
        exclude,
    )
    if wanted_rows is not None:
        joined_df = sample_to_size(joined_df, key, wanted_rows)
    training_df = recipe.training_table(joined_df, key, target_columns(targets, key))
    return ModelingDataset(
        write_table(training_df, f"{output_folder}/training"), recipe
    )


def build_validation_dataset(
    spark: SparkSession,
    training_features_path: str,
    validation_features_path: str,
    targets_path: str,
    roles_path: str,
    output_folder: str,
    key: str,
    exclude: Collection[str] = (),
) -> DatasetPair:
    """Write ``training`` and ``validation`` tables with the same columns, from two months of Parquet features.

    Rules are fitted on the training month only. Fields that are absent or have an incompatible type in the
    validation month are logged and treated as missing in every validation row.
    """
    features_by_split = {
        "training": spark.read.parquet(training_features_path),
        "validation": spark.read.parquet(validation_features_path),
    }
    targets = spark.read.parquet(targets_path)
    recipe = fit_recipe(
        features_by_split["training"], roles_path, output_folder, key, exclude
    )
    for name, reason in recipe.unusable_fields(features_by_split["validation"]):
        log.warning(
            "Treating %s as missing in %s: %s", name, validation_features_path, reason
        )

    def prepare(features: DataFrame) -> DataFrame:
        joined_df = attach_targets(recipe.blank_unusable_fields(features), targets, key)
        return recipe.training_table(joined_df, key, target_columns(targets, key))

    output_dfs = write_tables(
        {name: prepare(features) for name, features in features_by_split.items()},
        output_folder,
    )
    return DatasetPair(**output_dfs, recipe=recipe)


def cut_by_roles(
    spark: SparkSession,
    features_path: str,
    roles_path: str,
    output_path: str,
    key: str,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Write a Parquet table with only the key and the fields the role list exports, and return each field's status."""
    features = spark.read.parquet(features_path)
    selection = select_by_role(features, read_roles(spark, roles_path), key, exclude)
    write_table(selection.cut(features), output_path)
    return create_local_df(
        spark,
        selection.statuses,
        "field_nm string, field_type string, status string, export_no int",
    )
