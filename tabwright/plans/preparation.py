"""Fit preprocessing rules by column type and apply saved rules to new tables."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.draws import DEFAULT_SEED
from tabwright.operators.rules import (
    PreprocessingRules,
    SkippedColumn,
    fit_rules_by_type,
)
from tabwright.operators.splits import HOLDOUT_FRACTION, stratified_split
from tabwright.plans.refresh import initialize_rules
from tabwright.sources.rule_files import RuleFolder
from tabwright.sources.tables import write_tables

log = logging.getLogger(__name__)


class PreparedTable(NamedTuple):
    """An imputed table with its ``enc_`` and ``scl_`` columns, the rules used, and any skipped columns."""

    table: DataFrame
    rules: PreprocessingRules
    skipped: list[SkippedColumn]


class PreparedSplit(NamedTuple):
    training: DataFrame
    holdout: DataFrame
    rules: PreprocessingRules


def fit_and_apply_rules(
    spark: SparkSession,
    input_path: str,
    rule_folder: str,
    exclude: Collection[str] = (),
    month: str = "first",
) -> PreparedTable:
    """Fit, save and apply rules for all numeric and string columns of a Parquet table.

    The table's column statistics are saved under ``month`` so that later months can update the rules incrementally.
    """
    df = spark.read.parquet(input_path)
    rules = initialize_rules(df, month, rule_folder, exclude)
    return PreparedTable(rules.apply(df), rules, [])


def apply_saved_rules(
    spark: SparkSession, input_path: str, rule_folder: str
) -> PreparedTable:
    """Apply saved rules to a Parquet table without refitting. Skip and report rules that no longer match its schema."""
    df = spark.read.parquet(input_path)
    rules = RuleFolder(spark, rule_folder).load()
    skipped = rules.skipped_columns(df)
    for name, reason in skipped:
        log.warning("Skipped the rules for %s in %s: %s", name, input_path, reason)
    return PreparedTable(rules.apply(df), rules, skipped)


def prepare_without_leakage(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    key: str,
    label: str,
    exclude: Collection[str] = (),
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> PreparedSplit:
    """Split a labeled table, fit rules on the training set only, and apply them to both sets.

    Writes ``rules``, ``training`` and ``holdout`` to the output folder.
    """
    training_df, holdout_df = stratified_split(
        spark.read.parquet(input_path), key, label, holdout_fraction, seed
    )
    rules = fit_rules_by_type(training_df, {key, label, *exclude})
    RuleFolder(spark, f"{output_folder}/rules").save(rules)
    output_dfs = write_tables(
        {"training": rules.apply(training_df), "holdout": rules.apply(holdout_df)},
        output_folder,
    )
    return PreparedSplit(**output_dfs, rules=rules)
