"""Preprocessing rules (modes, means, vocabularies, scalers) that are fitted and applied together."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tabwright.functions.columns import column_types, is_numeric, is_string
from tabwright.operators.encoding import one_hot
from tabwright.operators.imputation import (
    impute_missing,
    fit_means,
    fit_modes,
    cast_fill_value,
)
from tabwright.operators.scaling import Scaler, fit_scalers, standardize
from tabwright.operators.schemas import columns_by_type
from tabwright.operators.summary import TOP_CATEGORIES, Moments, TableSummary, summarize
from tabwright.runtime import create_local_df


class SkippedColumn(NamedTuple):
    """A fitted column whose rules cannot be applied to a table. The reason is ``absent`` or ``type_changed``."""

    column_name: str
    reason: str


@dataclass(frozen=True)
class PreprocessingRules:
    """Preprocessing parameters fitted on one table. ``coded`` lists the categorical columns stored as numbers.

    Rules are embedded in the query plan as literals, so applying them is a shuffle-free projection that works on both
    batch and streaming DataFrames.
    """

    numeric: list[str]
    categorical: list[str]
    modes: dict[str, str]
    means: dict[str, float]
    vocabularies: dict[str, list[str]]
    scalers: dict[str, Scaler]
    coded: list[str] = field(default_factory=list)

    def skipped_columns(self, df: DataFrame) -> list[SkippedColumn]:
        """Return fitted columns that are missing from ``df`` or have an incompatible type, e.g. string for numeric."""
        types = column_types(df)
        skipped = []
        for name in [*self.numeric, *self.categorical]:
            is_expected_type = (
                is_numeric if name in self.numeric or name in self.coded else is_string
            )
            if not is_expected_type(types.get(name)):
                skipped.append(
                    SkippedColumn(name, "type_changed" if name in types else "absent")
                )
        return skipped

    def _usable_columns(self, df: DataFrame) -> set[str]:
        return {*self.numeric, *self.categorical} - {
            name for name, _ in self.skipped_columns(df)
        }

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the existing columns. Skipped and unknown columns pass through."""
        return impute_missing(df, self.modes | self.means, self._usable_columns(df))

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values, then add ``enc_`` and ``scl_`` columns. Skipped and unknown columns pass through."""
        usable = self._usable_columns(df)
        return standardize(
            one_hot(self.fill(df), self.vocabularies, usable), self.scalers, usable
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per rule. ``slot`` is the rank of a vocabulary entry, and 0 for other rules."""
        rows = [("mode", name, 0, mode, None) for name, mode in self.modes.items()]
        rows += [("mean", name, 0, None, mean) for name, mean in self.means.items()]
        for name, vocabulary in self.vocabularies.items():
            rows += [
                ("vocabulary", name, slot, category, None)
                for slot, category in enumerate(vocabulary, 1)
            ]
        for name, scaler in self.scalers.items():
            rows += [
                ("mu", name, 0, None, scaler.mu),
                ("sigma", name, 0, None, scaler.sigma),
            ]
        schema = "rule_kind string, column_name string, slot int, text_value string, number_value double"
        return create_local_df(spark, rows, schema)


def fit_rules_from_summary(
    summary: TableSummary, types: Mapping[str, DataType]
) -> PreprocessingRules:
    """Fit preprocessing rules from a summary, preserving its column order.

    Vocabularies and scalers describe the imputed table but need no second scan: imputation only adds rows to the
    most frequent category, and adds a known number of identical values to each numeric column.
    """
    imputed_moments = {
        name: moments
        + Moments.of_copies(
            cast_fill_value(moments.mean, types[name]),
            summary.row_count - moments.count,
        )
        for name, moments in summary.moments.items()
        if moments.count
    }
    return PreprocessingRules(
        numeric=list(summary.moments),
        categorical=list(summary.categories),
        modes=fit_modes(summary),
        means=fit_means(summary),
        vocabularies=summary.vocabularies,
        scalers=fit_scalers(imputed_moments),
        coded=[name for name in summary.categories if is_numeric(types[name])],
    )


def fit_rules(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    max_categories: int = TOP_CATEGORIES,
) -> PreprocessingRules:
    """Fit modes, means, vocabularies and scalers in a single scan."""
    return fit_rules_from_summary(
        summarize(df, numeric, categorical, max_categories), column_types(df)
    )


def fit_rules_by_type(
    df: DataFrame, exclude: Collection[str] = (), max_categories: int = TOP_CATEGORIES
) -> PreprocessingRules:
    """Fit rules for every numeric and string column that is not excluded."""
    return fit_rules(df, *columns_by_type(df, exclude), max_categories)
