"""Recipes that transform raw fields into model features in a fixed order: numeric, flags, indicators, yes/no flags."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tabwright.functions.columns import column_types, select_columns
from tabwright.functions.naming import FLAG_PREFIX, build_indicator_names
from tabwright.operators.encoding import one_hot
from tabwright.operators.flags import add_yes_no_flags, fill_flags
from tabwright.operators.roles import RoleSelection
from tabwright.operators.rules import (
    PreprocessingRules,
    SkippedColumn,
    fit_rules,
    fit_rules_by_type,
)


class MissingFeatureError(ValueError):
    """Raised when a field required by a model is missing or has an incompatible type."""


class Feature(NamedTuple):
    """A model feature and its source column. ``slot`` and ``category`` are set for one-hot indicators."""

    name: str
    column_name: str
    slot: int = 0
    category: str | None = None


@dataclass(frozen=True)
class Recipe:
    """Fitted preprocessing rules and the fields treated as flags. Scaling is skipped, as tree models do not need it."""

    rules: PreprocessingRules
    flags: list[str] = field(default_factory=list)
    yes_no_flags: list[str] = field(default_factory=list)

    def _derived(self) -> list[Feature]:
        indicator_names = build_indicator_names(self.rules.vocabularies)
        indicators = [
            Feature(name, source, slot, category)
            for source, vocabulary in self.rules.vocabularies.items()
            for slot, (name, category) in enumerate(
                zip(indicator_names[source], vocabulary), 1
            )
        ]
        flags = [Feature(name, name) for name in self.flags]
        return [
            *flags,
            *indicators,
            *[Feature(FLAG_PREFIX + name, name) for name in self.yes_no_flags],
        ]

    @property
    def columns(self) -> list[str]:
        """The training table columns, including numeric fields that were empty at fit time and are not imputed."""
        return [*self.rules.numeric, *[feature.name for feature in self._derived()]]

    @property
    def features(self) -> list[Feature]:
        """The model features in vector order. Their values are never null or NaN."""
        return [
            *[
                Feature(name, name)
                for name in self.rules.numeric
                if name in self.rules.means
            ],
            *self._derived(),
        ]

    def unusable_fields(self, df: DataFrame) -> list[SkippedColumn]:
        """Return the recipe's fields that are missing from ``df`` or have an incompatible type."""
        types = column_types(df)
        expected_types = dict.fromkeys(
            self.flags, NumericType | BooleanType
        ) | dict.fromkeys(self.yes_no_flags, StringType)
        return self.rules.skipped_columns(df) + [
            SkippedColumn(name, "type_changed" if name in types else "absent")
            for name, expected_type in expected_types.items()
            if not isinstance(types.get(name), expected_type)
        ]

    def blank_unusable_fields(self, df: DataFrame) -> DataFrame:
        """Set unusable fields to null so that they are imputed like any other missing value."""
        types = dict.fromkeys([*self.rules.categorical, *self.yes_no_flags], "string")
        types |= dict.fromkeys([*self.rules.coded, *self.flags], "int")
        null_columns = {
            name: F.lit(None).cast(types.get(name, "double"))
            for name, _ in self.unusable_fields(df)
        }
        return df.withColumns(null_columns)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute and derive flags, keeping other columns. Raise ``MissingFeatureError`` if a feature is unusable."""
        required = {feature.column_name for feature in self.features}
        errors = [
            f"{name} ({reason})"
            for name, reason in self.unusable_fields(df)
            if name in required
        ]
        if errors:
            raise MissingFeatureError(f"unusable model features: {', '.join(errors)}")
        return self.rules.fill(
            add_yes_no_flags(fill_flags(df, self.flags), self.yes_no_flags)
        )

    def training_table(
        self, df: DataFrame, key: str, targets: Sequence[str]
    ) -> DataFrame:
        """Apply the recipe and select only the key, the recipe's columns and the targets, in that order."""
        return select_columns(
            one_hot(self.fill(df), self.rules.vocabularies),
            [key, *self.columns, *targets],
        )


def fit_recipe_by_type(df: DataFrame, exclude: Collection[str] = ()) -> Recipe:
    """Fit a recipe that treats numeric columns as numeric features and string columns as categorical features."""
    return Recipe(fit_rules_by_type(df, exclude))


def fit_recipe_by_role(df: DataFrame, selection: RoleSelection) -> Recipe:
    """Fit a recipe that preprocesses each exported field according to its role."""
    return Recipe(
        rules=fit_rules(
            df, selection.with_role("num", "num_model"), selection.with_role("cat")
        ),
        flags=selection.with_role("flag_default_false", "flag_default_null"),
        yes_no_flags=selection.with_role("flag_yn"),
    )
