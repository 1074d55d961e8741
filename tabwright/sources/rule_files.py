"""Persist fitted rules as human-readable JSON files in a single folder on shared storage."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.recipes import Recipe
from tabwright.operators.rules import PreprocessingRules
from tabwright.operators.scaling import Scaler
from tabwright.sources import files


def _is_string(value: Any) -> bool:
    return isinstance(value, str)


def _is_number(value: Any) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def _is_string_list(value: Any) -> bool:
    return isinstance(value, list) and all(map(_is_string, value))


def _is_number_map(value: Any) -> bool:
    return isinstance(value, dict) and all(
        number is None or _is_number(number) for number in value.values()
    )


@dataclass(frozen=True)
class RuleFolder:
    """Saves and loads rule sets, individually or together. Saving overwrites existing files.

    Loading raises ``FileNotFoundError`` for a missing file and ``CorruptFileError`` for a corrupt one.
    """

    spark: SparkSession
    path: str

    def _save(self, name: str, content: Mapping[str, Any]) -> None:
        files.write_json(self.spark, f"{self.path}/{name}.json", content)

    def _load(
        self, name: str, validator: Callable[[Any], bool], required: Sequence[str] = ()
    ) -> dict[str, Any]:
        path = f"{self.path}/{name}.json"
        content = files.read_json(self.spark, path)
        if (
            not isinstance(content, dict)
            or not all(map(validator, content.values()))
            or set(required) - set(content)
        ):
            raise files.CorruptFileError(f"{path} does not hold {name}")
        return content

    def save_columns(
        self,
        numeric: Sequence[str],
        categorical: Sequence[str],
        coded: Sequence[str] = (),
    ) -> None:
        self._save(
            "columns", {"numeric": numeric, "categorical": categorical, "coded": coded}
        )

    def load_columns(self) -> tuple[list[str], list[str], list[str]]:
        """Return the numeric columns, the categorical columns, and the categorical columns stored as numbers."""
        columns = self._load("columns", _is_string_list, ["numeric", "categorical"])
        return columns["numeric"], columns["categorical"], columns.get("coded", [])

    def save_modes(self, modes: Mapping[str, str]) -> None:
        self._save("modes", modes)

    def load_modes(self) -> dict[str, str]:
        return self._load("modes", _is_string)

    def save_means(self, means: Mapping[str, float]) -> None:
        self._save("means", means)

    def load_means(self) -> dict[str, float]:
        return self._load("means", _is_number)

    def save_vocabularies(self, vocabularies: Mapping[str, Sequence[str]]) -> None:
        self._save("vocabularies", vocabularies)

    def load_vocabularies(self) -> dict[str, list[str]]:
        return self._load("vocabularies", _is_string_list)

    def save_scalers(self, scalers: Mapping[str, Scaler]) -> None:
        stats = {
            stat: {name: getattr(scaler, stat) for name, scaler in scalers.items()}
            for stat in Scaler._fields
        }
        self._save("scalers", stats)

    def load_scalers(self) -> dict[str, Scaler]:
        stats = self._load("scalers", _is_number_map, Scaler._fields)
        if stats["mu"].keys() != stats["sigma"].keys() or None in stats["mu"].values():
            raise files.CorruptFileError(
                f"{self.path}/scalers.json needs both mu and sigma for each column"
            )
        return {
            name: Scaler(mu, stats["sigma"][name]) for name, mu in stats["mu"].items()
        }

    def save(self, rules: PreprocessingRules) -> None:
        # Clear the column lists first and write them last, so that a partially overwritten folder fails to load.
        self._save("columns", {})
        self.save_modes(rules.modes)
        self.save_means(rules.means)
        self.save_vocabularies(rules.vocabularies)
        self.save_scalers(rules.scalers)
        self.save_columns(rules.numeric, rules.categorical, rules.coded)

    def load(self) -> PreprocessingRules:
        numeric, categorical, coded = self.load_columns()
        modes = self.load_modes()
        vocabularies = self.load_vocabularies()
        means = self.load_means()
        scalers = self.load_scalers()
        unlisted = ({*modes, *vocabularies} - set(categorical)) | (
            {*means, *scalers} - set(numeric)
        )
        if unlisted:
            raise files.CorruptFileError(
                f"{self.path} has rules for columns that it does not list: {sorted(unlisted)}"
            )
        return PreprocessingRules(
            numeric, categorical, modes, means, vocabularies, scalers, coded
        )

    def save_recipe(self, recipe: Recipe) -> None:
        self.save(recipe.rules)
        self._save(
            "flags", {"flags": recipe.flags, "yes_no_flags": recipe.yes_no_flags}
        )

    def load_recipe(self) -> Recipe:
        flags = self._load("flags", _is_string_list, ["flags", "yes_no_flags"])
        return Recipe(self.load(), flags["flags"], flags["yes_no_flags"])

    def save_record_schema(self, schema: StructType) -> None:
        """Save the schema of the raw records that the rules were fitted on."""
        files.write_schema(self.spark, f"{self.path}/record_schema.json", schema)

    def load_record_schema(self) -> StructType:
        return files.read_schema(self.spark, f"{self.path}/record_schema.json")
