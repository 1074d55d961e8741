"""Column selection by type and schema alignment between two datasets."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tabwright.functions.columns import (
    column_types,
    is_floating,
    is_numeric,
    is_string,
    quote_identifier,
    select_columns,
)
from tabwright.runtime import create_local_df


class ColumnLists(NamedTuple):
    numeric: list[str]
    categorical: list[str]


def columns_by_type(df: DataFrame, exclude: Collection[str] = ()) -> ColumnLists:
    """Return the numeric and string column names in schema order. Unknown names in ``exclude`` are ignored."""
    fields = [field for field in df.schema if field.name not in exclude]
    return ColumnLists(
        numeric=[field.name for field in fields if is_numeric(field.dataType)],
        categorical=[field.name for field in fields if is_string(field.dataType)],
    )


class ColumnKind(NamedTuple):
    column_name: str
    column_no: int
    data_type: str
    present_count: int
    kind: str


def _classify_column(data_type: DataType, present_count: int) -> str:
    if not is_numeric(data_type) and not is_string(data_type):
        return "other"
    if not present_count:
        return "empty"
    return "categorical" if is_string(data_type) else "numeric"


def classify_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[ColumnKind]:
    """Classify each column as ``excluded``, ``other``, ``empty``, ``categorical`` or ``numeric`` in a single scan.

    A column is empty if it contains only null and NaN, so no rule can be fitted on it.
    """
    types = column_types(df)
    value_exprs = [
        (
            f"nanvl({quote_identifier(name)}, null)"
            if is_floating(types[name])
            else quote_identifier(name)
        )
        for name in types
    ]
    counts = df.agg(
        F.expr(f"array({', '.join(f'count({expr})' for expr in value_exprs)})")
    ).first()[0]
    return [
        ColumnKind(
            name,
            position,
            data_type.simpleString(),
            count,
            "excluded" if name in exclude else _classify_column(data_type, count),
        )
        for position, ((name, data_type), count) in enumerate(
            zip(types.items(), counts), 1
        )
    ]


class ColumnMatch(NamedTuple):
    column_name: str
    presence: str
    ctl_type: str | None
    test_type: str | None
    compatible: bool


@dataclass(frozen=True)
class SchemaAlignment:
    """Two datasets projected to their compatible columns, in control order, and the match result for every column."""

    control: DataFrame
    test: DataFrame
    matches: list[ColumnMatch]

    @property
    def mismatches(self) -> list[ColumnMatch]:
        return [match for match in self.matches if not match.compatible]

    def report(self) -> DataFrame:
        schema = "column_name string, presence string, ctl_type string, test_type string, compatible boolean"
        return create_local_df(self.control.sparkSession, self.matches, schema)


def _match_column(
    name: str, control_type: DataType | None, test_type: DataType | None
) -> ColumnMatch:
    if test_type is None:
        return ColumnMatch(
            name, "control_only", control_type.simpleString(), None, False
        )
    if control_type is None:
        return ColumnMatch(name, "test_only", None, test_type.simpleString(), False)
    compatible = control_type.simpleString() == test_type.simpleString() or (
        is_numeric(control_type) and is_numeric(test_type)
    )
    return ColumnMatch(
        name, "both", control_type.simpleString(), test_type.simpleString(), compatible
    )


def align_schemas(control: DataFrame, test: DataFrame) -> SchemaAlignment:
    """Match columns by exact name. They are compatible if their types are equal or both numeric. No rows are read."""
    control_types = column_types(control)
    test_types = column_types(test)
    matches = [
        _match_column(name, control_types.get(name), test_types.get(name))
        for name in control_types | test_types
    ]
    compatible_columns = [match.column_name for match in matches if match.compatible]
    return SchemaAlignment(
        select_columns(control, compatible_columns),
        select_columns(test, compatible_columns),
        matches,
    )
