"""Convert nullable flags and Y/N fields to 0/1 model inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

from tabwright.functions.columns import (
    quoted_col,
    column_types,
    is_numeric,
    nan_as_null,
)
from tabwright.functions.naming import FLAG_PREFIX

# Only this exact value is treated as yes.
YES = "Y"


def _fill_missing_with_zero(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return F.coalesce(quoted_col(name).cast("int"), F.lit(0))
    if not is_numeric(data_type):
        raise TypeError(
            f"{name} is {data_type.simpleString()}, but a flag or target must be numeric or boolean"
        )
    return F.coalesce(nan_as_null(name, data_type), F.lit(0).cast(data_type))


def fill_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns``, filling null and NaN with 0 and casting booleans to 0/1. Other numbers are unchanged."""
    types = column_types(df)
    return df.withColumns(
        {name: _fill_missing_with_zero(name, types[name]) for name in columns}
    )


def add_yes_no_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``flg_<column>``: 1 for exactly ``Y``, and 0 for anything else, including null."""
    return df.withColumns(
        {
            FLAG_PREFIX + name: quoted_col(name).eqNullSafe(YES).cast("int")
            for name in columns
        }
    )
