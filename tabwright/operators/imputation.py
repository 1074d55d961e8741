"""Missing value imputation: mode for categorical columns, mean for numeric columns."""

import math
from collections.abc import Collection, Mapping
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FloatType, IntegralType

from tabwright.functions.columns import column_types, nan_as_null
from tabwright.operators.summary import TableSummary

# Placeholder category used when null is a candidate for the mode.
NULL_CATEGORY = "None"


def fit_modes(summary: TableSummary, null_as_category: bool = False) -> dict[str, str]:
    """Return the mode of each categorical column, exactly as stored. Columns with no values are omitted.

    With ``null_as_category``, a column that has no values, or more nulls than occurrences of its mode, maps to
    ``NULL_CATEGORY`` instead, which preserves missingness as a signal for the model.
    """
    modes = {}
    for name, counts in summary.categories.items():
        mode = next(iter(counts), None)
        if null_as_category and (
            mode is None or summary.null_counts[name] > counts[mode]
        ):
            mode = NULL_CATEGORY
        if mode is not None:
            modes[name] = mode
    return modes


def fit_means(summary: TableSummary) -> dict[str, float]:
    """Return the mean of each numeric column. Columns with no values are omitted."""
    return {
        name: moments.mean for name, moments in summary.moments.items() if moments.count
    }


def cast_fill_value(mean: float, data_type: DataType) -> float:
    """Return the value ``impute_missing`` writes to a column of this type. Integers are truncated toward zero."""
    if isinstance(data_type, IntegralType):
        return float(math.trunc(mean))
    if isinstance(data_type, DecimalType):
        quantum = Decimal(1).scaleb(-data_type.scale)
        return float(
            Decimal(repr(mean)).quantize(
                quantum, ROUND_HALF_UP, Context(prec=data_type.precision + 1)
            )
        )
    return float(np.float32(mean)) if isinstance(data_type, FloatType) else mean


def impute_missing(
    df: DataFrame,
    fill_values: Mapping[str, str | float],
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Replace null and NaN with each column's fill value, preserving the column's name and type.

    If ``columns`` is given, only those columns are imputed. Fill values for columns not in ``df`` are ignored.
    """
    return df.withColumns(
        {
            name: F.coalesce(
                nan_as_null(name, data_type),
                F.lit(fill_values[name]).cast(data_type.simpleString()),
            )
            for name, data_type in column_types(df).items()
            if name in fill_values and (columns is None or name in columns)
        }
    )
