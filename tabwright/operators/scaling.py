"""Standardization of numeric columns to zero mean and unit variance."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifier
from tabwright.functions.naming import SCALED_PREFIX
from tabwright.operators.summary import Moments

# Z-scores below this magnitude are rounding error around the mean and are set to 0.
ZERO_TOLERANCE = 1e-9


class Scaler(NamedTuple):
    """Mean and sample standard deviation of a column; ``sigma`` is None if it had a single value."""

    mu: float
    sigma: float | None


def fit_scalers(moments: Mapping[str, Moments]) -> dict[str, Scaler]:
    """Fit a scaler for each column that has at least one value."""
    return {
        name: Scaler(stats.mean, stats.stddev)
        for name, stats in moments.items()
        if stats.count
    }


def _z_score(name: str, scaler: Scaler) -> Column:
    if not scaler.sigma:
        return F.expr("double(null)")
    z_score_sql = f"(nanvl(double({quote_identifier(name)}), null) - double('{float(scaler.mu)}')) / double('{float(scaler.sigma)}')"
    return F.expr(f"if(abs({z_score_sql}) < {ZERO_TOLERANCE}D, 0D, {z_score_sql})")


def standardize(
    df: DataFrame, scalers: Mapping[str, Scaler], columns: Collection[str] | None = None
) -> DataFrame:
    """Add ``scl_<column>`` = (value - mu) / sigma, unclipped. It is null for missing values and zero-variance columns.

    If ``columns`` is given, only those columns are scaled. Scalers for columns not in ``df`` are ignored.
    """
    selected = set(df.columns) if columns is None else set(df.columns) & set(columns)
    return df.withColumns(
        {
            SCALED_PREFIX + name: _z_score(name, scaler)
            for name, scaler in scalers.items()
            if name in selected
        }
    )
