"""Identifiers and literals that are safe for any data, and the shared notion of a missing value."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType


def quote_identifier(name: str) -> str:
    """``name`` as a SQL identifier. Indicator names come from data and may hold dots, blanks or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return F.col(quote_identifier(name))


def string_array_literal(texts: Iterable[str]) -> str:
    """A SQL literal for an array of texts from the data, which is much quicker to build than one ``lit`` per text.

    The texts are spelled in hexadecimal, so no quote, backslash or ``${variable}`` in them can be misread.
    """
    literals = ", ".join(f"X'{text.encode().hex()}'" for text in texts)
    return f"cast(array({literals}) AS array<string>)"


def double_array_literal(numbers: Iterable[float]) -> str:
    """A SQL literal for an array of doubles. Going through text keeps every digit, and also infinities."""
    listed = ",".join(str(float(number)) for number in numbers)
    return f"cast(array_remove(split('{listed}', ','), '') AS array<double>)"


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.selectExpr(*map(quote_identifier, names))


def column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def is_numeric(data_type: DataType | None) -> bool:
    return isinstance(data_type, NumericType)


def is_string(data_type: DataType | None) -> bool:
    return isinstance(data_type, StringType)


def is_floating(data_type: DataType | None) -> bool:
    return isinstance(data_type, DoubleType | FloatType)


def nan_as_null(name: str, data_type: DataType = DoubleType()) -> Column:
    """The column with NaN turned into null, so that both count as missing. The type is kept."""
    if is_floating(data_type):
        return F.expr(
            f"nanvl({quote_identifier(name)}, cast(null AS {data_type.simpleString()}))"
        )
    return quoted_col(name)


def any_of(conditions: Iterable[str]) -> Column:
    """True if any of the SQL conditions is. Unlike a chain of ``OR``, it stays flat for hundreds of columns."""
    return F.expr(f"true IN ({', '.join(['false', *conditions])})")


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that later steps use many times.

    After a plain ``withColumn``, the optimizer would copy the expression into every filter that mentions it. The
    output of a generator is never copied, so a one-element ``explode`` keeps it at one evaluation per row.
    """
    return df.withColumn(name, F.explode(F.array(value)))
