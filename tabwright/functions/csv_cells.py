"""Column expressions for strict RFC 4180 CSV parsing.

Spark's built-in CSV reader repairs malformed quoting, skips blank lines and accepts numbers such as ``1,000`` or
``1d``. Every line of an input file must be accounted for, so these expressions reject such input instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

# Numeric formats: an integer is digits with an optional minus sign; a number may also have a fraction and an exponent.
INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A(?:-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|NaN)\z"

# Possessive quantifiers prevent backtracking, so matching stays linear in the cell length.
_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CELL_AND_COMMA_PATTERN = rf"({_CELL_PATTERN}),"
_VALID_LINE_PATTERN = rf"\A(?:(?:{_CELL_PATTERN}),)++\z"


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into an array of unquoted cells, preserving whitespace. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    parsed_cells = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_CELL_AND_COMMA_PATTERN), 1),
        _unquote,
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        terminated_line.rlike(_VALID_LINE_PATTERN), parsed_cells
    )


def parse_number(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as the given numeric type. Return null if it is malformed or out of range for that type."""
    pattern = INTEGER_PATTERN if isinstance(data_type, IntegralType) else NUMBER_PATTERN
    return F.when(cell.rlike(pattern), cell.try_cast(data_type))
