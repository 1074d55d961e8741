"""Read the manually maintained field role list. It has about one row per column, so it is collected to the driver."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.roles import resolve_field_roles
from tabwright.sources.files import CorruptFileError
from tabwright.sources.tables import CSV_DIALECT

# Accepted header names for the role column.
ROLE_COLUMN_NAMES = ("field_type", "type")


def roles_from_table(roles_df: DataFrame) -> dict[str, str | None]:
    """Resolve field roles from a DataFrame with ``line_no``, ``field_nm`` and ``field_type`` columns."""
    sorted_rows = sorted(
        roles_df.select("line_no", "field_nm", "field_type").collect(),
        key=lambda row: row.line_no,
    )
    return resolve_field_roles((row.field_nm, row.field_type) for row in sorted_rows)


def roles_from_csv(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Read field roles from a single CSV file whose header has ``field_nm`` and one of ``ROLE_COLUMN_NAMES``."""
    # multiLine prevents file splitting, which preserves row order. Only unquoted empty values are read as null.
    roles_df = spark.read.options(**CSV_DIALECT).csv(
        path, multiLine=True, nullValue="\0"
    )
    role_column = next(
        (name for name in ROLE_COLUMN_NAMES if name in roles_df.columns), None
    )
    if "field_nm" not in roles_df.columns or role_column is None:
        raise CorruptFileError(
            f"{path} needs a header with field_nm and one of {ROLE_COLUMN_NAMES}"
        )
    return resolve_field_roles(roles_df.select("field_nm", role_column).collect())


def read_roles(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Read field roles in their listed order. Paths ending in ``.csv`` are read as CSV, all others as Parquet."""
    return (
        roles_from_csv(spark, path)
        if path.lower().endswith(".csv")
        else roles_from_table(spark.read.parquet(path))
    )
