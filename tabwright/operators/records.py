"""JSON serialization of rows for scoring: plain records, self-describing envelopes and columnar payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabwright.functions.columns import quoted_col, quote_identifier
from tabwright.functions.json_text import MICROSECOND_TIMESTAMPS, to_json
from tabwright.operators.batches import collect_batches

PAYLOAD_BATCH_ROWS = 1000


def row_struct(df: DataFrame) -> Column:
    return F.expr(f"struct({', '.join(map(quote_identifier, df.columns))})")


def rows_to_json(df: DataFrame, key: str) -> DataFrame:
    """Serialize each row as ``compact_json`` (its ``member_count`` non-null fields) and ``full_json`` (all fields)."""
    not_null_checks = ", ".join(
        f"{quote_identifier(name)} IS NOT NULL" for name in df.columns
    )
    return df.select(
        quoted_col(key),
        F.expr(f"size(array_remove(array({not_null_checks}), false)) AS member_count"),
        to_json(row_struct(df)).alias("compact_json"),
        to_json(row_struct(df), keep_nulls=True).alias("full_json"),
    )


def envelope(values_json: Column, schema: StructType) -> Column:
    """Wrap a record as ``{"vals": ..., "schema": ...}`` so that a scorer can decode it without an external schema."""
    return F.concat(
        F.lit('{"vals":'), values_json, F.lit(f',"schema":{schema.json()}}}')
    )


def to_envelopes(df: DataFrame) -> DataFrame:
    """Serialize each row as an ``envelope``, omitting null fields."""
    return df.select(envelope(to_json(row_struct(df)), df.schema).alias("envelope"))


def from_envelopes(envelopes: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``envelope`` into typed columns, keeping the raw envelope as the last column."""
    options = {**MICROSECOND_TIMESTAMPS, "mode": "FAILFAST"}
    decoded = F.from_json(
        "envelope", StructType([StructField("vals", schema)]), options
    )
    return envelopes.select(decoded.alias("decoded"), "envelope").select(
        "decoded.vals.*", "envelope"
    )


def get_first_record(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the minimum key. Computing that key first lets the scan skip other columns in most files."""
    min_key = df.agg(F.min(quoted_col(key))).first()[0]
    return (
        df.filter(quoted_col(key).eqNullSafe(min_key)).orderBy(quoted_col(key)).limit(1)
    )


def to_columnar_payloads(
    df: DataFrame,
    key: str,
    batch_size: int = PAYLOAD_BATCH_ROWS,
    cuts: Sequence[float] | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Batch rows in order of a unique numeric key and serialize each batch as ``{"payload", "df_schema"}``.

    ``payload`` maps each field to an array of the batch's values. Nulls are included to keep the arrays aligned by
    row. If the input has duplicate rows, ``drop_copies`` deduplicates them by key without an extra shuffle.
    """
    rows = F.col("rows")
    payload = F.struct(*[rows["row"][name].alias(name) for name in df.columns])
    schema_suffix = F.lit(f',"df_schema":{df.schema.json()}}}')
    payload_json = F.concat(
        F.lit('{"payload":'), to_json(payload, keep_nulls=True), schema_suffix
    )
    return collect_batches(
        df, key, row_struct(df), batch_size, cuts, drop_copies
    ).select(
        "batch_no",
        F.size(rows).alias("row_count"),
        F.element_at(rows, 1)["key"].alias("first_key"),
        F.element_at(rows, -1)["key"].alias("last_key"),
        payload_json.alias("payload_json"),
    )
