"""Fixed-schema views of preprocessed tables.

One-hot indicator columns are named after category values, so the schema changes with every fit. These views keep it
fixed by collapsing each field's indicators into a single ``<field>_slot`` column: the rank of the active indicator.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.functions.naming import SCALED_PREFIX, build_indicator_names
from tabwright.operators.encoding import active_slot
from tabwright.operators.rules import PreprocessingRules


def scaled_view(
    preprocessed_df: DataFrame,
    rules: PreprocessingRules,
    passthrough_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Select ``passthrough_cols``, all slots and each numeric column's ``scl_`` column (null if no scaler was fitted)."""
    indicator_names = build_indicator_names(rules.vocabularies)
    slot_exprs = [
        active_slot(indicator_names.get(name, [])).alias(f"{name}_slot")
        for name in rules.categorical
    ]
    existing_cols = set(preprocessed_df.columns)
    scaled_cols = [SCALED_PREFIX + name for name in numeric_cols]
    return preprocessed_df.select(
        *passthrough_cols,
        *slot_exprs,
        *[
            name if name in existing_cols else F.expr(f"double(null) AS {name}")
            for name in scaled_cols
        ],
    )


def role_view(
    training_df: DataFrame, rules: PreprocessingRules, schema_ddl: str
) -> DataFrame:
    """Conform a table built from field roles to ``schema_ddl``. Columns that the roles do not produce are null."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema_ddl)
    }
    indicator_names = build_indicator_names(rules.vocabularies)
    column_exprs = {
        name: F.col(name) for name in training_df.columns if name in column_types
    }
    column_exprs |= {
        f"{name}_slot": active_slot(indicator_names.get(name, []))
        for name in rules.categorical
    }
    return training_df.select(
        *[
            column_exprs.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ]
    )
