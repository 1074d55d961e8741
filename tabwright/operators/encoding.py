"""One-hot encoding of categories as named 0/1 columns."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifier, string_array_literal
from tabwright.functions.naming import build_indicator_names


def vocabulary_slot(name: str, vocabulary: Sequence[str]) -> Column:
    """Return the value's 1-based index in the vocabulary, or 0 for null, rare and unseen values."""
    return F.expr(
        f"int(nvl(array_position({string_array_literal(vocabulary)}, string({quote_identifier(name)})), 0))"
    )


def one_hot(
    df: DataFrame,
    vocabularies: Mapping[str, Sequence[str]],
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Add one 0/1 column per vocabulary entry, in vocabulary order. Source columns are kept, and no level is dropped.

    If ``columns`` is given, only those are encoded. Each value is looked up once, and its indicators use integer
    comparisons. Null, rare and unseen values are encoded as all zeros.
    """
    index_exprs, indicators = {}, {}
    for source_col, names in build_indicator_names(vocabularies).items():
        if columns is None or source_col in columns:
            index_col = f"__slot_{len(index_exprs)}"
            index_exprs[index_col] = vocabulary_slot(
                source_col, vocabularies[source_col]
            )
            indicators |= {
                name: f"int({index_col} = {index}) AS {quote_identifier(name)}"
                for index, name in enumerate(names, 1)
            }
    passthrough_cols = [
        quote_identifier(name) for name in df.columns if name not in indicators
    ]
    return df.withColumns(index_exprs).selectExpr(
        *passthrough_cols, *indicators.values()
    )


def active_slot(indicators: Sequence[str]) -> Column:
    """Return the 1-based index of the indicator set to 1 for a one-hot encoded column, or 0 if none is set.

    The lambda keeps the indicators out of whole-stage codegen. Hundreds of them in one generated method would exceed
    the JVM's 8,000-byte JIT compilation limit, and the stage would process every row in interpreted bytecode.
    """
    if not indicators:
        return F.lit(0)
    active_mask_sql = f"transform(array({', '.join(map(quote_identifier, indicators))}), indicator -> indicator = 1)"
    return F.expr(f"int(array_position({active_mask_sql}, true))")
