"""Binary search in an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import with_non_inlined_column


def with_bucket_index(
    df: DataFrame, name: str, boundaries: Column, value: Column, max_boundaries: int
) -> DataFrame:
    """Add column ``name`` with the number of ``boundaries`` less than or equal to ``value``, or 0 for a null value.

    ``boundaries`` must be sorted ascending and have at most ``max_boundaries`` elements. The binary search is unrolled
    into one small projection per step so that it uses codegen, whereas a higher-order function would be interpreted.
    """
    df = df.withColumns({"__cuts": boundaries, "__value": value, "__found": F.lit(0)})
    for power in reversed(range(max_boundaries.bit_length())):
        next_index = f"__found + {2**power}"
        df = df.withColumn(
            "__found",
            F.expr(
                f"if(get(__cuts, {next_index} - 1) <= __value, {next_index}, __found)"
            ),
        )
    # When tracing a join key or pushing down a filter, the optimizer would otherwise inline the steps, tripling the
    # expression size with each one.
    return with_non_inlined_column(
        df.drop("__cuts", "__value"), name, F.col("__found")
    ).drop("__found")
