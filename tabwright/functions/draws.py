"""Deterministic sampling based on a seeded hash of each row's key.

Unlike ``rand``, hashing the key gives the same result regardless of partitioning, across task retries and in later
monthly runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted_col

DEFAULT_SEED = 1928


def draw(key: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash each key to a uniformly distributed signed 64-bit integer. Different salts give independent values.

    The key is cast to a string before hashing, so widening its type does not change the result.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), quoted_col(key).cast("string"))


def is_sampled(
    key: str, probability: float, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a boolean column that selects each key with the given probability."""
    if probability < 0:
        raise ValueError(f"a probability cannot be negative: {probability}")
    if probability >= 1:
        return F.lit(True)
    return draw(key, salt, seed) < int(probability * 2**64) - 2**63
