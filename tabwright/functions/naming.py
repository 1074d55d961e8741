"""Naming rules for the columns added during feature preparation."""

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes for one-hot indicator, binary flag and standardized columns.
INDICATOR_PREFIX = "enc_"
FLAG_PREFIX = "flg_"
SCALED_PREFIX = "scl_"

# When a category is used in a column name, SEPARATORS are replaced with underscores and REMOVED_CHARS are dropped.
SEPARATORS = " .-"
REMOVED_CHARS = "+$"

_TOKEN_TABLE = str.maketrans(SEPARATORS, "_" * len(SEPARATORS), REMOVED_CHARS)


def sanitize_category(category: str) -> str:
    """Sanitize a category value for use in an indicator column name."""
    return category.translate(_TOKEN_TABLE)


def sanitize_category_column(category: Column) -> Column:
    """Apply the same rules as ``sanitize_category`` to a column."""
    return F.translate(category, SEPARATORS + REMOVED_CHARS, "_" * len(SEPARATORS))


def _fold_case(name: str) -> str:
    """Case-fold one character at a time, as Spark does when it resolves column names."""
    return "".join(
        (char.upper() if len(char.upper()) == 1 else char).lower()[0] for char in name
    )


def build_indicator_names(
    vocabularies: Mapping[str, Sequence[str]],
) -> dict[str, list[str]]:
    """Build a unique indicator column name, ``enc_<column>_<sanitized category>``, for each category.

    Names can collide because different categories may sanitize to the same string and Spark is case-insensitive. The
    higher-ranked category keeps the base name; later ones get the lowest unused suffix (``__2``, ``__3`` and so on).
    """
    used_names: set[str] = set()

    def reserve_unique_name(base_name: str) -> str:
        candidates = chain(
            [base_name], (f"{base_name}__{suffix}" for suffix in count(2))
        )
        name = next(
            candidate
            for candidate in candidates
            if _fold_case(candidate) not in used_names
        )
        used_names.add(_fold_case(name))
        return name

    return {
        column: [
            reserve_unique_name(
                f"{INDICATOR_PREFIX}{column}_{sanitize_category(category)}"
            )
            for category in categories
        ]
        for column, categories in vocabularies.items()
    }
