"""DuckDB SQL equivalents of the ``preparation`` queries. Role-based tables assume the provider's current field roles."""

from collections.abc import Sequence

from tabwright.queries.rules_sql import FIT_VOCABULARY
from tabwright.queries.shared_sql import (
    BASE_NUMERIC_TYPES,
    CUSTOMERS,
    PARSED_LINES,
    SHARED_NUMERIC_TYPES,
    comma_join,
    impute_mean_sql,
    mode_sql,
    impute_mode_sql,
    numeric_sql,
    apply_rules_sql,
    standardize_sql,
    slots,
    vocabulary,
)
from tabwright.queries.tables import (
    CATEGORICAL_COLUMNS,
    CORE_NUMERIC_COLUMNS,
    CORE_STRING_COLUMNS,
    YES_NO_FIELDS,
)

_YES_NO_FLAGS = comma_join(
    f"({name} IS NOT DISTINCT FROM 'Y')::INT AS flg_{name}" for name in YES_NO_FIELDS
)


def _fill_zero_sql(columns: Sequence[str]) -> str:
    return comma_join(f"coalesce({name}::INT, 0) AS {name}" for name in columns)


NORMALIZE_FLAGS = f"""
    SELECT customer_key, {_fill_zero_sql(["autopay", "paperless", "has_video"])}, opted_in, on_contract, {_YES_NO_FLAGS}
    FROM customer_features"""

IMPUTE_CATEGORICAL = f"""
    SELECT customer_key, {impute_mode_sql("customer_features", CATEGORICAL_COLUMNS[:5])}, opted_in, on_contract
    FROM customer_features_next"""


def _impute_null_as_category_sql(name: str) -> str:
    mode_expr = mode_sql("customer_features", name)
    null_count = f"count(*) FILTER ({name} IS NULL)"
    mode_count = f"count(*) FILTER ({name} = {mode_expr})"
    null_is_most_frequent = (
        f"(SELECT {null_count} > {mode_count} FROM customer_features)"
    )
    return f"coalesce({name}, CASE WHEN {null_is_most_frequent} THEN 'None' ELSE {mode_expr} END) AS {name}"


IMPUTE_NULL_AS_CATEGORY = f"""
    SELECT customer_key, {comma_join(map(_impute_null_as_category_sql, CORE_STRING_COLUMNS))} FROM customer_features"""

IMPUTE_NUMERIC = f"""
    SELECT customer_key, {impute_mean_sql("customer_features", SHARED_NUMERIC_TYPES)}, app_logins
    FROM customer_features_next"""


def _active_indicator_sql(name: str) -> str:
    predicate = f"column_name = '{name}' AND category = {name}::VARCHAR"
    return f"(SELECT indicator_name FROM names WHERE {predicate}) AS {name}_hot"


ONE_HOT = f"""
    WITH names AS MATERIALIZED ({FIT_VOCABULARY})
    SELECT customer_key, {comma_join(CATEGORICAL_COLUMNS)}, {comma_join(map(_active_indicator_sql, CATEGORICAL_COLUMNS))} FROM customer_features_next"""

STANDARDIZE = f"""
    SELECT customer_key, {comma_join(CORE_NUMERIC_COLUMNS)}, {standardize_sql("customer_features", CORE_NUMERIC_COLUMNS)}
    FROM customer_features_next"""

_NUMERIC_AND_STRING_COLUMNS = "* EXCLUDE (has_video, connected_on, services)"

FIT_TRANSFORM_ALL = apply_rules_sql(
    f"(SELECT {_NUMERIC_AND_STRING_COLUMNS} FROM customer_features)", BASE_NUMERIC_TYPES
)

APPLY_SAVED_RULES = apply_rules_sql(
    f"(SELECT {_NUMERIC_AND_STRING_COLUMNS} FROM customer_features_next)",
    SHARED_NUMERIC_TYPES,
)


def _role_dataset_sql(
    features: str, fit: str, numbers: Sequence[str], flags: Sequence[str]
) -> str:
    imputation_exprs = f"{impute_mode_sql(fit, CATEGORICAL_COLUMNS)}, {impute_mean_sql(fit, {name: SHARED_NUMERIC_TYPES[name] for name in numbers})}"
    return f"""
        WITH joined AS MATERIALIZED (SELECT * FROM {features} LEFT JOIN customer_targets USING (customer_key)),
             filled_fit AS MATERIALIZED (SELECT {imputation_exprs} FROM {fit}),
             filled AS MATERIALIZED (SELECT * REPLACE ({imputation_exprs}) FROM joined)
        SELECT customer_key, {comma_join(numbers)}, {_fill_zero_sql(flags)}, {slots("filled_fit", CATEGORICAL_COLUMNS)},
               {_YES_NO_FLAGS}, {_fill_zero_sql(["churned", "upgraded"])}
        FROM filled"""


_RAW_NUMERIC_COLUMNS = [
    "tenure_months",
    "monthly_charge",
    "balance",
    "support_calls",
    "data_kb",
]
_MODEL_SCORE_COLUMNS = ["upsell_propensity", "risk_index"]

FOLDED_TRAINING_MATRIX = _role_dataset_sql(
    features=f"(SELECT * FROM {PARSED_LINES} WHERE status = 'ok')",
    fit="joined",
    numbers=[*_RAW_NUMERIC_COLUMNS, *_MODEL_SCORE_COLUMNS],
    flags=["autopay", "paperless"],
)

BUILD_VALIDATION_DATASET = _role_dataset_sql(
    features="customer_features_next",
    fit="customer_features",
    numbers=[*_RAW_NUMERIC_COLUMNS, "outage_minutes", *_MODEL_SCORE_COLUMNS],
    flags=["autopay", "has_video", "paperless"],
)

_VOCABULARY_LISTS = comma_join(
    f"(SELECT coalesce(list(category ORDER BY slot), []) FROM {vocabulary('filled', [name])}) AS {name}_values"
    for name in CORE_STRING_COLUMNS
)
_INDICATOR_LISTS = " || ".join(
    f"[(known = {name})::DOUBLE FOR known IN {name}_values]"
    for name in CORE_STRING_COLUMNS
)

SPLIT_FEATURES_LABEL = f"""
    WITH once AS MATERIALIZED (SELECT DISTINCT ON (customer_key) * FROM customer_features),
         filled AS MATERIALIZED (
             SELECT customer_key, {impute_mode_sql("once", CORE_STRING_COLUMNS)}, {impute_mean_sql("once", BASE_NUMERIC_TYPES)}
             FROM once),
         vectors AS (
             SELECT customer_key,
                    [x FOR x IN [{comma_join(map(numeric_sql, BASE_NUMERIC_TYPES))}] IF x IS NOT NULL]
                    || {_INDICATOR_LISTS} AS features
             FROM (SELECT *, {_VOCABULARY_LISTS} FROM filled))
    SELECT customer_key, y_true, len(features)::INT AS feature_count, features
    FROM vectors JOIN {CUSTOMERS} USING (customer_key)"""
