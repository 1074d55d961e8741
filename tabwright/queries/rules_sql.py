"""DuckDB SQL reference queries for ``rules``."""

from tabwright.queries.shared_sql import (
    BASE_NUMERIC_TYPES,
    unpivot_categories_sql,
    comma_join,
    impute_mean_sql,
    impute_mode_sql,
    unpivot_numeric_sql,
    vocabulary,
)
from tabwright.queries.tables import (
    CATEGORICAL_COLUMNS,
    CORE_FIELDS,
    CORE_NUMERIC_COLUMNS,
    CORE_STRING_COLUMNS,
)

FIT_MODE = f"""
    SELECT column_name, category AS mode_value, coalesce(row_count, 0) AS mode_count, null_count
    FROM (SELECT column_name, count(*) - count(category) AS null_count
          FROM {unpivot_categories_sql("customer_features", CORE_STRING_COLUMNS)} GROUP BY 1)
    LEFT JOIN (SELECT * FROM {vocabulary("customer_features", CORE_STRING_COLUMNS)} WHERE slot = 1) USING (column_name)"""

FIT_MEAN = f"""
    SELECT column_name, avg(x) AS mean_value, count(x) AS value_count, count(*) - count(x) AS missing_count
    FROM {unpivot_numeric_sql("customer_features", BASE_NUMERIC_TYPES)} GROUP BY 1"""

FIT_VOCABULARY = f"""
    WITH RECURSIVE entries AS (
        SELECT *, 'enc_' || column_name || '_' || translate(category, ' .-+$', '___') AS plain
        FROM {vocabulary("customer_features", CATEGORICAL_COLUMNS)}),
    named (column_name, slot, indicator_name, taken) AS (
        SELECT column_name, slot, plain, [lower(plain)] FROM entries WHERE slot = 1
        UNION ALL
        SELECT column_name, slot, free, list_append(taken, lower(free))
        FROM (SELECT e.column_name, e.slot, taken,
                     [name FOR name IN [plain] || [plain || '__' || n FOR n IN range(2, 52)]
                           IF NOT list_contains(taken, lower(name))][1] AS free
              FROM named JOIN entries e ON e.column_name = named.column_name AND e.slot = named.slot + 1))
    SELECT column_name, slot, category, row_count, indicator_name FROM entries JOIN named USING (column_name, slot)"""

SANITIZE_TOKEN = f"""
    SELECT column_name, lower(regexp_replace(regexp_replace(category, '[+$]', '', 'g'), '[ .-]', '_', 'g')) AS token,
           count(DISTINCT category) AS spellings, count(*) AS row_count, min(category) AS first_spelling
    FROM {unpivot_categories_sql("customer_features", CATEGORICAL_COLUMNS)} WHERE category IS NOT NULL GROUP BY column_name, token"""

FIT_SCALER = f"""
    SELECT column_name, count(x) AS value_count, avg(x) AS mu, stddev_samp(x) AS sigma
    FROM {unpivot_numeric_sql("household_attributes", [f"num_{i:03}" for i in range(1, 41)])} GROUP BY 1"""

RULES_ROUNDTRIP = f"""
    WITH filled AS MATERIALIZED (
        SELECT {impute_mode_sql("customer_features", CORE_STRING_COLUMNS)}, {impute_mean_sql("customer_features", BASE_NUMERIC_TYPES)}
        FROM customer_features),
    filled_cells AS (SELECT * FROM {unpivot_numeric_sql("filled", BASE_NUMERIC_TYPES)} WHERE x IS NOT NULL)
    SELECT 'mode' AS rule_kind, column_name, 0 AS slot, category AS text_value, NULL::DOUBLE AS number_value
    FROM {vocabulary("customer_features", CORE_STRING_COLUMNS)} v WHERE v.slot = 1
    UNION ALL SELECT 'vocabulary', column_name, slot, category, NULL FROM {vocabulary("filled", CORE_STRING_COLUMNS)}
    UNION ALL SELECT 'mean', column_name, 0, NULL, avg(x)
              FROM {unpivot_numeric_sql("customer_features", BASE_NUMERIC_TYPES)} WHERE x IS NOT NULL GROUP BY column_name
    UNION ALL SELECT 'mu', column_name, 0, NULL, avg(x) FROM filled_cells GROUP BY column_name
    UNION ALL SELECT 'sigma', column_name, 0, NULL, stddev_samp(x) FROM filled_cells GROUP BY column_name"""

REFRESH_RULES = f"""
    WITH months AS (SELECT {comma_join(CORE_FIELDS.names)} FROM customer_features
                    UNION ALL SELECT {comma_join(CORE_FIELDS.names)} FROM customer_features_next)
    SELECT column_name, 0 AS slot, NULL::VARCHAR AS category, count(x) AS value_count,
           avg(x) AS mu, stddev_samp(x) AS sigma
    FROM {unpivot_numeric_sql("months", CORE_NUMERIC_COLUMNS)} GROUP BY column_name
    UNION ALL SELECT column_name, slot, category, row_count, NULL, NULL FROM {vocabulary("months", CORE_STRING_COLUMNS)}"""
