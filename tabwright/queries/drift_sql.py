"""DuckDB SQL equivalents of the ``drift`` queries."""

from collections.abc import Iterable

from tabwright.operators.summary import STATISTICS
from tabwright.queries.shared_sql import (
    SHARED_NUMERIC_TYPES,
    VALID_RECORDS,
    unpivot_categories_sql,
    comma_join,
    unpivot_numeric_sql,
    rank_categories_sql,
    statistics_sql,
    vocabulary,
)
from tabwright.queries.tables import CORE_NUMERIC_COLUMNS, CORE_STRING_COLUMNS


def _profile_sql(
    source: str, control: str, numbers: Iterable[str], texts: Iterable[str], prefix: str
) -> str:
    indicator_expr = "(cell.category IS NOT DISTINCT FROM known.category)::DOUBLE"
    return f"""
        SELECT column_name, 0 AS slot, NULL::VARCHAR AS category, {statistics_sql(prefix)}
        FROM {unpivot_numeric_sql(source, numbers)} GROUP BY column_name
        UNION ALL
        SELECT column_name, slot, known.category, {statistics_sql(prefix, indicator_expr)}
        FROM {vocabulary(control, texts)} known JOIN {unpivot_categories_sql(source, texts)} cell USING (column_name)
        GROUP BY column_name, slot, known.category"""


def _comparison_sql(
    test_source: str, numbers: Iterable[str], texts: Iterable[str]
) -> str:
    return f"""
        WITH test AS MATERIALIZED (SELECT * FROM {test_source})
        SELECT c.*, t.* EXCLUDE (column_name, slot, category)
        FROM ({_profile_sql("customer_features", "customer_features", numbers, texts, "ctl")}) c
        JOIN ({_profile_sql("test", "customer_features", numbers, texts, "test")}) t USING (column_name, slot)"""


PROFILE_COLUMNS = _profile_sql(
    source="account_activity",
    control="account_activity",
    numbers=["amount", "duration_s"],
    texts=["activity_type", "channel", "reason_code", "terminal_code"],
    prefix="value",
)

COMPARE_DATASETS = _comparison_sql(
    "customer_features_next", SHARED_NUMERIC_TYPES, ["node", *CORE_STRING_COLUMNS]
)

PUBLISHED_PROFILES = f"""
    SELECT unnest(['ctl', 'test']) AS side, column_name, slot, category,
           {comma_join(f'unnest([ctl_{name}, test_{name}]) AS "{name}"' for name in STATISTICS)}
    FROM ({COMPARE_DATASETS})"""

COMPARE_SERVING_TO_TRAINING = _comparison_sql(
    VALID_RECORDS, CORE_NUMERIC_COLUMNS, CORE_STRING_COLUMNS
)

COMPARE_BY_NODE = f"""
    SELECT node, column_name, {statistics_sql("ctl", "if(is_test, NULL, x)")}, {statistics_sql("test", "if(is_test, x, NULL)")}
    FROM (FROM {unpivot_numeric_sql("customer_features", SHARED_NUMERIC_TYPES, "node, false AS is_test,")}
          UNION ALL FROM {unpivot_numeric_sql("customer_features_next", SHARED_NUMERIC_TYPES, "node, true AS is_test,")})
    GROUP BY node, column_name"""

MONTHLY_ACTIVITY = """
    SELECT date_trunc('month', occurred_at)::DATE AS month, customer_key, count(*) AS activity_count,
           sum(amount)::DECIMAL(22, 2) AS amount_total, sum(duration_s)::BIGINT AS contact_seconds
    FROM account_activity GROUP BY 1, 2"""

COMPARE_ACTIVITY_MONTHS = f"""
    WITH monthly AS (SELECT *, month AS first_day FROM ({MONTHLY_ACTIVITY})),
    cells AS {unpivot_numeric_sql("monthly", ["activity_count", "amount_total", "contact_seconds"], "first_day,")}
    SELECT *
    FROM (SELECT strftime(first_day + INTERVAL 1 MONTH, '%Y-%m') AS test_month, column_name, {statistics_sql("ctl")}
          FROM cells GROUP BY ALL)
    JOIN (SELECT strftime(first_day, '%Y-%m') AS test_month, column_name, {statistics_sql("test")}
          FROM cells GROUP BY ALL) USING (test_month, column_name)"""

_OLD_RANKS = rank_categories_sql("customer_features", CORE_STRING_COLUMNS)

VOCABULARY_COVERAGE = f"""
    SELECT column_name, count(*) - count(category) AS null_rows,
           count(*) FILTER (slot <= 50) AS encoded_rows, count(*) FILTER (slot > 50) AS rare_rows,
           count(category) FILTER (slot IS NULL) AS unseen_rows,
           count(DISTINCT category) FILTER (slot IS NULL) AS unseen_values
    FROM {unpivot_categories_sql("customer_features_next", CORE_STRING_COLUMNS)} LEFT JOIN {_OLD_RANKS} USING (column_name, category)
    GROUP BY column_name"""

COMPARE_VOCABULARIES = f"""
    SELECT column_name, category,
           if(o.slot <= 50, o.slot, NULL) AS old_slot, if(n.slot <= 50, n.slot, NULL) AS new_slot,
           coalesce(o.row_count, 0) AS old_count, coalesce(n.row_count, 0) AS new_count,
           CASE WHEN old_slot IS NULL THEN 'added' WHEN new_slot IS NULL THEN 'dropped'
                WHEN old_slot = new_slot THEN 'same' ELSE 'moved' END AS change_kind
    FROM {_OLD_RANKS} o
    FULL JOIN {rank_categories_sql("customer_features_next", CORE_STRING_COLUMNS)} n USING (column_name, category)
    WHERE o.slot <= 50 OR n.slot <= 50"""
