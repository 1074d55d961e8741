"""DuckDB SQL reference queries for the final output of ``streams``."""

from tabwright.queries.shared_sql import (
    CONFUSION_COUNTS,
    CORE_NUMERIC_TYPES,
    PREDICTIONS,
    CLASSIFICATION_METRICS,
    VALID_RECORDS,
    unpivot_numeric_sql,
    apply_rules_sql,
    statistics_sql,
)
from tabwright.queries.tables import CORE_NUMERIC_COLUMNS

STREAM_APPLY_RULES = apply_rules_sql(
    f"(SELECT * EXCLUDE (sent_at) FROM {VALID_RECORDS})", CORE_NUMERIC_TYPES
)

STREAM_LATEST_RECORDS = f"""
    SELECT customer_key, * EXCLUDE (customer_key) FROM {VALID_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY sent_at DESC, record_id DESC) = 1"""

STREAM_DAILY_PROFILE = f"""
    WITH sound AS MATERIALIZED {VALID_RECORDS}
    SELECT sent_day, c.*, t.* EXCLUDE (sent_day, column_name)
    FROM (SELECT column_name, {statistics_sql("ctl")} FROM {unpivot_numeric_sql("customer_features", CORE_NUMERIC_COLUMNS)} GROUP BY ALL) c
    JOIN (SELECT sent_at::DATE AS sent_day, column_name, {statistics_sql("test")}
          FROM {unpivot_numeric_sql("sound", CORE_NUMERIC_COLUMNS, "sent_at,")} GROUP BY ALL) t USING (column_name)"""

STREAM_CONFUSION_MATRIX = f"""
    SELECT model_name, scored_at::DATE AS scored_day, {CONFUSION_COUNTS}, {CLASSIFICATION_METRICS}
    FROM {PREDICTIONS} WHERE y_pred IN (0, 1) GROUP BY model_name, scored_day"""

STREAM_LOOKUPS = """
    SELECT request_id, customer_key,
           CASE WHEN customer_key IS NULL THEN 'bad_id' WHEN n IS NULL THEN 'empty' ELSE 'found' END AS status,
           coalesce(n, 0) AS activity_count, amount_total, last_occurred_at
    FROM (SELECT DISTINCT request_id, customer_key FROM lookup_requests)
    LEFT JOIN (SELECT customer_key, count(*) AS n, sum(amount)::DECIMAL(22, 2) AS amount_total,
                      max(occurred_at) AS last_occurred_at
               FROM account_activity GROUP BY customer_key) USING (customer_key)"""
