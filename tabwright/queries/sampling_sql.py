"""DuckDB SQL reference queries for the ``sampling`` queries that involve no randomness."""

from tabwright.queries.shared_sql import CUSTOMERS


def _class_balance_sql(target_name: str, label_col: str) -> str:
    return f"""
        SELECT '{target_name}' AS target_name, count(*) FILTER ({label_col} = 1) AS positives,
               count(*) FILTER ({label_col} = 0) AS negatives, negatives / nullif(positives, 0) AS ratio
        FROM {CUSTOMERS}"""


CLASS_BALANCE = f"{_class_balance_sql('churned', 'y_true')} UNION ALL {_class_balance_sql('upgraded', 'upgraded')}"

CLASS_WEIGHTS = f"""
    SELECT customer_key, y_true,
           CASE WHEN y_true = 1 AND min(y_true) OVER () = 0 THEN sum(1 - y_true) OVER () / sum(y_true) OVER ()
                ELSE 1 END::DOUBLE AS weight
    FROM {CUSTOMERS}"""
