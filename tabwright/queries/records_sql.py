"""DuckDB SQL equivalents of the ``records`` queries. JSON formatting can vary, so tests parse JSON output instead."""

from tabwright.queries.shared_sql import impute_mode_sql
from tabwright.queries.tables import CORE_STRING_COLUMNS

KEYED_LOOKUP = "SELECT * FROM account_activity WHERE customer_key IN (SELECT customer_key FROM lookup_requests)"

_CATEGORIES_FILLED = (
    f"* REPLACE ({impute_mode_sql('customer_features', CORE_STRING_COLUMNS)})"
)

FIRST_RECORD = (
    f"SELECT {_CATEGORIES_FILLED} FROM customer_features ORDER BY customer_key LIMIT 1"
)

EXPORT_SCORING_RECORDS = f"SELECT {_CATEGORIES_FILLED} FROM customer_features_next"
