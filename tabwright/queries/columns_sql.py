"""DuckDB SQL equivalents of the ``columns`` queries."""


def describe_table_sql(table: str) -> str:
    """Build a subquery that lists a table's column names, ordinal positions and Spark type names."""
    return f"""(
        SELECT name AS column_name, (cid + 1)::INT AS column_no,
               CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
                    ELSE lower(type) END AS data_type,
               type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
        FROM pragma_table_info('{table}'))"""


def _column_kinds_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, column_no, data_type,
               count(cell) FILTER (NOT (is_number AND cell IN ('nan', '-nan'))) AS present_count,
               CASE WHEN column_name IN ('customer_key', 'node') THEN 'excluded'
                    WHEN NOT is_number AND data_type <> 'string' THEN 'other'
                    WHEN present_count = 0 THEN 'empty'
                    WHEN is_number THEN 'numeric' ELSE 'categorical' END AS kind
        FROM {describe_table_sql(table)}
        LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell)
             USING (column_name)
        GROUP BY column_name, column_no, data_type, is_number"""


SELECT_BY_TYPE = f"{_column_kinds_sql('customer_features')} UNION ALL {_column_kinds_sql('household_attributes')}"

ALIGN_SCHEMAS = f"""
    SELECT column_name,
           CASE WHEN t.data_type IS NULL THEN 'control_only' WHEN c.data_type IS NULL THEN 'test_only'
                ELSE 'both' END AS presence,
           c.data_type AS ctl_type, t.data_type AS test_type,
           coalesce(c.data_type = t.data_type OR c.is_number AND t.is_number, false) AS compatible
    FROM {describe_table_sql("customer_features")} c FULL JOIN {describe_table_sql("customer_features_next")} t USING (column_name)"""

ATTACH_TARGETS = """
    SELECT f.*, t.customer_key IS NOT NULL AS has_target,
           coalesce(churned, 0) AS churned, coalesce(upgraded, 0) AS upgraded
    FROM customer_features f LEFT JOIN customer_targets t ON f.customer_key = t.customer_key"""

AUDIT_TARGET_KEYS = """
    SELECT customer_key, coalesce(f.n, 0) AS feature_rows, coalesce(t.n, 0) AS target_rows,
           feature_rows * greatest(target_rows, 1) AS joined_rows, coalesce(t.outcomes > 1, false) AS conflicting
    FROM (SELECT customer_key, count(*) AS n FROM customer_features GROUP BY 1) f
    FULL JOIN (SELECT customer_key, count(*) AS n,
                      count(DISTINCT (coalesce(churned, 0), coalesce(upgraded, 0))) AS outcomes
               FROM customer_targets GROUP BY 1) t USING (customer_key)
    WHERE f.n > 1 OR t.n > 1 OR f.n IS NULL"""
