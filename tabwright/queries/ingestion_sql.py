"""DuckDB SQL equivalents of the ``ingestion`` queries."""

from tabwright.queries.shared_sql import (
    CSV_CELLS,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    PARSED_LINES,
    PARSED_RECORDS,
)

INGEST_FEATURE_CSV = f"SELECT * FROM {PARSED_LINES}"

INFER_CSV_SCHEMA = f"""
    WITH lines AS MATERIALIZED {CSV_CELLS},
    header AS (
        SELECT cells FROM lines WHERE line_no = 1 GROUP BY line_text, cells ORDER BY count(*) DESC, line_text LIMIT 1),
    names AS (SELECT generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS column_name FROM header),
    judged AS (
        SELECT generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS cell
        FROM lines WHERE line_no <> 1 AND len(cells) = (SELECT len(cells) FROM header)),
    kinds AS (
        SELECT *, regexp_full_match(cell, {INTEGER_PATTERN}) AS is_integer, regexp_full_match(cell, {NUMBER_PATTERN}) AS is_number
        FROM judged)
    SELECT column_no, column_name,
           CASE WHEN bool_and(is_integer AND try_cast(cell AS INT) IS NOT NULL) FILTER (cell <> '') THEN 'int'
                WHEN bool_and(is_integer AND try_cast(cell AS BIGINT) IS NOT NULL) FILTER (cell <> '') THEN 'bigint'
                WHEN bool_and(is_number) FILTER (cell <> '') THEN 'double' ELSE 'string' END AS inferred_type,
           count(*) FILTER (cell = '') AS empty_cells,
           count(*) FILTER (cell <> '' AND NOT is_number) AS text_cells
    FROM names LEFT JOIN kinds USING (column_no) GROUP BY column_no, column_name"""

READ_SCORING_RECORDS = f"SELECT * EXCLUDE (sent_at) FROM {PARSED_RECORDS}"
