"""DuckDB SQL fragments shared by the ``<topic>_sql`` modules.

These are deliberately naive (impute before counting, build every indicator, rank every row), so that they share no
optimizations with the Spark jobs they validate. They assume that the input tables are not empty.
"""

from collections.abc import Iterable, Mapping

from tabwright.queries.tables import (
    CORE_FIELDS,
    CORE_NUMERIC_COLUMNS,
    CORE_STRING_COLUMNS,
)

CORE_TYPES = {field.name: field.dataType.simpleString() for field in CORE_FIELDS}
CORE_NUMERIC_TYPES = {name: CORE_TYPES[name] for name in CORE_NUMERIC_COLUMNS}
BASE_NUMERIC_TYPES = CORE_NUMERIC_TYPES | {
    "outage_minutes": "int",
    "bill_cycle": "int",
    "dialup_hours": "double",
}
SHARED_NUMERIC_TYPES = CORE_NUMERIC_TYPES | {"outage_minutes": "bigint"}

INTEGER_PATTERN = "'-?[0-9]+'"
NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN'"


def comma_join(parts: Iterable[str]) -> str:
    return ", ".join(parts)


def _unpivot_sql(
    source: str, columns: Iterable[str], value_template: str, passthrough_sql: str
) -> str:
    selects = (
        f"SELECT {passthrough_sql} '{name}' AS column_name, {value_template.format(name)} FROM {source}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def numeric_sql(name: str) -> str:
    return f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"


def unpivot_numeric_sql(
    source: str, columns: Iterable[str], passthrough_sql: str = ""
) -> str:
    return _unpivot_sql(source, columns, numeric_sql("{0}") + " AS x", passthrough_sql)


def unpivot_categories_sql(source: str, columns: Iterable[str]) -> str:
    return _unpivot_sql(source, columns, "{}::VARCHAR AS category", "")


def rank_categories_sql(source: str, columns: Iterable[str]) -> str:
    """Build a subquery listing each column's non-null categories with ``row_count`` and frequency rank (``slot``)."""
    return f"""(
        SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT AS slot,
               category, count(*) AS row_count
        FROM {unpivot_categories_sql(source, columns)} WHERE category IS NOT NULL GROUP BY column_name, category)"""


def vocabulary(source: str, columns: Iterable[str]) -> str:
    return f"(SELECT * FROM {rank_categories_sql(source, columns)} WHERE slot <= 50)"


def statistics_sql(prefix: str, value_expr: str = "x") -> str:
    aggregates = {
        "count": "count",
        "mean": "avg",
        "stddev": "stddev_samp",
        "min": "min",
        "max": "max",
    }
    return comma_join(
        f"{function}({value_expr}) AS {prefix}_{name}"
        for name, function in aggregates.items()
    )


def mode_sql(fit_table: str, name: str) -> str:
    order_by = f"count(*) DESC, {name}::VARCHAR"
    return f"(SELECT {name} FROM {fit_table} WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY {order_by} LIMIT 1)"


def impute_mode_sql(fit_table: str, columns: Iterable[str]) -> str:
    return comma_join(
        f"coalesce({name}, {mode_sql(fit_table, name)}) AS {name}" for name in columns
    )


def impute_mean_sql(fit_table: str, column_types: Mapping[str, str]) -> str:
    def impute_column(name: str, data_type: str) -> str:
        mean = f"(SELECT avg({numeric_sql(name)}) FROM {fit_table})"
        if data_type == "double":
            return f"coalesce({numeric_sql(name)}, {mean}, {name}) AS {name}"
        return f"coalesce({name}, trunc({mean})::{data_type}) AS {name}"

    return comma_join(
        impute_column(name, data_type) for name, data_type in column_types.items()
    )


def slots(imputed_fit_table: str, columns: Iterable[str]) -> str:
    def encode_column(name: str) -> str:
        categories = f"(SELECT list(category ORDER BY slot) FROM {vocabulary(imputed_fit_table, [name])})"
        return f"coalesce(list_position({categories}, {name}::VARCHAR), 0)::INT AS {name}_slot"

    return comma_join(map(encode_column, columns))


def standardize_sql(fit_table: str, columns: Iterable[str]) -> str:
    def standardize_column(name: str) -> str:
        value_expr = numeric_sql(name)
        sigma = f"(SELECT CASE WHEN min({value_expr}) < max({value_expr}) THEN stddev_samp({value_expr}) END FROM {fit_table})"
        z_score = (
            f"({value_expr} - (SELECT avg({value_expr}) FROM {fit_table})) / {sigma}"
        )
        return (
            f"CASE WHEN abs({z_score}) < 1e-9 THEN 0 ELSE {z_score} END AS scl_{name}"
        )

    return comma_join(map(standardize_column, columns))


def apply_rules_sql(source: str, numeric_types: Mapping[str, str]) -> str:
    """Build a query that imputes ``source`` and adds slot and scaled columns, using rules fitted on the base month."""
    impute_exprs = f"{impute_mode_sql('customer_features', CORE_STRING_COLUMNS)}, {impute_mean_sql('customer_features', numeric_types)}"
    return f"""
        WITH fit AS MATERIALIZED (SELECT {impute_exprs} FROM customer_features),
             filled AS MATERIALIZED (SELECT * REPLACE ({impute_exprs}) FROM {source})
        SELECT *, {slots("fit", CORE_STRING_COLUMNS)}, {standardize_sql("fit", numeric_types)} FROM filled"""


CUSTOMERS = """(
    SELECT customer_key, any_value(node) AS node,
           (customer_key IN (SELECT customer_key FROM customer_targets WHERE churned = 1))::INT AS y_true,
           (customer_key IN (SELECT customer_key FROM customer_targets WHERE upgraded = 1))::INT AS upgraded
    FROM customer_features GROUP BY customer_key)"""

PREDICTIONS = f"(SELECT * FROM model_scores JOIN {CUSTOMERS} USING (customer_key))"

CONFUSION_COUNTS = """
    count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp, count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
    count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn, count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn"""

CLASSIFICATION_METRICS = """
    avg((y_true = y_pred)::INT) AS accuracy_score,
    coalesce(avg(y_true) FILTER (y_pred = 1), 0) AS precision_score,
    coalesce(avg(y_pred) FILTER (y_true = 1), 0) AS recall_score"""

_CSV_CELL_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
CSV_CELLS = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_CSV_CELL_PATTERN})+') THEN [
                  CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
                  FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_CELL_PATTERN}', 1)] END AS cells
    FROM feature_csv_lines)"""


def _csv_type_mismatch_sql(position: int, data_type: str) -> str:
    cell = f"cells[{position}]"
    matches_pattern = f"regexp_full_match({cell}, {NUMBER_PATTERN if data_type == 'double' else INTEGER_PATTERN})"
    return f"{cell} <> '' AND NOT ({matches_pattern} AND try_cast({cell} AS {data_type}) IS NOT NULL)"


_CSV_TYPE_MISMATCHES = [
    _csv_type_mismatch_sql(position, data_type)
    for position, data_type in enumerate(CORE_TYPES.values(), 1)
    if data_type != "string"
]
_CSV_VALUES = [
    f"CASE WHEN status = 'ok' THEN try_cast(nullif(cells[{position}], '') AS {data_type}) END AS {name}"
    for position, (name, data_type) in enumerate(CORE_TYPES.items(), 1)
]
PARSED_LINES = f"""(
    SELECT file_name, line_no, status, {comma_join(_CSV_VALUES)}
    FROM (SELECT *, CASE WHEN len(cells) IS DISTINCT FROM {len(CORE_TYPES)} THEN 'bad_shape'
                         WHEN {" OR ".join(_CSV_TYPE_MISMATCHES)} THEN 'bad_number'
                         WHEN cells[1] = '' THEN 'no_key' ELSE 'ok' END AS status
          FROM {CSV_CELLS} WHERE line_no <> 1))"""


def _json_type_mismatch_sql(name: str, data_type: str) -> str:
    json_type = f"coalesce(json_type(doc, '{name}'), 'NULL')"
    json_text = f"json_extract_string(doc, '{name}')"
    if data_type == "double":
        return f"NOT ({json_type} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR {json_text} = 'NaN')"
    return f"NOT ({json_type} = 'NULL' OR {json_type} IN ('BIGINT', 'UBIGINT') AND try_cast({json_text} AS {data_type}) IS NOT NULL)"


_JSON_TYPE_MISMATCHES = [
    _json_type_mismatch_sql(name, data_type)
    for name, data_type in CORE_TYPES.items()
    if data_type != "string"
]
_JSON_VALUES = [
    f"CASE WHEN status = 'ok' THEN try_cast(json_extract_string(doc, '{name}') AS {data_type}) END AS {name}"
    for name, data_type in CORE_TYPES.items()
]
PARSED_RECORDS = f"""(
    SELECT record_id, sent_at, status, {comma_join(_JSON_VALUES)}
    FROM (SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                         WHEN {" OR ".join(_JSON_TYPE_MISMATCHES)} THEN 'bad_type'
                         WHEN json_extract_string(doc, 'customer_key') IS NULL THEN 'no_key' ELSE 'ok' END AS status
          FROM (SELECT DISTINCT record_id, sent_at, CASE WHEN json_valid(vals) THEN vals END AS doc
                FROM scoring_records)))"""

VALID_RECORDS = f"(SELECT * EXCLUDE (status) FROM {PARSED_RECORDS} WHERE status = 'ok')"
