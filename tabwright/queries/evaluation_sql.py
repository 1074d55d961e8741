"""DuckDB SQL equivalents of the ``evaluation`` queries with exact results."""

from tabwright.queries.shared_sql import (
    CONFUSION_COUNTS,
    PREDICTIONS,
    CLASSIFICATION_METRICS,
)

_LABELLED = f"(SELECT * FROM {PREDICTIONS} WHERE y_pred IN (0, 1))"
_SCORED = f"(SELECT * FROM {PREDICTIONS} WHERE NOT isnan(score))"

ALIGN_PREDICTIONS = f"SELECT customer_key, model_name, scored_at, y_true, y_pred, score FROM {PREDICTIONS}"

CONFUSION_MATRIX = f"""
    SELECT model_name, cell[1] AS y_true, cell[2] AS y_pred, count(*) FILTER (cell = actual) AS row_count
    FROM (SELECT model_name, [y_true, y_pred] AS actual, unnest([[0, 0], [0, 1], [1, 0], [1, 1]]) AS cell
          FROM {_LABELLED})
    GROUP BY model_name, cell"""

ACCURACY_PRECISION_RECALL = f"SELECT model_name, count(*) AS row_count, {CLASSIFICATION_METRICS} FROM {_LABELLED} GROUP BY model_name"

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_name, class::VARCHAR AS class_name,
               coalesce(avg((y_true = class)::INT) FILTER (y_pred = class), 0) AS precision_score,
               coalesce(avg((y_pred = class)::INT) FILTER (y_true = class), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
               count(*) FILTER (y_true = class) AS support
        FROM (SELECT *, unnest([0, 1]) AS class FROM {_LABELLED}) GROUP BY model_name, class)
    SELECT * FROM classes
    UNION ALL
    SELECT model_name, 'weighted', sum(precision_score * support) / sum(support),
           sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model_name"""

_CURVE_POINTS = f"""(
    SELECT DISTINCT model_name, dense_rank() OVER selected AS point_no, score AS threshold,
           sum(1 - y_true) OVER selected / nullif(sum(1 - y_true) OVER model, 0) AS fpr,
           sum(y_true) OVER selected / nullif(sum(y_true) OVER model, 0) AS tpr,
           avg(y_true) OVER selected AS precision_score
    FROM {_SCORED}
    WINDOW model AS (PARTITION BY model_name), selected AS (PARTITION BY model_name ORDER BY score DESC)
    UNION ALL
    SELECT model_name, 0, NULL, 0 / nullif(sum(1 - y_true), 0), 0 / nullif(sum(y_true), 0), 1
    FROM {_SCORED} GROUP BY model_name)"""

ROC_CURVE = f"SELECT model_name, point_no, threshold, fpr, tpr FROM {_CURVE_POINTS}"

PRECISION_RECALL_CURVE = f"SELECT model_name, point_no, threshold, precision_score, tpr AS recall_score FROM {_CURVE_POINTS}"


def _rank_sum_auc_sql(source: str, group_by: str, score_column: str) -> str:
    """Build a subquery that computes ROC AUC from the Mann-Whitney U statistic, using average ranks for ties."""
    return f"""(
        SELECT {group_by}, sum(y_true)::BIGINT AS positives, sum(1 - y_true)::BIGINT AS negatives,
               (sum(y_true * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_column})
                        + (count(*) OVER (PARTITION BY {group_by}, {score_column}) - 1) / 2 AS mean_rank
              FROM {source})
        GROUP BY {group_by})"""


ROC_AUC = f"""
    SELECT model_name, coalesce(s.positives, 0) AS positives, coalesce(s.negatives, 0) AS negatives,
           s.auc AS score_auc, l.auc AS label_auc
    FROM (SELECT DISTINCT model_name FROM {PREDICTIONS})
    LEFT JOIN {_rank_sum_auc_sql(_SCORED, "model_name", "score")} s USING (model_name)
    LEFT JOIN {_rank_sum_auc_sql(_LABELLED, "model_name", "y_pred")} l USING (model_name)"""

EVALUATE_BY_NODE = f"""
    WITH usable AS (SELECT * FROM {_LABELLED} WHERE NOT isnan(score))
    SELECT c.*, auc
    FROM (SELECT model_name, node, {CONFUSION_COUNTS}, {CLASSIFICATION_METRICS} FROM usable GROUP BY model_name, node) c
    JOIN {_rank_sum_auc_sql("usable", "model_name, node", "score")} a
      ON a.model_name = c.model_name AND a.node IS NOT DISTINCT FROM c.node"""
