"""Classification metrics over a table of ``y_true``, ``y_pred`` and ``score``, for any grouping.

Class 1 is positive. Label-based metrics skip rows whose ``y_pred`` is not 0 or 1, and score-based metrics skip null
and NaN scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.ordering import compute_range_boundaries, with_range_number
from tabwright.operators.skew import lookup_join

# The cells of a confusion matrix, as (true class, predicted class).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
RATE_COLUMNS = ("accuracy_score", "precision_score", "recall_score")


def join_true_labels(predictions: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Join predictions to ``labels``, which has one row per key. Unmatched predictions are dropped."""
    return lookup_join(predictions, labels, key)


def has_label() -> Column:
    return F.col("y_pred").isin(0, 1)


def has_score() -> Column:
    return F.col("score").isNotNull() & ~F.isnan("score")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"nvl(try_divide({numerator}, {denominator}), 0D)"


def _confusion_count_exprs() -> list[Column]:
    return [
        F.expr(f"count_if(y_true = {y_true} AND y_pred = {y_pred}) AS {cell}")
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. The result is the input to the three functions below."""
    return predictions.filter(has_label()).groupBy(*by).agg(*_confusion_count_exprs())


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision and recall to confusion counts. A zero denominator gives 0."""
    rate_exprs = [
        _safe_divide_sql("tp + tn", "tp + fp + fn + tn"),
        _safe_divide_sql("tp", "tp + fp"),
        _safe_divide_sql("tp", "tp + fn"),
    ]
    return counts.withColumns(dict(zip(RATE_COLUMNS, map(F.expr, rate_exprs))))


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including cells with a zero count."""
    cells = ", ".join(
        f"{y_true}, {y_pred}, {cell}"
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    )
    return counts.select(
        *by, F.expr(f"stack(4, {cells}) AS (y_true, y_pred, row_count)")
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for classes ``0`` and ``1``, plus a support-``weighted`` average."""

    def build_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        return [
            _safe_divide_sql(tp, f"{tp} + {fp}"),
            _safe_divide_sql(tp, f"{tp} + {fn}"),
            _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    negative = build_metric_exprs("tn", "fn", "fp")
    positive = build_metric_exprs("tp", "fp", "fn")
    total = "tp + fp + fn + tn"
    weighted = [
        _safe_divide_sql(f"{neg} * (tn + fp) + {pos} * (tp + fn)", total)
        for neg, pos in zip(negative, positive)
    ]
    stack_args = [
        "'0'",
        *negative,
        "tn + fp",
        "'1'",
        *positive,
        "tp + fn",
        "'weighted'",
        *weighted,
        total,
    ]
    names = "class_name, precision_score, recall_score, f1_score, support"
    return counts.select(*by, F.expr(f"stack(3, {', '.join(stack_args)}) AS ({names})"))


def count_concordant_pairs(level: str) -> Column:
    """Build an aggregate that counts positive-negative pairs in which the positive has the higher score level.

    Each row holds the ``positives`` and ``negatives`` of one level, and the number of levels must be bounded. Pairs
    are counted as doubles because a trillion rows would overflow a 64-bit integer.
    """
    return F.expr(f"""aggregate(
            sort_array(collect_list(struct({level}, positives, negatives)), false),
            struct(0D AS above, 0D AS pairs),
            (seen, next) -> struct(
                seen.above + next.positives AS above, seen.pairs + seen.above * next.negatives AS pairs),
            seen -> seen.pairs)""")


def evaluate(
    predictions: DataFrame, by: Sequence[str] = (), cuts: Sequence[float] | None = None
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and exact ROC AUC per group.

    ``score_auc`` is the fraction of positive-negative pairs in which the positive scores higher, with ties counted
    as half; ``positives`` and ``negatives`` count the rows with a score. ``label_auc`` is the same metric for
    ``y_pred``. Both are null if a class is missing.

    Pairs are counted without being materialized: first per score, then within each score range, then across ranges.
    ``cuts`` (see ``compute_range_boundaries``) may come from any cheaper table with a similar score distribution.
    """
    cuts = compute_range_boundaries(predictions, "score") if cuts is None else cuts
    sum_exprs = [
        F.sum(name).alias(name) for name in ("positives", "negatives", *CONFUSION_CELLS)
    ]
    per_score = predictions.groupBy(
        *by, F.expr("nanvl(double(score), null) AS score")
    ).agg(
        F.count_if(has_score() & (F.col("y_true") == 1)).alias("positives"),
        F.count_if(has_score() & (F.col("y_true") == 0)).alias("negatives"),
        *_confusion_count_exprs(),
    )
    running_window = Window.partitionBy(*by, "range_no").orderBy(F.desc("score"))
    positives_above = F.sum("positives").over(running_window) - F.col("positives") / 2
    per_group = (
        with_range_number(per_score, "range_no", "score", cuts)
        .withColumn("pairs", positives_above * F.col("negatives"))
        .groupBy(*by, "range_no")
        .agg(*sum_exprs, F.sum("pairs").alias("pairs"))
        .groupBy(*by)
        .agg(
            *sum_exprs,
            (F.sum("pairs") + count_concordant_pairs("range_no")).alias("pairs"),
        )
    )
    auc_columns = {
        "score_auc": F.expr("try_divide(pairs, double(positives) * negatives)"),
        "label_auc": F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2"),
    }
    return with_rates(per_group).withColumns(auc_columns).drop("pairs")
