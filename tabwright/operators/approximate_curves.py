"""Approximate AUC, ROC and precision-recall curves from score quantiles, for prediction logs too large to sort.

The first pass sketches each group's quantiles, and the second counts the rows between them. Only sketches and counts
are shuffled. Quantiles adapt to the data, so ties and tightly clustered scores do not reduce accuracy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.search import with_bucket_index
from tabwright.operators.metrics import has_score, count_concordant_pairs
from tabwright.runtime import broadcast_if_small, materialize, get_shuffle_partitions

# Each approximate quantile has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def _with_bin(
    scored_df: DataFrame, by: Sequence[str], boundaries: Column, max_boundaries: int
) -> DataFrame:
    """Add ``bin``, the number of the group's ``boundaries`` at or below the score, and ``cut``, the highest of them.

    Sketches depend on merge order, so the boundaries are materialized once to keep them stable across task retries.
    If there are too many groups to broadcast, this falls back to a regular join that adaptive execution can split.
    """
    keyed_df = scored_df.withColumn("__group", F.struct(*by) if by else F.lit(0))
    # A single task merges a group's per-task sketches, so coalesce to keep their number from growing with the data.
    quantiles_df = (
        keyed_df.coalesce(get_shuffle_partitions(scored_df.sparkSession))
        .groupBy("__group")
        .agg(boundaries.alias("cuts"))
    )
    group_boundaries = materialize(quantiles_df, "score-cuts")
    joined_df = keyed_df.join(broadcast_if_small(group_boundaries), "__group")
    binned_df = with_bucket_index(
        joined_df, "bin", F.col("cuts"), F.col("score"), max_boundaries
    )
    return binned_df.withColumn("cut", F.get("cuts", F.col("bin") - 1))


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(y_true = 1) AS positives"),
        F.expr("count_if(y_true = 0) AS negatives"),
    ]


def compute_auc_bounds(
    predictions: DataFrame, by: Sequence[str] = (), num_bins: int = 200
) -> DataFrame:
    """Compute the bounds ``auc_low`` and ``auc_high`` on each group's ROC AUC, and their midpoint ``auc``.

    Scores are binned at quantiles of the positives, and scores equal to a boundary get their own bin. Only pairs
    strictly between two boundaries are ambiguous, so the gap is at most 1/``num_bins`` + 2/``SKETCH_ACCURACY``.
    """
    percentiles = [i / num_bins for i in range(1, num_bins)]
    boundaries = F.percentile_approx(
        F.when(F.col("y_true") == 1, F.col("score")), percentiles, SKETCH_ACCURACY
    )
    counts = (
        _with_bin(predictions.filter(has_score()), by, boundaries, len(percentiles))
        .groupBy(*by, F.expr("2 * bin + if(score = cut, 0, 1) AS level"))
        .agg(*_class_counts())
    )
    # Even levels contain a single score, so their pairs are ties. Odd levels lie between two boundaries.
    tied_pairs, ambiguous_pairs = (
        F.expr(f"sum(if(level % 2 = {parity}, double(positives) * negatives, 0))")
        for parity in (0, 1)
    )
    min_concordant = count_concordant_pairs("level") + tied_pairs / 2
    total_pairs = F.expr("double(sum(positives)) * sum(negatives)")
    return (
        counts.groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(min_concordant, total_pairs).alias("auc_low"),
            F.try_divide(min_concordant + ambiguous_pairs, total_pairs).alias(
                "auc_high"
            ),
        )
        .select(
            *by,
            "positives",
            "negatives",
            F.expr("(auc_low + auc_high) / 2 AS auc"),
            "auc_low",
            "auc_high",
        )
    )


def compute_downsampled_curves(
    predictions: DataFrame, by: Sequence[str] = (), num_points: int = 100
) -> DataFrame:
    """Compute each group's ROC and precision-recall curves at ``num_points`` evenly spaced score quantiles.

    Only the choice of thresholds is approximate. Each is an observed score, the last is the group's minimum, and the
    counts and rates at each threshold are exact. Adjacent points repeat when many scores are tied.
    """
    percentiles = [i / num_points for i in range(num_points)]
    counts = (
        _with_bin(
            predictions.filter(has_score()),
            by,
            F.percentile_approx("score", percentiles, SKETCH_ACCURACY),
            num_points,
        )
        .groupBy(
            *by,
            (num_points + 1 - F.col("bin")).alias("first_point"),
            F.col("cut").alias("threshold"),
        )
        .agg(*_class_counts())
    )
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy("first_point")
    true_positives = F.sum("positives").over(running_window)
    false_positives = F.sum("negatives").over(running_window)
    metrics = {
        "selected_rows": true_positives + false_positives,
        "tpr": F.try_divide(true_positives, F.sum("positives").over(group_window)),
        "fpr": F.try_divide(false_positives, F.sum("negatives").over(group_window)),
        "precision_score": F.try_divide(
            true_positives, true_positives + false_positives
        ),
    }
    last_point = F.lead("first_point", 1, num_points + 1).over(running_window) - 1
    point_no = F.explode(F.sequence("first_point", "last_point")).alias("point_no")
    return counts.withColumns({**metrics, "last_point": last_point}).select(
        *by, point_no, "threshold", *metrics
    )
