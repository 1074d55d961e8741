"""Tests comparing classification metrics and curves with brute-force reference calculations."""

import math
import random

import pytest

from tabwright.operators.approximate_curves import (
    compute_auc_bounds,
    compute_downsampled_curves,
)
from tabwright.operators.metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
    evaluate,
    with_rates,
)
from tests.support import NAN, assert_same_rows, compute_pairwise_auc

SCHEMA = "model string, y_true int, y_pred int, score double"
GROUP_COLUMNS = ["model"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    score_transforms = {
        "smooth": lambda score: score,
        "tied": lambda score: float(round(score)),
        "crowded": lambda score: 0.5 + score * 1e-12,
        "mostly zero": lambda score: max(score - 2, 0.0),
        None: lambda score: 0.0 if score > 0 else -0.0,
    }
    generated_rows = []
    for model, transform in score_transforms.items():
        for _ in range(1500):
            label = int(rng.random() < 0.3)
            raw_score = rng.gauss(label, 1)
            generated_rows.append(
                (model, label, int(raw_score > 0.5), transform(raw_score))
            )
    edge_cases = [
        ("smooth", 1, None, NAN),
        ("smooth", 0, 7, None),
        ("smooth", 1, 1, math.inf),
        ("smooth", 1, 0, -math.inf),
    ]
    return (
        generated_rows
        + edge_cases
        + [
            ("no positives", 0, 0, 0.2),
            ("no positives", 0, 1, 0.7),
            ("one row", 1, 1, 0.9),
        ]
    )


@pytest.fixture(scope="module")
def predictions(table, rows):
    return table(SCHEMA, rows).repartition(4)


@pytest.fixture(scope="module")
def scored(rows):
    """Group (label, score) pairs by model, excluding null and NaN scores."""
    pairs_by_model = {}
    for model, label, _, score in rows:
        if score is not None and not math.isnan(score):
            pairs_by_model.setdefault(model, []).append((label, score))
    return pairs_by_model


def compute_threshold_metrics(pairs, threshold):
    """Return the row count, TPR, FPR and precision for scores at or above the threshold."""
    selected_labels = [
        label for label, score in pairs if threshold is not None and score >= threshold
    ]
    class_sizes = [
        sum(label == class_label for label, _ in pairs) for class_label in (1, 0)
    ]
    rates = [
        selected_labels.count(class_label) / size if size else None
        for class_label, size in zip((1, 0), class_sizes)
    ]
    return (
        len(selected_labels),
        *rates,
        sum(selected_labels) / len(selected_labels) if selected_labels else 1.0,
    )


def test_confusion_counts_rates_and_classification_report(table):
    label_pairs = (
        [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4 + [(1, None), (0, 2)]
    )
    rows = [("a", *pair, None) for pair in label_pairs] + [
        ("silent", 1, 0, None),
        ("unusable", 1, None, 0.5),
    ]
    counts = confusion_counts(table(SCHEMA, rows), GROUP_COLUMNS)
    assert_same_rows(
        with_rates(counts),
        [("a", 3, 1, 2, 4, 0.7, 0.75, 0.6), ("silent", 0, 0, 1, 0, 0.0, 0.0, 0.0)],
    )
    assert_same_rows(
        confusion_matrix(counts.filter("model = 'silent'")),
        [(0, 0, 0), (0, 1, 0), (1, 0, 1), (1, 1, 0)],
    )
    assert_same_rows(
        classification_report(counts.filter("model = 'a'")),
        [
            ("0", 2 / 3, 0.8, 8 / 11, 5),
            ("1", 0.75, 0.6, 2 / 3, 5),
            ("weighted", 17 / 24, 0.7, 23 / 33, 10),
        ],
    )


@pytest.mark.parametrize("cuts", [None, [], [0.0, 0.5, 1.0]])
def test_auc_matches_pairwise_reference_for_any_boundaries(
    predictions, rows, scored, cuts
):
    expected = [
        (
            model,
            compute_pairwise_auc(pairs),
            compute_pairwise_auc(
                row[1:3] for row in rows if row[0] == model and row[2] in (0, 1)
            ),
        )
        for model, pairs in scored.items()
    ]
    assert_same_rows(
        evaluate(predictions, GROUP_COLUMNS, cuts).select(
            "model", "score_auc", "label_auc"
        ),
        expected,
    )


def test_auc_bounds_contain_exact_auc(predictions, scored):
    estimates = compute_auc_bounds(predictions, GROUP_COLUMNS).collect()
    assert {row.model: row.positives + row.negatives for row in estimates} == {
        m: len(p) for m, p in scored.items()
    }
    for row in estimates:
        exact_auc = compute_pairwise_auc(scored[row.model])
        if exact_auc is None:
            assert (row.auc_low, row.auc, row.auc_high) == (None, None, None)
        else:
            assert row.auc_low - 1e-12 <= exact_auc <= row.auc_high + 1e-12
            assert row.auc_high - row.auc_low <= 0.01


def test_downsampled_curves_are_evenly_spaced_and_exact_at_thresholds(
    predictions, scored
):
    points = (
        compute_downsampled_curves(predictions, GROUP_COLUMNS)
        .orderBy("point_no")
        .collect()
    )
    for model, pairs in scored.items():
        model_points, scores = [point for point in points if point.model == model], [
            score for _, score in pairs
        ]
        assert [point.point_no for point in model_points] == list(range(1, 101))
        assert model_points[-1].threshold == min(scores)
        for point in model_points:
            assert point.threshold in scores
            assert point[3:] == pytest.approx(
                compute_threshold_metrics(pairs, point.threshold)
            )
            assert (
                sum(score > point.threshold for score in scores) / len(scores)
                <= point.point_no / 100 + 0.002
            )
            assert point.selected_rows / len(scores) >= point.point_no / 100 - 0.002
