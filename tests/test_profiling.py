"""Tests for data profiling, dataset comparison and vocabulary drift."""

import math
from collections import Counter
from datetime import date

import pytest

from tabwright.operators.encoding import one_hot
from tabwright.operators.profiling import (
    compare,
    compare_groups,
    compare_months,
    profile,
)
from tabwright.operators.summary import STATISTICS
from tabwright.operators.vocabularies import (
    compare_vocabularies,
    estimate_categories,
    compute_vocabulary_coverage,
)
from tabwright.plans.comparison import compare_datasets
from tabwright.sources.tables import read_csv
from tests.support import NAN, assert_same_rows, values

EMPTY_STATS = (0, None, None, None, None)


def test_indicator_statistics_match_one_hot_encoded_columns(table):
    df = table("s string", [("a",), ("a",), ("b",), (None,), ("a",)])
    one_hot_profile = profile(one_hot(df, {"s": ["a", "b"]}), exclude=["s"])
    assert_same_rows(
        profile(df).select(*STATISTICS), one_hot_profile.select(*STATISTICS)
    )


@pytest.mark.parametrize(
    ("test_rows", "numbers", "indicator"),
    [
        ([], EMPTY_STATS, EMPTY_STATS),
        ([(NAN, "new")], EMPTY_STATS, (1, 0.0, None, 0.0, 0.0)),
    ],
)
def test_compare_profiles_test_dataset_with_control_vocabulary(
    table, test_rows, numbers, indicator
):
    comparison_df = compare(
        table("n int, s string", [(4, "a"), (4, "a")]),
        table("n double, s string", test_rows),
    )
    control_numeric_stats = (2, 4.0, 0.0, 4.0, 4.0)
    control_indicator_stats = (2, 1.0, 0.0, 1.0, 1.0)
    expected = [
        ("n", 0, None, *control_numeric_stats, *numbers),
        ("s", 1, "a", *control_indicator_stats, *indicator),
    ]
    assert_same_rows(comparison_df, expected)


def test_compare_groups_includes_null_and_unmatched_groups(table):
    control_df = table("g string, n int", [(None, 1), ("", 2)])
    test_df = table("g string, n int", [(None, 3), ("new", None)])
    comparison_df = compare_groups(control_df, test_df, ["g"]).select(
        "g", "ctl_count", "ctl_mean", "test_count", "test_mean"
    )
    assert_same_rows(
        comparison_df,
        [(None, 1, 1.0, 1, 3.0), ("", 1, 2.0, 0, None), ("new", 0, None, 0, None)],
    )


def test_only_consecutive_months_are_compared(table):
    df = table(
        "day date, n int",
        [(date(2024, 12, 31), 1), (date(2025, 1, 1), 2), (date(2025, 3, 1), 3)],
    )
    assert compare_months(df, "day").select(
        "test_month", "ctl_mean", "test_mean"
    ).collect() == [("2025-01", 1.0, 2.0)]


def test_report_includes_both_profiles_and_escapes_html(spark, tmp_path):
    control_sql = """SELECT * FROM VALUES (1, 2.0D, '<b>, "x"', 0), (2, 4.0D, NULL, 0) AS t(id, n, s, retired)"""
    compare_datasets(
        spark,
        control_sql,
        "SELECT 3 AS id, 9 AS n, 'other' AS s",
        str(tmp_path),
        drop=["id"],
    )
    for name, means in (("control_profile", (3.0, 0.5)), ("test_profile", (9.0, 0.0))):
        profile_df = read_csv(spark, str(tmp_path / name)).select(
            "column_name", "category", "mean"
        )
        assert profile_df.collect() == [
            ("n", None, means[0]),
            ("s", '<b>, "x"', means[1]),
        ]
    report_html = (tmp_path / "comparison.html").read_text()
    assert "&lt;b&gt;" in report_html and "<b>" not in report_html
    assert "<td>retired</td><td>control_only</td>" in report_html


def test_vocabulary_drift(table):
    old_df = table("s string", [(letter,) for letter in "aaaabbbccd"])
    new_df = table("s string", [(letter,) for letter in [*"aaaacccddbxy", None]])
    assert_same_rows(
        compare_vocabularies(old_df, new_df, ["s"], top=3).drop("column_name"),
        [
            ("a", 1, 1, 4, 4, "same"),
            ("b", 2, None, 3, 1, "dropped"),
            ("c", 3, 2, 2, 3, "moved"),
            ("d", None, 3, 1, 2, "added"),
        ],
    )
    assert compute_vocabulary_coverage(
        old_df, new_df, {"s": ["a", "b", "c"]}, ["s"]
    ).collect() == [("s", 1, 8, 2, 2, 2)]
    assert compute_vocabulary_coverage(
        old_df.limit(0), new_df.limit(0), {}, ["s"]
    ).collect() == [("s", 0, 0, 0, 0, 0)]


def test_estimated_vocabularies_are_within_error_bounds(spark):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "string(if(id % 2 = 0, id, -int(sqrt(id % 9973)))) AS long_tail",
        "string(id % 70000) AS flat",
        "string(if(id < 20000, 0, id)) AS flat_after_a_run",
        "nullif(string(id % 3), '0') AS few",
        "string(null) AS nothing",
    )
    for name, estimates in estimate_categories(df, df.columns).items():
        exact_counts = Counter(
            value for value in values(df.select(name), name) if value is not None
        )
        max_error = math.ceil(0.0005 * exact_counts.total())
        assert len(estimates) == min(50, len(exact_counts))
        assert list(estimates) == sorted(
            estimates, key=lambda value: (-estimates[value], value)
        )
        assert all(
            value in exact_counts and abs(count - exact_counts[value]) <= max_error
            for value, count in estimates.items()
        )
        min_selected_count = min(
            (exact_counts[value] for value in estimates), default=0
        )
        assert all(
            count <= min_selected_count + 2 * max_error
            for value, count in exact_counts.items()
            if value not in estimates
        )
