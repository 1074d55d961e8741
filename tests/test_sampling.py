"""Tests for sampling, holdout splits and cross-validation folds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tabwright.operators.sampling import sample_per_class, sample_to_size
from tabwright.operators.splits import (
    stable_holdout,
    stratified_fold,
    stratified_holdout,
    stratified_split,
)
from tests.support import assert_same_rows, get_executed_plan, values


def make_customers_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).selectExpr(
        "id", f"int(id >= {num_negatives}) AS y"
    )


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [((0, 0), (0, 0)), ((4, 5), (0, 1)), ((25, 0), (3, 0)), ((9994, 1235), (999, 124))],
)
def test_holdout_has_ten_percent_of_each_class_rounded_half_up(spark, sizes, held_out):
    df = make_customers_df(spark, *sizes)
    train_df, holdout_df = stratified_split(df, "id", "y")
    counts = Counter(values(holdout_df, "y"))
    assert (counts[0], counts[1]) == held_out
    assert_same_rows(train_df.union(holdout_df), df)


@pytest.mark.parametrize("fraction", [0, 1])
def test_split_handles_holdout_fraction_of_zero_or_one(spark, fraction):
    assert (
        stratified_split(make_customers_df(spark, 7, 3), "id", "y", fraction)[1].count()
        == 10 * fraction
    )


def test_split_depends_on_seed_but_not_partitioning_or_key_type(spark):
    df = make_customers_df(spark, 1500, 500)

    def get_holdout_ids(input_df, seed):
        return {
            int(key)
            for key in values(stratified_split(input_df, "id", "y", seed=seed)[1], "id")
        }

    holdout_ids = get_holdout_ids(df, 1)
    assert holdout_ids == get_holdout_ids(
        df.repartition(5).selectExpr("string(id) AS id", "y"), 1
    )
    assert len(holdout_ids & get_holdout_ids(df, 2)) < 50
    assert 50 < sum(key < 750 for key in holdout_ids) < 100


def test_split_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        stratified_split(make_customers_df(spark, 90, 30), "id", "y")[0]
    )


def test_duplicate_keys_are_assigned_to_same_split(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, 0, id % 500) AS id", "0 AS y")
    assignments_df = df.select("id", stratified_holdout(df, "id", "y")).distinct()
    assert assignments_df.count() == 500


@pytest.mark.parametrize("sizes", [(1, 2), (4, 0), (1000, 302)])
def test_folds_are_balanced_within_each_class(spark, sizes):
    df = make_customers_df(spark, *sizes)
    counts = Counter(
        map(tuple, df.select("y", stratified_fold(df, "id", "y")).collect())
    )
    for label, size in enumerate(sizes):
        fold_sizes = [counts[label, fold] for fold in range(3)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_stable_holdout_assignment_is_independent_of_other_rows(spark):
    monthly_dfs = spark.range(0, 9000), spark.range(3000, 12000)
    earlier_ids, later_ids = (
        set(values(df.filter(stable_holdout("id")), "id")) for df in monthly_dfs
    )
    assert {key for key in earlier_ids if key >= 3000} == {
        key for key in later_ids if key < 9000
    }
    assert len(earlier_ids) == pytest.approx(900, abs=120)


def test_sample_size_counts_distinct_keys(spark):
    unique_df = spark.range(20_000)
    sampled_ids = set(values(sample_to_size(unique_df, "id", 1000), "id"))
    assert len(sampled_ids) == pytest.approx(1000, abs=150)
    assert sampled_ids == set(
        values(sample_to_size(unique_df.union(spark.range(5000)), "id", 1000), "id")
    )
    assert sample_to_size(unique_df, "id", 20_000).count() == 20_000
    assert sample_to_size(unique_df.limit(0), "id", 10).count() == 0


def test_sample_per_class_returns_exact_counts_capped_at_class_size(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 1 WHEN id < 50 THEN 2 ELSE 0 END AS y"
    )
    draws_df = (
        sample_per_class(df, "id", "y", {1: 20, 0: 1500})
        .groupBy("y")
        .agg(F.sort_array(F.collect_list("draw_no")))
    )
    assert dict(draws_df.collect()) == {1: list(range(1, 6)), 0: list(range(1, 1501))}
