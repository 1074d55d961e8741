"""Tests for joins and running totals on skewed data, where one hot key holds a third of the rows."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.operators.ordering import (
    latest_per_key,
    compute_range_boundaries,
    with_range_number,
    with_running_totals,
)
from tabwright.operators.skew import skew_aware_left_join, find_hot_keys, lookup_join
from tests.support import NO_BROADCAST, assert_same_rows, get_executed_plan, settings

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def like_large_tables(spark):
    with settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


def make_skewed_df(spark, hot_key_expr):
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key_expr}, id % 5000) AS key", "id"
    )


def get_max_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("hot", "expected"), [("7", [7]), ("null", [None]), ("id", [])]
)
def test_detects_hot_keys(spark, hot, expected):
    assert find_hot_keys(make_skewed_df(spark, hot), "key") == expected


@pytest.mark.parametrize(
    ("hot", "how"),
    [("8", "inner"), ("8", "left_semi"), ("7", "left"), ("null", "left")],
)
def test_lookup_join_matches_standard_join_and_balances_partitions(spark, hot, how):
    df = make_skewed_df(spark, hot)
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert (
        get_max_partition_share(joined_df)
        < 0.15
        < get_max_partition_share(df.join(lookup_df, "key", how))
    )


def test_lookup_join_with_small_input_does_not_shuffle_large_lookup_table(spark, table):
    df = table("key long", [(3,), (3,), (-1,), (None,)])
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS n")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = lookup_join(df, lookup_df, "key", "left")
        semi_join_plan = re.search(
            r"BroadcastHashJoin .* LeftSemi(?s:.*?)Range", get_executed_plan(joined_df)
        ).group()
        assert "Exchange" not in semi_join_plan
        assert_same_rows(joined_df, [(3, -3), (3, -3), (-1, None), (None, None)])


@pytest.mark.parametrize(
    ("hot_left", "hot_right"),
    [("7", "id"), ("id", "7"), ("null", "null"), ("-1", "-2")],
)
def test_left_join_is_correct_and_balanced_with_skew_on_either_side(
    spark, hot_left, hot_right
):
    left_df = make_skewed_df(spark, hot_left)
    right_df = make_skewed_df(spark, hot_right).withColumnRenamed("id", "other")
    joined_df = skew_aware_left_join(left_df, right_df, "key")
    expected_df = left_df.join(right_df, "key", "left")
    checksum_exprs = [F.count("*"), F.sum(F.hash("key", "id", "other"))]
    assert (
        joined_df.agg(*checksum_exprs).first()
        == expected_df.agg(*checksum_exprs).first()
    )
    assert get_max_partition_share(joined_df) < 0.2


@pytest.mark.parametrize("by", [[], ["group"]])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_sum(spark, by, descending):
    # Adjacent sort keys are equal when cast to double, and one group key is null.
    df = spark.range(5000).selectExpr(
        f"id + {2**60} AS place", "nullif(id % 3, 0) AS group", "id % 11 AS amount"
    )
    running_window = Window.partitionBy(*by).orderBy(
        F.desc("place") if descending else "place"
    )
    expected_df = df.select(
        "*",
        F.sum("amount").over(running_window),
        F.sum("amount").over(Window.partitionBy(*by)),
    )
    assert_same_rows(
        with_running_totals(df, {"running": F.col("amount")}, "place", by, descending),
        expected_df,
    )


def test_range_partitions_are_balanced_for_tightly_clustered_values(spark):
    df = spark.range(200_000).selectExpr("if(id = 0, 1D, 0.25 + id * 1e-13) AS score")
    counts_df = (
        with_range_number(
            df, "range_no", "score", compute_range_boundaries(df, "score")
        )
        .groupBy("range_no")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 0.1 * 200_000


def test_latest_per_key_returns_entire_row_including_nulls(table):
    df = table(
        "value string, key int, version int",
        [("old", 1, 1), (None, 1, 2), ("only", None, 1)],
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["version"]), [(None, 1, 2), ("only", None, 1)]
    )


def test_many_range_boundaries_do_not_overload_optimizer(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id * 80 AS place")
    totals_df = with_running_totals(
        df, {"rank": F.lit(1)}, "place", ["key"], cuts=range(8000)
    )
    assert_same_rows(
        totals_df.select("place", "rank"), [(80 * i, i // 2 + 1) for i in range(100)]
    )


def test_running_totals_accept_range_number_without_boundaries(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    amounts = {"sum": F.col("id")}
    totals_df = with_running_totals(
        df, amounts, "id", ["key"], range_number=F.expr("id div 10")
    )
    assert_same_rows(
        totals_df, with_running_totals(df, amounts, "id", ["key"], cuts=[])
    )
