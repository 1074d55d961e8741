"""Tests for payload batching: batch contents across partition boundaries, and shuffle cost."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabwright.operators.records import to_columnar_payloads
from tabwright.queries import records
from tests.support import NAN, get_executed_plan


def parse_payloads(batches) -> list[dict]:
    rows = sorted(batches.collect())
    assert [row.batch_no for row in rows] == list(range(1, len(rows) + 1))
    return [
        json.loads(row.payload_json, parse_float=Decimal)["payload"] for row in rows
    ]


def split_into_chunks(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_customers_are_shuffled_and_sorted_once(spark, medium_data):
    plan = get_executed_plan(records.columnar_payload(spark, medium_data))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


@pytest.mark.parametrize("cuts", [[], [10.5, 11, 12, 30], range(-5, 60)])
@pytest.mark.parametrize("drop_copies", [False, True])
def test_batches_with_null_and_duplicate_keys_are_independent_of_boundaries(
    table, cuts, drop_copies
):
    keys = [None] * 5 + [
        key for key in range(50) for _ in range(1 + key % 3 + 9 * (key == 11))
    ]
    df = table(
        "id long, text string",
        [(key, None if key is None or key % 2 else "x") for key in reversed(keys)],
    )
    payloads = parse_payloads(to_columnar_payloads(df, "id", 4, cuts, drop_copies))
    assert [payload["id"] for payload in payloads] == split_into_chunks(
        list(dict.fromkeys(keys)) if drop_copies else keys, 4
    )
    for payload in payloads:
        assert payload["text"] == [
            None if key is None or key % 2 else "x" for key in payload["id"]
        ]


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        ("long", [-(2**63), *range(2**60, 2**60 + 600, 50), 2**63 - 1]),
        (
            "decimal(38,30)",
            [
                whole + Decimal(part).scaleb(-25)
                for whole in range(4)
                for part in range(4)
            ],
        ),
        (
            "float",
            [float("-inf"), *[part / 10 for part in range(-5, 5)], float("inf"), NAN],
        ),
    ],
)
def test_batch_boundaries_preserve_key_precision(table, key_type, keys):
    df = table(
        f"`a.b` {key_type}, batch_no int",
        [(key, index) for index, key in enumerate(keys)],
    )
    payloads = parse_payloads(
        to_columnar_payloads(df, "a.b", 3, sorted({float(key) for key in keys[:-1]}))
    )
    assert [payload["batch_no"] for payload in payloads] == split_into_chunks(
        list(range(len(keys))), 3
    )


@pytest.mark.parametrize("drop_copies", [False, True])
def test_empty_input_produces_no_batches(table, drop_copies):
    assert (
        to_columnar_payloads(
            table("id long, text string", []), "id", drop_copies=drop_copies
        ).collect()
        == []
    )


@pytest.mark.parametrize(("hot", "first"), [("7", []), ("null", [None])])
def test_hot_key_is_deduplicated_before_shuffle(spark, hot, first):
    df = spark.range(45_000, numPartitions=8).selectExpr(
        f"if(id < 30000, id, {hot}) AS id"
    )
    batches = to_columnar_payloads(df, "id", 100, drop_copies=True)
    assert [payload["id"] for payload in parse_payloads(batches)] == split_into_chunks(
        [*first, *range(30_000)], 100
    )
    assert (
        30_000
        <= count_shuffled_rows(batches._jdf.queryExecution().executedPlan())
        < 30_100
    )


def test_batches_are_balanced_across_partitions(spark):
    batches = to_columnar_payloads(spark.range(200_000), "id", 100)
    assert (
        batches.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 0.2 * 2000
    )
