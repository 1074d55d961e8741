"""Test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

NAN = float("nan")
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def run_duckdb_query(
    data_dir: str, sql: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run DuckDB SQL on the Parquet tables in ``data_dir``, optionally checking the result's column names."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.execute(sql)
        assert columns is None or [entry[0] for entry in result.description] == list(
            columns
        )
        return result.fetchall()


def _sort_key(value):
    if isinstance(value, tuple | list):
        return "[" + ",".join(map(_sort_key, value)) + "]"
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def values_match(left, right) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def values(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def compute_pairwise_auc(pairs: Iterable[tuple[int, float]]) -> float | None:
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    pairs = list(pairs)
    positives, negatives = (
        np.array([score for label, score in pairs if label == class_label])
        for class_label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(
            [
                np.mean((score > negatives) + (score == negatives) / 2)
                for score in positives
            ]
        )
    )


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``counter`` is incremented each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
