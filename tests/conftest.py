import os
from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tabwright.runtime import create_local_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, Iterable[Sequence]], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def stored(table, tmp_path) -> Callable[[str, str, Iterable[Sequence]], str]:
    """Return a helper that appends rows to a named Parquet table and returns the table's path."""

    def append_rows(name: str, schema: str, rows: Iterable[Sequence]) -> str:
        table(schema, rows).coalesce(1).write.parquet(
            str(tmp_path / name), mode="append"
        )
        return str(tmp_path / name)

    return append_rows


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return data_folder("sf0.01")
