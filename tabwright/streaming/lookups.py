"""Serve a stream of lookup requests."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.lookups import answer_requests
from tabwright.plans.comparison import load_sql_dataset
from tabwright.runtime import cached, materialize
from tabwright.sources.json_records import write_json_lines
from tabwright.streaming.runner import (
    StreamFolder,
    batch_path,
    deduplicate_stream,
    start,
)


def start_serving_lookups(
    requests: DataFrame,
    query_path: str,
    folder: StreamFolder,
    key: str,
    defaults: Mapping[str, Any] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one JSON response per ``request_id``, deduplicating retries and keeping null fields.

    The stored query must return at most one row per key. It is materialized once at startup, so each micro-batch only
    joins against the result. See ``answer_requests`` for the statuses and ``defaults``.
    """
    lookup_df = materialize(
        load_sql_dataset(requests.sparkSession, query_path), "answers"
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            responses_df = answer_requests(batch_df, lookup_df, key, defaults or {})
            write_json_lines(
                responses_df, batch_path(folder.output, batch_id), keep_nulls=True
            )

    return start(
        deduplicate_stream(requests.select("request_id", key), "request_id"),
        handle_batch,
        folder,
        interval,
    )
