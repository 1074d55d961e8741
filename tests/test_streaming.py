"""Tests for streaming jobs with late data, duplicates, restarts and crashes. The malformed records are synthetic."""

import json
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tabwright.plans.preparation import fit_and_apply_rules
from tabwright.sources.csv_lines import summarize_ingestion_by_file
from tabwright.sources.files import write_schema
from tabwright.sources.intake import RAW_TEXT, STATUS
from tabwright.streaming import deliveries, lookups, monitors, records
from tabwright.streaming.merged_table import MergedTable
from tabwright.streaming.runner import StreamFolder, read_appended, read_parquet_stream
from tests.support import assert_same_rows, values

PAYLOAD_SCHEMA = (
    StructType().add("id", "long").add("plan", "string").add("debt", "double")
)
RECORD_SCHEMA = "record_id long, sent_at timestamp_ntz, vals string"


def make_timestamp(day: int) -> datetime:
    return datetime(2025, 3, day, 12)


def make_record(record_id: int, sent_day: int, **payload) -> tuple:
    return record_id, make_timestamp(sent_day), json.dumps(payload)


MICRO_BATCHES = [
    [
        make_record(1, 20, id=7, plan="a", debt=1),
        make_record(1, 20, id=7, plan="a", debt=1),
        (2, make_timestamp(21), '{"id": 7, "pl'),
    ],
    [
        make_record(3, 1, id=7, debt=5),
        make_record(1, 20, id=7, plan="a", debt=1),
        make_record(5, 20, id=8, plan="z", debt=3),
    ],
    [
        make_record(4, 20, id=8, plan="b", debt="NaN"),
        (2, make_timestamp(21), '{"id": 7, "pl'),
    ],
]


@pytest.fixture
def folder(tmp_path):
    return StreamFolder(str(tmp_path / "job"))


@pytest.fixture
def schema_path(spark, tmp_path):
    write_schema(spark, str(tmp_path / "schema.json"), PAYLOAD_SCHEMA)
    return str(tmp_path / "schema.json")


def delete_checkpoint_commit(folder: StreamFolder, batch_id: int) -> None:
    """Delete a micro-batch's commit log entry to simulate a crash between the write and the checkpoint commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (Path(folder.checkpoint) / "commits" / name).unlink()


@pytest.fixture
def feed(spark, stored, folder):
    """Return a helper that runs a streaming job once per input batch and forces a replay of the second micro-batch."""

    def run_batches(schema, batches, start_query):
        for batch_id, rows in enumerate(batches):
            start_query(
                read_parquet_stream(spark, stored("arrivals", schema, rows))
            ).awaitTermination()
            if batch_id == 1:
                delete_checkpoint_commit(folder, batch_id)

    return run_batches


def test_records_are_preprocessed_exactly_once(
    spark, stored, feed, folder, schema_path, tmp_path
):
    rules_path = str(tmp_path / "rules")
    fit_and_apply_rules(
        spark,
        stored("fit", "plan string, debt double", [("a", 1.0), ("a", 3.0), ("b", 5.0)]),
        rules_path,
    )
    feed(
        RECORD_SCHEMA,
        MICRO_BATCHES,
        lambda stream: records.start_preparing(
            stream, schema_path, rules_path, folder, "id"
        ),
    )
    assert_same_rows(
        read_appended(spark, folder.output).select(
            "record_id", "plan", "enc_plan_a", "enc_plan_b", "scl_debt"
        ),
        [
            (1, "a", 1, 0, -1.0),
            (3, "a", 1, 0, 1.0),
            (4, "b", 0, 1, 0.0),
            (5, "z", 0, 0, 0.0),
        ],
    )
    assert read_appended(spark, folder.quarantine).collect() == [
        (2, "not_object", '{"id": 7, "pl')
    ]


def test_read_appended_skips_uncommitted_batches(spark, stored, tmp_path):
    stored("output/micro_batch=0", "id long", [(1,)])
    (tmp_path / "output/micro_batch=1").mkdir()
    pq.write_table(
        pa.table({"id": [2]}), tmp_path / "output/micro_batch=1/part-0.parquet"
    )
    assert read_appended(spark, str(tmp_path / "output")).collect() == [(1,)]
    assert read_appended(spark, str(tmp_path), "id long").collect() == []


def test_upsert_keeps_latest_despite_late_tied_and_malformed_records(
    spark, feed, folder, schema_path
):
    batches = [
        *MICRO_BATCHES,
        [make_record(6, 2, id=9, plan="a")],
        [make_record(7, 3, id=9)],
    ]
    feed(
        RECORD_SCHEMA,
        batches,
        lambda stream: records.start_upserting_latest(
            stream, schema_path, folder, "id"
        ),
    )
    assert_same_rows(
        records.get_latest_records_table(spark, folder, "id").read(),
        [
            (1, make_timestamp(20), 7, "a", 1.0),
            (5, make_timestamp(20), 8, "z", 3.0),
            (7, make_timestamp(3), 9, None, None),
        ],
    )


def test_daily_profile_deduplicates_and_groups_by_event_date(
    spark, table, feed, folder, schema_path
):
    control_df = table("debt double", [(10.0,)])
    feed(
        RECORD_SCHEMA,
        MICRO_BATCHES,
        lambda stream: monitors.start_daily_profile(
            stream, control_df, schema_path, folder, "id"
        ),
    )
    profile_df = monitors.get_daily_profile_table(spark, folder).read()
    assert_same_rows(
        profile_df.select(
            "sent_day",
            "column_name",
            "ctl_mean",
            "test_count",
            "test_mean",
            "test_stddev",
        ),
        [
            (date(2025, 3, 1), "debt", 10.0, 1, 5.0, None),
            (date(2025, 3, 20), "debt", 10.0, 2, 2.0, 2**0.5),
        ],
    )


def test_daily_metrics_accumulate_across_restarts(spark, table, feed, folder):
    labels_df = table("id long, y_true int", [(1, 1), (2, 0)])
    batches = [
        [
            (1, "m", make_timestamp(20), 1),
            (1, "m", make_timestamp(20), 1),
            (3, "m", make_timestamp(20), 1),
        ],
        [(2, "m", make_timestamp(20), 1), (1, "m", make_timestamp(1), 0)],
        [(2, "m", make_timestamp(20), 0), (2, "other", make_timestamp(20), None)],
    ]
    schema = "id long, model_name string, scored_at timestamp_ntz, y_pred int"
    feed(
        schema,
        batches,
        lambda stream: monitors.start_daily_metrics(stream, labels_df, folder, "id"),
    )
    assert_same_rows(
        monitors.get_daily_metrics_table(spark, folder).read(),
        [
            ("m", date(2025, 3, 20), 2, 1, 0, 1, 0.75, 2 / 3, 1.0),
            ("m", date(2025, 3, 1), 0, 0, 1, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_interrupted_query_resumes_without_data_loss_or_duplicates(
    spark, table, stored, folder
):
    schema = "id long, model_name string, scored_at timestamp_ntz, y_pred int"
    for _ in range(8):
        path = stored("arrivals", schema, [(1, "m", make_timestamp(20), 1)])

    def start_query(trigger_interval):
        stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(path)
        )
        return monitors.start_daily_metrics(
            stream,
            table("id long, y_true int", [(1, 1)]),
            folder,
            "id",
            trigger_interval,
        )

    for seconds in (0.3, 0.7, 1.1, 1.5):
        query = start_query("10 milliseconds")
        time.sleep(seconds)
        query.stop()
    start_query(None).awaitTermination()
    assert values(monitors.get_daily_metrics_table(spark, folder).read(), "tp") == [8]


def test_lookup_writes_one_response_per_request_including_null_fields(
    spark, feed, folder, tmp_path
):
    sql_path = tmp_path / "totals.sql"
    sql_path.write_text("SELECT 7L AS id, 2 AS visits, 9.5D AS spent")
    batches = [[(1, 7), (1, 7)], [(2, None), (1, 7)], [(3, 8)]]
    schema = "request_id long, id long"
    feed(
        schema,
        batches,
        lambda stream: lookups.start_serving_lookups(
            stream, str(sql_path), folder, "id", {"visits": 0}
        ),
    )
    assert_same_rows(
        [
            json.loads(line).values()
            for line in values(spark.read.text(folder.output), "value")
        ],
        [
            (1, 7, "found", 2, 9.5),
            (2, None, "bad_id", 0, None),
            (3, 8, "empty", 0, None),
        ],
    )


def test_csv_files_are_ingested_exactly_once_with_per_file_counts(
    spark, folder, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    csv_files = {
        "a.csv": "1,x,2\n\n1,x,2\n",
        "b c.csv": "id,plan,debt\n,x,1\n2,,\n",
        "c.csv": "",
    }
    for batch_id, (name, body) in enumerate(csv_files.items()):
        (landing_dir / name).write_text("id,plan,debt\n" + body)
        deliveries.start_loading_csv(
            spark, str(landing_dir), PAYLOAD_SCHEMA, folder, "id"
        ).awaitTermination()
        if batch_id == 1:
            delete_checkpoint_commit(folder, batch_id)
    ingestion = deliveries.read_loaded_csv(spark, folder, PAYLOAD_SCHEMA)
    summary_df = (
        summarize_ingestion_by_file(ingestion).orderBy("file_name").drop("file_name")
    )
    assert summary_df.collect() == [(3, 2, 1, 0, 0), (3, 1, 0, 1, 1), (0, 0, 0, 0, 0)]
    assert_same_rows(
        ingestion.sound().select(*PAYLOAD_SCHEMA.names),
        [(1, "x", 2.0), (1, "x", 2.0), (2, None, None)],
    )
    assert_same_rows(
        ingestion.quarantine().select("line_no", STATUS, RAW_TEXT),
        [
            (3, "bad_shape", ""),
            (2, "bad_number", "id,plan,debt"),
            (3, "no_key", ",x,1"),
        ],
    )


def test_merged_table_handles_replays_and_failed_writes_with_bounded_storage(
    spark, table, tmp_path
):
    merged_table = MergedTable(
        spark, str(tmp_path), lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), 2
    )
    with pytest.raises(FileNotFoundError):
        merged_table.read()
    for batch_id in range(5):
        for _ in range(2):
            merged_table.update(table("k int, n long", [(0, 1)]), batch_id)
        with pytest.raises(Exception, match="lost executor"):
            failing_df = spark.range(1).selectExpr(
                "0 AS k", "bigint(raise_error('lost executor')) AS n"
            )
            merged_table.update(failing_df, batch_id + 1)
        assert merged_table.read().collect() == [(0, batch_id + 1)]
    assert len(list(tmp_path.iterdir())) <= 4
