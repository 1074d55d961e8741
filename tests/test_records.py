"""Tests for serializing rows to JSON and reading them back."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType
from tabwright.operators.records import (
    to_columnar_payloads,
    from_envelopes,
    rows_to_json,
    to_envelopes,
)
from tabwright.sources.json_records import (
    read_export,
    read_sample_record,
    write_export,
    write_sample_record,
)
from tests.support import NAN, assert_same_rows, settings

SCHEMA = (
    "id long, `a.b` string, real double, never double, money decimal(12,2), "
    "at timestamp_ntz, day date, tags array<string>"
)
SPECIAL_CHARS_TEXT = 'a "quote", a \\, a\ttab,\r\ntwo lines and \U0001f319'
# This local time does not exist in America/New_York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 123456)
ROWS = [
    (
        2**63 - 1,
        SPECIAL_CHARS_TEXT,
        NAN,
        None,
        Decimal("-0.10"),
        DST_GAP_TIMESTAMP,
        date(1969, 12, 31),
        ["x", None],
    ),
    (-5, "", 1e-300, None, None, None, None, []),
    (0, None, None, None, None, None, None, None),
]


@pytest.fixture(autouse=True)
def zone_with_daylight_saving(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


def test_export_round_trip_is_lossless(spark, table, tmp_path):
    write_export(table("earlier int", [(1,)]), str(tmp_path))
    write_export(table(SCHEMA, ROWS), str(tmp_path))
    assert read_export(spark, str(tmp_path)).dtypes == table(SCHEMA, []).dtypes
    assert_same_rows(read_export(spark, str(tmp_path)), ROWS)


def test_envelopes_decode_with_embedded_schema(table):
    envelopes = to_envelopes(table(SCHEMA, ROWS))
    decoded = [json.loads(row.envelope) for row in envelopes.collect()]
    assert decoded[2]["vals"] == {"id": 0}
    assert_same_rows(
        from_envelopes(envelopes, StructType.fromJson(decoded[0]["schema"])).drop(
            "envelope"
        ),
        ROWS,
    )


@pytest.mark.parametrize("rows", [ROWS[:1], []])
def test_sample_record_is_written_as_separate_and_combined_files(
    spark, table, tmp_path, rows
):
    write_sample_record(table(SCHEMA, rows), str(tmp_path))
    assert_same_rows(read_sample_record(spark, str(tmp_path)), rows)
    if rows:
        record, schema, vals = (
            json.loads(path.read_text()) for path in sorted(tmp_path.glob("*.json"))
        )
        assert record == {"vals": vals, "schema": schema}


def test_full_json_preserves_nulls_and_microseconds(table):
    row = rows_to_json(table(SCHEMA, ROWS[:1]), "id").first()
    full_record = json.loads(row.full_json, parse_float=Decimal)
    expected = [
        2**63 - 1,
        SPECIAL_CHARS_TEXT,
        "NaN",
        None,
        Decimal("-0.10"),
        "2025-03-09T02:30:00.123456",
        "1969-12-31",
        ["x", None],
    ]
    assert list(full_record.values()) == expected
    assert list(json.loads(row.compact_json)) == [
        name for name in full_record if name != "never"
    ]
    assert row.member_count == 7 and len(row.full_json.splitlines()) == 1


def test_payload_arrays_are_aligned_and_sorted_by_key(spark):
    df = (
        spark.range(2500)
        .selectExpr("-id AS id", "nullif(id % 3, 0) AS `a.b`")
        .repartition(5)
    )
    batches = to_columnar_payloads(df, "id").orderBy("batch_no").collect()
    assert [batch[:4] for batch in batches] == [
        (1, 1000, -2499, -1500),
        (2, 1000, -1499, -500),
        (3, 500, -499, 0),
    ]
    last_batch = json.loads(batches[-1].payload_json)
    assert last_batch["payload"] == {
        "id": list(range(-499, 1)),
        "a.b": [-key % 3 or None for key in range(-499, 1)],
    }
    assert StructType.fromJson(last_batch["df_schema"]) == df.schema
