"""Tests for strict parsing of CSV lines and JSON records. All malformed input is synthetic."""

import csv
import gzip
import io
import json
import random

import pytest
from pyspark.sql.types import StructType
from tabwright.sources.csv_lines import infer_types, open_lines, parse_lines
from tabwright.sources.intake import RAW_TEXT, STATUS, get_valid_rows
from tabwright.sources.json_records import parse_records
from tabwright.sources.tables import read_csv, write_csv
from tests.support import NAN, assert_same_rows, get_executed_plan, settings, values

SCHEMA = (
    StructType()
    .add("id", "long")
    .add("word", "string")
    .add("whole", "integer")
    .add("real", "double")
)
NULL_FIELDS = (None, None, None, None)

CSV_CASES = {
    "1,plain,-7,2.5e-1": ("ok", 1, "plain", -7, 0.25),
    '"2"," a,""b"" ","007","NaN"': ("ok", 2, ' a,"b" ', 7, NAN),
    '3,"",,""': ("ok", 3, None, None, None),
    '4,"ends with \\",2147483647,-0': ("ok", 4, "ends with \\", 2**31 - 1, 0.0),
    '9223372036854775807,"""",,': ("ok", 2**63 - 1, '"', None, None),
    "": ("bad_shape", *NULL_FIELDS),
    "5,short,1": ("bad_shape", *NULL_FIELDS),
    "5,long,1,1,": ("bad_shape", *NULL_FIELDS),
    '5,55" screen,1,1': ("bad_shape", *NULL_FIELDS),
    '5,"open,1,1': ("bad_shape", *NULL_FIELDS),
    '5,"closed" early,1,1': ("bad_shape", *NULL_FIELDS),
    "6,,2147483648,": ("bad_number", *NULL_FIELDS),
    "6,,2.0,": ("bad_number", *NULL_FIELDS),
    "6,,+1,": ("bad_number", *NULL_FIELDS),
    "6,, 1,": ("bad_number", *NULL_FIELDS),
    "6,,٣,": ("bad_number", *NULL_FIELDS),
    '6,,,"1,204.50"': ("bad_number", *NULL_FIELDS),
    "6,,,1d": ("bad_number", *NULL_FIELDS),
    "6,,,Infinity": ("bad_number", *NULL_FIELDS),
    ",,,nan": ("bad_number", *NULL_FIELDS),
    "id,word,whole,real": ("bad_number", *NULL_FIELDS),
    '"",x,1,1': ("no_key", *NULL_FIELDS),
}

JSON_CASES = {
    ' {"real": 3, "id": 9223372036854775807, "word": "\\u00e9\\n"} ': (
        "ok",
        2**63 - 1,
        "é\n",
        None,
        3.0,
    ),
    '{"id": 1, "real": "NaN", "whole": -2, "word": ""}': ("ok", 1, "", -2, NAN),
    '{"id": 2, "word": {"a": [1]}, "Whole": "x", "more": {"whole": 9}}': (
        "ok",
        2,
        '{"a":[1]}',
        None,
        None,
    ),
    '{"id": 3, "word": true, "whole": null}': ("ok", 3, "true", None, None),
    '{"id": 4, "word": 1.50, "real": 1.50}': ("ok", 4, "1.50", None, 1.5),
    '{"id": 4, "word": -1e999, "real": "NaN"}': ("ok", 4, "-1e999", None, NAN),
    '{"id": 4, "word": 0.12345678901234567890123}': (
        "ok",
        4,
        "0.12345678901234567890123",
        None,
        None,
    ),
    '{"id": 4, "word": [1E2, "\\"3.10", {"7.0": -0}]}': (
        "ok",
        4,
        '[1E2,"\\"3.10",{"7.0":-0}]',
        None,
        None,
    ),
    '{"id": 4, "word": "1.50"}': ("ok", 4, "1.50", None, None),
    None: ("not_object", *NULL_FIELDS),
    "": ("not_object", *NULL_FIELDS),
    "null": ("not_object", *NULL_FIELDS),
    '[{"id": 1}]': ("not_object", *NULL_FIELDS),
    '{"id": 1, "word": "cut': ("not_object", *NULL_FIELDS),
    '{"id": 1} and more': ("not_object", *NULL_FIELDS),
    '{"id": 1},{"id": 2}': ("not_object", *NULL_FIELDS),
    '{"id": 1},{"id": 2}]': ("not_object", *NULL_FIELDS),
    "{'id': 1}": ("not_object", *NULL_FIELDS),
    '{"id": 1, "real": NaN}': ("not_object", *NULL_FIELDS),
    '{"id": "1"}': ("bad_type", *NULL_FIELDS),
    '{"whole": 7.0}': ("bad_type", *NULL_FIELDS),
    '{"id": 1, "whole": 2147483648}': ("bad_type", *NULL_FIELDS),
    '{"id": 1, "whole": "NaN"}': ("bad_type", *NULL_FIELDS),
    '{"id": 1, "real": "Infinity"}': ("bad_type", *NULL_FIELDS),
    '{"id": 1, "real": ""}': ("bad_type", *NULL_FIELDS),
    '{"id": 1, "real": [1]}': ("bad_type", *NULL_FIELDS),
    "{}": ("no_key", *NULL_FIELDS),
    '{"id": null, "more": {"id": 1}}': ("no_key", *NULL_FIELDS),
}


@pytest.fixture(scope="module")
def lines(table):
    return lambda *texts: table(
        "line_no long, line_text string", list(enumerate(texts, 1))
    ).repartition(2)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_csv_parser_assigns_first_matching_status(spark, lines, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = parse_lines(
            lines("id,word,whole,real", *CSV_CASES), SCHEMA, "id"
        ).filter("line_no > 1")
        expected = [
            (line_no, *outcome) for line_no, outcome in enumerate(CSV_CASES.values(), 2)
        ]
        assert_same_rows(parsed.drop(RAW_TEXT), expected)


def test_csv_quoting_round_trips_special_characters(lines):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("ab ,\"\\'\U0001f319", k=rng.randint(1, 9)))
        for _ in range(300)
    ] + ['",' * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [SCHEMA.names, *[(index, word, "", "") for index, word in enumerate(words)]]
    )
    parsed = get_valid_rows(
        parse_lines(lines(*buffer.getvalue().splitlines()), SCHEMA, "id")
    )
    assert values(parsed.orderBy("id"), "word") == words


def test_single_value_widens_inferred_type(lines):
    inferred_types = infer_types(
        lines(
            'small,big,huge,"real, or not",stray,blank',
            '-2147483648,2147483648,9223372036854775808,1,1,""',
            ",1,1,NaN,n/a,",
            "x,x",
            'x,x,x,x,x,"x',
        )
    )
    assert [row[1:] for row in inferred_types.collect()] == [
        ("small", "int", 1, 0),
        ("big", "bigint", 0, 0),
        ("huge", "double", 0, 0),
        ("real, or not", "double", 0, 0),
        ("stray", "string", 0, 1),
        ("blank", "string", 2, 0),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name, count in (("long.csv", 3000), ("short.csv", 3)):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, count + 1))
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_split_conf), open_lines(
        spark, str(tmp_path)
    ) as lines_df:
        assert lines_df.rdd.getNumPartitions() > 8
        rows = lines_df.collect()
    assert len(rows) == 3003
    assert all(
        row.line_text == f"{row.file_name.rsplit('/', 1)[1]} {row.line_no}"
        for row in rows
    )


def test_plain_csv_round_trip(spark, table, tmp_path):
    df = table(
        "id long, word string, real double",
        [(2**40, ' a,"b"\\', 0.5), (2, "two\nlines", None)],
    )
    write_csv(df, str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"), multi_line=True)
    assert reloaded_df.dtypes == df.dtypes
    assert_same_rows(reloaded_df, df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_json_parser_assigns_first_matching_status(spark, table, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = parse_records(
            table("n int, vals string", list(enumerate(JSON_CASES))).repartition(2),
            SCHEMA,
            "id",
        )
        assert_same_rows(
            parsed.drop(RAW_TEXT),
            [(n, *outcome) for n, outcome in enumerate(JSON_CASES.values())],
        )
        rejected = {text for text, (status, *_) in JSON_CASES.items() if status != "ok"}
        assert set(values(parsed.filter(f"{STATUS} <> 'ok'"), RAW_TEXT)) == rejected


def test_filtering_by_status_does_not_reparse_json(spark, stored):
    records = spark.read.parquet(
        stored("records", "vals string", [(json.dumps({"id": 1}),)])
    )
    parsed = parse_records(records, SCHEMA, "id")
    assert (
        get_executed_plan(get_valid_rows(parsed)).count("from_json")
        == get_executed_plan(parsed).count("from_json")
        == 4
    )
