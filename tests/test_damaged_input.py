"""Fuzz tests comparing the strict CSV and JSON parsers with pure-Python reference parsers on synthetic input."""

import json
import random
import re

from tabwright.sources.csv_lines import parse_lines
from tabwright.sources.intake import RAW_TEXT
from tabwright.sources.json_records import parse_records
from tests.support import assert_same_rows
from tests.test_ingestion import SCHEMA, NULL_FIELDS


def generate_corrupted_texts(
    seeds: list[str], replacements: list[str], count: int = 6000
) -> list[str]:
    """Sample ``count`` seed strings and replace up to three short substrings in each with random replacements."""
    rng, results = random.Random(2), []
    for text in rng.choices(seeds, k=count):
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(text))
            text = (
                text[:start]
                + rng.choice(replacements)
                + text[start + rng.randint(0, 2) :]
            )
        results.append(text)
    return results


def fits_signed_int(number: int, bits: int) -> bool:
    return -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)


def split_csv_line(line: str) -> list[str] | None:
    cells, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            cells, state = [*cells, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            cells[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else cells


def parse_csv_line(line: str) -> tuple:
    cells = split_csv_line(line)
    if cells is None or len(cells) != 4:
        return "bad_shape", *NULL_FIELDS
    key, word, int_text, float_text = (cell or None for cell in cells)
    for cell, bits in ((key, 64), (int_text, 32)):
        if cell and not (
            re.fullmatch(r"-?\d+", cell) and fits_signed_int(int(cell), bits)
        ):
            return "bad_number", *NULL_FIELDS
    if float_text and not re.fullmatch(r"-?\d+(\.\d+)?(e[-+]?\d+)?|NaN", float_text):
        return "bad_number", *NULL_FIELDS
    return (
        (
            "ok",
            int(key),
            word,
            int_text and int(int_text),
            float_text and float(float_text),
        )
        if key
        else ("no_key", *NULL_FIELDS)
    )


def parse_json_record(text: str) -> tuple:
    """Parse a JSON record and return its status and three numeric fields."""
    try:
        record = json.loads(text, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "not_object", None, None, None
    key, int_value, float_value = (record.get(name) for name in ("id", "whole", "real"))
    int_checks = [
        value is None or (type(value) is int and fits_signed_int(value, bits))
        for value, bits in ((key, 64), (int_value, 32))
    ]
    if not all(int_checks) or not (
        float_value in (None, "NaN") or type(float_value) in (int, float)
    ):
        return "bad_type", None, None, None
    return (
        ("no_key", None, None, None)
        if key is None
        else ("ok", key, int_value, None if float_value is None else float(float_value))
    )


def test_csv_parser_matches_reference_on_corrupted_lines(table):
    seeds = [
        '1,"a,""b""",2147483640,-2.5e3',
        '"922337203685477580",word,-7,NaN',
        ',"",,',
    ]
    lines = list(
        enumerate(
            generate_corrupted_texts(
                seeds, ["", '"', '""', ",", " ", "9", "-", "+", ".", "e", "\\", "\r"]
            ),
            2,
        )
    )
    parsed = parse_lines(
        table("line_no long, line_text string", lines).repartition(4), SCHEMA, "id"
    )
    assert_same_rows(
        parsed.drop(RAW_TEXT),
        [(line_no, *parse_csv_line(line)) for line_no, line in lines],
    )


def test_json_parser_matches_reference_on_corrupted_records(table):
    seeds = [
        '{"id":922337203685477580,"word":"a\\"b","whole":214748364,"real":-2.5e3}',
        '{"real": "NaN", "more": {"id": [1, {}]}, "whole": null, "id": 1}',
    ]
    replacements = [
        "",
        '"',
        ",",
        ":",
        " ",
        "9",
        "0",
        "-",
        ".",
        "e",
        "{",
        "}",
        "[",
        "]",
        "[]",
        "\\",
        "\n",
        "null",
        "]}",
    ]
    records = list(enumerate(generate_corrupted_texts(seeds, replacements)))
    parsed = parse_records(
        table("n int, vals string", records).repartition(4), SCHEMA, "id"
    )
    assert_same_rows(
        parsed.drop(RAW_TEXT, "word"),
        [(n, *parse_json_record(text)) for n, text in records],
    )
