"""Tests for column selection by type and role, and for target joins."""

import pytest

from tabwright.operators.roles import resolve_field_roles, select_by_role
from tabwright.operators.schemas import align_schemas, classify_columns
from tabwright.operators.targets import (
    DuplicateKeyError,
    attach_targets,
    audit_target_keys,
    build_ground_truth,
    with_labels,
)
from tabwright.sources.files import CorruptFileError
from tabwright.sources.role_lists import read_roles
from tests.support import NAN, assert_same_rows


def test_columns_are_classified_by_type_and_content(table):
    schema = "id long, n float, gone double, s string, flag boolean, tags array<string>"
    df = table(schema, [(1, 1.0, NAN, "", None, [])])
    kinds = [
        (column.kind, column.present_count)
        for column in classify_columns(df, ["id", "unknown"])
    ]
    assert kinds == [
        ("excluded", 1),
        ("numeric", 1),
        ("empty", 0),
        ("categorical", 1),
        ("other", 0),
        ("other", 1),
    ]


def test_align_schemas_keeps_compatible_columns_in_control_order(table):
    control_df = table("a int, b string, c int, d date", [(1, "x", 2, None)])
    test_df = table("e int, c string, b string, a double", [(3, "y", "z", 4.5)])
    aligned = align_schemas(control_df, test_df)
    assert (aligned.control.collect(), aligned.test.collect()) == (
        [(1, "x")],
        [(4.5, "z")],
    )
    assert [mismatch[:2] for mismatch in aligned.mismatches] == [
        ("c", "both"),
        ("d", "control_only"),
        ("e", "test_only"),
    ]


def test_roles_are_resolved_by_first_entry_type_and_exact_name(table):
    df = table(
        "id long, yn string, code int, n double, word string, old double, absenc_days int, b boolean",
        [],
    )
    entries = [
        ("id", "num"),
        ("yn", "flag_yn"),
        ("code", "cat"),
        ("code", "num"),
        ("n", "num_model"),
        ("word", "num"),
    ]
    entries += [
        ("old", "num"),
        ("N", "num"),
        (None, "num"),
        ("absenc_days", "Num"),
        ("b", "flag_default_null"),
    ]
    selection = select_by_role(df, resolve_field_roles(entries), "id", exclude=["old"])
    assert selection.cut(df).columns == ["id", "n", "b", "code", "yn"]
    assert {
        field.field_nm: field.status
        for field in selection.statuses
        if field.export_no is None
    } == {
        "id": "key",
        "word": "wrong_type",
        "old": "excluded",
        "N": "absent",
        "absenc_days": "no_role",
    }


def test_read_roles_preserves_values_and_requires_header(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}field_nm,type",
        '"a,b",cat',
        " c,num ",
        "d,",
        ",num",
        "d,num",
        '"",""',
    ]
    (tmp_path / "roles.csv").write_text("\r\n".join(lines))
    assert read_roles(spark, str(tmp_path / "roles.csv")) == {
        "a,b": "cat",
        " c": "num ",
        "d": None,
        "": "",
    }
    (tmp_path / "bare.csv").write_text("a,cat\n")
    with pytest.raises(CorruptFileError, match="header"):
        read_roles(spark, str(tmp_path / "bare.csv"))


@pytest.fixture(scope="module")
def features(table):
    return table(
        "id long, x double", [(1, None), (2, 0.5), (2, 0.5), (3, 1.5), (4, 2.5)]
    )


@pytest.fixture(scope="module")
def targets(table):
    rows = [(1, 1, 0), (1, 0, 1), (3, None, 2), (3, 0, 3), (9, 1, 4)]
    return table("id long, won int, __index_level_0__ long", rows)


def test_attach_targets_fans_out_duplicate_keys_and_defaults_to_zero(features, targets):
    joined_df = attach_targets(features, targets, "id")
    assert joined_df.columns == ["id", "x", "has_target", "won"]
    unmatched = [(2, 0.5, False, 0), (2, 0.5, False, 0), (4, 2.5, False, 0)]
    matched = [
        (1, None, True, 1),
        (1, None, True, 0),
        (3, 1.5, True, 0),
        (3, 1.5, True, 0),
    ]
    assert_same_rows(joined_df, matched + unmatched)


def test_label_joins_do_not_duplicate_rows(features, targets):
    expected = [(1, 1), (2, 0), (3, 0), (4, 0)]
    assert_same_rows(build_ground_truth(features, targets, "id", "won"), expected)
    assert_same_rows(
        with_labels(features.select("id").distinct(), targets, "id", ["won"]), expected
    )


def test_audit_detects_duplicate_conflicting_and_orphan_keys(features, targets):
    expected = [
        (1, 1, 2, 2, True),
        (2, 2, 0, 2, False),
        (3, 1, 2, 2, False),
        (9, 0, 1, 0, False),
    ]
    assert_same_rows(audit_target_keys(features, targets, "id"), expected)
    with pytest.raises(DuplicateKeyError):
        audit_target_keys(features, targets, "id", strict=True)
