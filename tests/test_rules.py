"""Tests for fitting, applying, persisting and refreshing preprocessing rules."""

import json
import re
import statistics
from dataclasses import astuple, replace
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tabwright.functions.naming import build_indicator_names
from tabwright.operators.encoding import active_slot, one_hot
from tabwright.operators.flags import add_yes_no_flags, fill_flags
from tabwright.operators.imputation import impute_missing, fit_modes
from tabwright.operators.rules import fit_rules, fit_rules_by_type
from tabwright.operators.stages import RuleEstimator
from tabwright.operators.summary import Moments, summarize
from tabwright.plans.preparation import (
    apply_saved_rules,
    fit_and_apply_rules,
    prepare_without_leakage,
)
from tabwright.plans.refresh import MissingColumnStatsError, refresh_rules
from tabwright.sources.files import CorruptFileError, write_text
from tabwright.sources.rule_files import RuleFolder
from tests.support import NAN, assert_same_rows, get_executed_plan, values_match, values


@pytest.fixture(scope="module")
def single(table):
    """Return a factory that builds a DataFrame with a single column ``c``."""
    return lambda dtype, *cells: table(f"c {dtype}", [(cell,) for cell in cells])


def prepared(df):
    return fit_rules_by_type(df).apply(df)


@pytest.mark.parametrize(
    ("cells", "vocabulary"),
    [
        ([None, None, None, "a", "a", "b"], ["a", "b"]),
        (["b", "a", "b", "a"], ["a", "b"]),
        (["a ", "", "", "A", "a"], ["", "A", "a", "a "]),
        (["\U0001f319", "～"], ["～", "\U0001f319"]),
    ],
    ids=[
        "null never wins",
        "ties go to the smaller",
        "text compares exactly",
        "ties go by code point",
    ],
)
def test_vocabulary_order(single, cells, vocabulary):
    rules = fit_rules_by_type(single("string", *cells))
    assert (rules.modes, rules.vocabularies) == (
        {"c": vocabulary[0]},
        {"c": vocabulary},
    )


@pytest.mark.parametrize("top", [50, 1200])
def test_vocabulary_is_truncated_to_top_n_when_counts_tie(single, top):
    cells = [f"v{i:04}" for i in range(1300)]
    assert summarize(
        single("string", *reversed(cells)), categorical=["c"], top=top
    ).vocabularies == {"c": cells[:top]}


@pytest.mark.parametrize(
    ("cells", "fill"),
    [
        ([None, None, "a"], "None"),
        ([None, "a"], "a"),
        ([None], "None"),
        ([None, "None", "a", "a"], "a"),
    ],
)
def test_fit_modes_can_treat_null_as_category(single, cells, fill):
    assert fit_modes(
        summarize(single("string", *cells), categorical=["c"]), null_as_category=True
    ) == {"c": fill}


@pytest.mark.parametrize(
    ("kind", "cells", "filled"),
    [
        ("string", ["a b", "a b", "", None], ["a b", "a b", "", "a b"]),
        ("int", [1, 2, None], [1, 2, 1]),
        ("int", [-1, -2, None], [-1, -2, -1]),
        ("long", [2**63 - 1, 2**63 - 1, None], [2**63 - 1] * 3),
        ("double", [1.0, NAN, None, 3.0], [1.0, 2.0, 2.0, 3.0]),
        ("float", [1.0, NAN, 2.0], [1.0, 1.5, 2.0]),
        (
            "decimal(4,1)",
            [Decimal("1.0"), Decimal("1.1"), None],
            [Decimal("1.0"), Decimal("1.1"), Decimal("1.1")],
        ),
        ("double", [None, NAN], [None, NAN]),
        ("string", [None], [None]),
        ("int", [], []),
    ],
)
def test_imputes_missing_values_in_place(single, kind, cells, filled):
    df = single(kind, *cells)
    result_df = prepared(df)
    assert values_match(values(result_df, "c"), filled)
    assert result_df.dtypes[0] == df.dtypes[0]


def test_imputes_only_selected_columns(table):
    imputed_df = impute_missing(
        table("a string, b string", [(None, None)]),
        {"a": "x", "b": "y", "absent": "z"},
        ["a"],
    )
    assert imputed_df.collect() == [("x", None)]


def test_scalers_match_post_imputation_statistics(table):
    rows = [
        (1, 0.5, Decimal("1.0")),
        (None, NAN, Decimal("1.5")),
        (4, 9.0, None),
        (None, 2.0, None),
    ]
    df = table("whole int, real double, exact decimal(4,1)", rows)
    rules = fit_rules_by_type(df)
    for column in df.columns:
        imputed = [float(value) for value in values(rules.fill(df), column)]
        assert rules.scalers[column] == pytest.approx(
            (statistics.mean(imputed), statistics.stdev(imputed))
        )


@pytest.mark.parametrize(
    ("cells", "scaled"),
    [([1.0, None, 3.0], [-1.0, 0.0, 1.0]), ([0.1] * 7, [None] * 7), ([5.0], [None])],
)
def test_standardizes_numeric_columns(single, cells, scaled):
    assert values(prepared(single("double", *cells)), "scl_c") == scaled


def test_stddev_is_numerically_stable_with_large_mean(single):
    cells = [1e9 + i / 8 for i in range(200)]
    moments = summarize(single("double", *cells).repartition(5), ["c"]).moments["c"]
    assert moments.stddev == pytest.approx(statistics.stdev(cells), rel=1e-6)


@given(st.lists(st.integers(-1000, 1000).map(float), min_size=2), st.integers(0, 20))
def test_moments_merge_correctly_for_any_split(numbers, split):
    def compute_moments(partition):
        return sum((Moments.of_copies(number, 1) for number in partition), Moments())

    expected = (
        len(numbers),
        statistics.mean(numbers),
        statistics.stdev(numbers),
        min(numbers),
        max(numbers),
    )
    assert astuple(
        compute_moments(numbers[:split]) + compute_moments(numbers[split:])
    ) == pytest.approx(expected, abs=1e-9)


def test_colliding_indicator_names_get_lowest_unused_suffix():
    names = build_indicator_names({"c": ["A_B", "a_b__2", "a b", "a-b", "$a.b+"]})["c"]
    assert names == [
        "enc_c_A_B",
        "enc_c_a_b__2",
        "enc_c_a_b__3",
        "enc_c_a_b__4",
        "enc_c_a_b__5",
    ]


@given(
    st.dictionaries(
        st.sampled_from(["a", "a_b"]),
        st.lists(st.text("abAB_ .-+2", max_size=4), unique=True),
    )
)
def test_indicator_names_are_unique_across_columns(vocabularies):
    names = [
        name.lower()
        for group in build_indicator_names(vocabularies).values()
        for name in group
    ]
    assert len(set(names)) == len(names)


def test_indicators_for_edge_case_categories_round_trip_through_parquet(
    spark, table, tmp_path
):
    categories = [
        "`",
        "a.b",
        "it's",
        'say "x"',
        "back\\slash",
        "${env:HOME}",
        "",
        "σ",
        "ς",
        "x" * 3000,
    ]
    df = table(
        "`odd.name` string", [(category,) for category in [*categories, "unseen", None]]
    )
    one_hot(df, {"odd.name": categories}).write.parquet(str(tmp_path / "wide"))
    expected = [
        (cell, *[int(cell == category) for category in categories])
        for cell, in df.collect()
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "wide")), expected)


def test_integer_categories_sort_as_strings_and_preserve_dtype(single):
    df = single("int", 2, 10, None)
    result_df = fit_rules(df, [], ["c"]).apply(df)
    assert result_df.dtypes == [("c", "int"), ("enc_c_10", "int"), ("enc_c_2", "int")]
    assert result_df.collect() == [(2, 0, 1), (10, 1, 0), (10, 1, 0)]


def test_fills_and_encodes_flag_columns(table):
    rows = [(None, None, None), (7, True, "Y"), (0, False, "y"), (1, None, "Y ")]
    flags_df = add_yes_no_flags(
        fill_flags(table("n int, b boolean, yn string", rows), ["n", "b"]), ["yn"]
    )
    assert flags_df.drop("yn").collect() == [(0, 0, 0), (7, 1, 1), (0, 0, 0), (1, 0, 0)]
    with pytest.raises(TypeError, match="yn is string"):
        fill_flags(flags_df, ["yn"])


def test_applying_rules_uses_no_shuffle_or_python_udf(spark, stored):
    plan = get_executed_plan(
        prepared(
            spark.read.parquet(
                stored("t", "n double, s string", [(1.0, "a"), (2.0, None)])
            )
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_active_slot_codegen_stays_below_jit_method_size_limit(spark, capsys):
    vocabularies = dict.fromkeys("abcdef", [str(value) for value in range(50)])
    codes_df = spark.range(52).selectExpr(
        *[f"string(nullif(id, 51)) AS {column}" for column in vocabularies]
    )
    slots_df = one_hot(codes_df, vocabularies).select(
        *map(active_slot, build_indicator_names(vocabularies).values())
    )
    assert_same_rows(
        slots_df, [(slot,) * len(vocabularies) for slot in [*range(1, 51), 0, 0]]
    )
    slots_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_fitting_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(100).selectExpr(
        "id AS a", "id / 3 AS b", "string(id % 7) AS c", "string(id % 2) AS d"
    )
    fit_rules_by_type(df.mapInArrow(count_rows, df.schema))
    assert rows_read.value == 100


def test_saved_rules_skip_missing_or_incompatible_columns_after_schema_drift(
    spark, stored, tmp_path
):
    original_path = stored(
        "before", "grows int, turns int, goes string", [(1, 1, "a"), (3, 2, "b")]
    )
    drifted_path = stored(
        "after", "new int, turns string, grows long", [(None, None, None)]
    )
    fitted = fit_and_apply_rules(spark, original_path, str(tmp_path / "rules"))
    applied = apply_saved_rules(spark, drifted_path, str(tmp_path / "rules"))
    assert applied.rules == fitted.rules
    assert applied.skipped == [("turns", "type_changed"), ("goes", "absent")]
    assert applied.table.first().asDict() == {
        "new": None,
        "turns": None,
        "grows": 2,
        "scl_grows": 0.0,
    }


def test_rules_are_saved_and_loaded_with_mllib_pipeline(table, tmp_path):
    df = table(
        "id long, n double, s string", [(1, 1.0, "a"), (2, None, "b"), (3, 3.0, None)]
    )
    Pipeline(stages=[RuleEstimator(exclude=["id"], top=1)]).fit(df).save(
        str(tmp_path / "model")
    )
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(df),
        [(1, 1.0, "a", 1, -1.0), (2, 2.0, "b", 0, 0.0), (3, 3.0, "a", 1, 1.0)],
    )


def test_save_overwrites_existing_rules(spark, single, tmp_path):
    folder = RuleFolder(spark, str(tmp_path))
    folder.save(fit_rules_by_type(single("string", "a")))
    new_rules = fit_rules_by_type(single("double", 0.1))
    folder.save(new_rules)
    assert folder.load() == new_rules


@pytest.mark.parametrize(
    ("name", "text"),
    # Synthetic examples of corrupt rule files.
    [
        ("means", '{"c": 1'),
        ("modes", "[]"),
        ("scalers", '{"mu": {"c": 1}, "sigma": {}}'),
        ("modes", '{"other": "a"}'),
    ],
)
def test_load_rejects_missing_or_corrupt_rule_files(
    spark, single, tmp_path, name, text
):
    folder = RuleFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="columns.json"):
        folder.load()
    folder.save(fit_rules_by_type(single("int", 1)))
    write_text(spark, f"{tmp_path}/{name}.json", text)
    with pytest.raises(CorruptFileError):
        folder.load()


def test_rule_files_can_be_edited_manually(spark, tmp_path):
    folder = RuleFolder(spark, str(tmp_path))
    folder.save_modes({"c": "a"})
    (tmp_path / "modes.json").write_text(json.dumps({"c": "edited"}))
    assert folder.load_modes() == {"c": "edited"}


def test_incremental_refresh_matches_full_fit_in_any_order(spark, stored, tmp_path):
    # "steady" is outside each month's top 50 but is the most frequent category overall.
    month_paths = {
        month: stored(
            month,
            "n double, s string",
            [
                (NAN, "steady"),
                (None, "steady"),
                *[(i * factor / 2, f"{month}{i % 50}") for i in range(150)],
            ],
        )
        for month, factor in (("jan", 1), ("feb", 3))
    }
    expected = summarize(spark.read.parquet(*month_paths.values()), ["n"], ["s"])
    for order in (["jan", "feb"], ["feb", "jan", "jan"]):
        rules_dir = str(tmp_path / "-".join(order))
        for month in order:
            refreshed = refresh_rules(spark, month_paths[month], month, rules_dir)
        assert (refreshed.row_count, refreshed.categories) == (
            expected.row_count,
            expected.categories,
        )
        assert astuple(refreshed.moments["n"]) == pytest.approx(
            astuple(expected.moments["n"])
        )
        assert RuleFolder(spark, rules_dir).load().modes == {"s": "steady"}


def test_fit_then_refresh_matches_full_fit_on_both_months(spark, stored, tmp_path):
    stale_path = stored("stale", "z int", [(1000,)])
    jan_path = stored(
        "jan",
        "z int, t string, a double, s string",
        [(1, "x", None, "p"), (None, "y", 2.0, None)] * 2,
    )
    feb_path = stored(
        "feb",
        "s string, a double, z long, new double",
        [("q", 7.0, 4, 1.0), ("q", NAN, 8, 3.0)] * 3,
    )
    rules_dir = str(tmp_path / "rules")
    refresh_rules(spark, stale_path, "dec", rules_dir)
    fit_and_apply_rules(spark, jan_path, rules_dir, month="jan")
    refresh_rules(spark, feb_path, "feb", rules_dir)
    combined_df = spark.read.parquet(jan_path).unionByName(
        spark.read.parquet(feb_path), allowMissingColumns=True
    )
    refreshed = RuleFolder(spark, rules_dir).load()
    expected = fit_rules_by_type(combined_df)
    assert replace(refreshed, means={}, scalers={}) == replace(
        expected, means={}, scalers={}
    )
    assert refreshed.apply(combined_df).columns == expected.apply(combined_df).columns
    assert_same_rows(refreshed.as_table(spark), expected.as_table(spark))


def test_refresh_rejects_rules_without_column_stats(spark, stored, tmp_path):
    path = stored("month", "n double", [(1.0,)])
    folder = RuleFolder(spark, str(tmp_path / "rules"))
    folder.save_means({"n": 5.0})
    with pytest.raises(MissingColumnStatsError):
        refresh_rules(spark, path, "feb", folder.path)
    assert folder.load_means() == {"n": 5.0}


def test_numeric_summary_matches_with_and_without_categorical_columns(table):
    schema = "a double, b int, c double, d double, s string"
    df = table(schema, [(0.1, 1, None, 2.0, "x")] * 2 + [(0.1, None, NAN, 5.0, "y")])
    for input_df in (df, df.limit(1), df.limit(0)):
        numeric_summary = summarize(input_df, list("abcd"))
        mixed_summary = summarize(input_df, list("abcd"), ["s"])
        assert numeric_summary.row_count == mixed_summary.row_count
        for column in "abcd":
            assert astuple(numeric_summary.moments[column]) == pytest.approx(
                astuple(mixed_summary.moments[column])
            )


def test_holdout_does_not_leak_into_fitted_rules(spark, stored, tmp_path):
    path = stored(
        "t",
        "id long, y int, n double, s string",
        [(i, i % 2, i * i / 7, f"v{i}") for i in range(40)],
    )
    train_df, holdout_df, rules = prepare_without_leakage(
        spark, path, str(tmp_path / "out"), "id", "y"
    )
    assert train_df.columns == holdout_df.columns
    assert holdout_df.groupBy("y").count().orderBy("y").collect() == [(0, 2), (1, 2)]
    assert set(rules.vocabularies["s"]) == set(values(train_df, "s"))
    assert train_df.agg(F.avg("scl_n"), F.stddev("scl_n")).first() == pytest.approx(
        (0, 1)
    )
    assert RuleFolder(spark, str(tmp_path / "out/rules")).load() == rules
