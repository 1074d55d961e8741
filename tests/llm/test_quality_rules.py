from collections import Counter

import pytest

from tabwright.llm import quality_rules
from tabwright.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    apply_policy,
    build_ledger,
    filter_by_policy,
)
from tabwright.sources.files import CorruptFileError, write_json
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, values

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": generate_text(2, 30) * 2,
    "many_symbols": generate_text(3, 60).replace(" ", "## "),
    "few_real_words": generate_text(4, 60).replace(" ", " --- "),
    "shouting": generate_text(5, 60).upper(),
}


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
    )


@pytest.fixture(scope="module")
def ledger(table):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_text(6, 200),
        generate_text(7, 60).replace(",", "").replace(".", ""),
        "a " * 60,
    ]
    return build_ledger(table(DOCS_SCHEMA, enumerate(texts))).cache()


def test_metrics_match_reference_implementation(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a b c d",
        "e a b c d e",
        generate_text(0, 150_000, 9),
        generate_text(1, 300, 2),
    ]
    rows = [*enumerate(texts), (0, None), (None, "a b")]
    result = build_ledger(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)).coalesce(1)
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_distinct_words",
    ]
    assert_same_rows(
        result.select("doc_id", *columns),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_texts_without_words_fail_only_word_count_rule(table):
    assert (
        values(
            build_ledger(table(DOCS_SCHEMA, enumerate(EDGE_CASE_TEXTS[:3]))),
            "failure_bits",
        )
        == [RULE_BITS["too_few_words"]] * 3
    )


def test_text_exactly_at_threshold_passes(table):
    texts = [
        " ".join(f"word{i}." for i in range(n_words)) + " a b c d e" * 2
        for n_words in (40, 39)
    ] + [generate_text(1, 10)]
    result = apply_policy(
        build_ledger(table(DOCS_SCHEMA, enumerate(texts))), BASE_POLICY
    )
    assert_same_rows(
        result.select("n_words", "kept"), [(50, True), (49, False), (10, True)]
    )


def test_low_quality_texts_set_expected_failure_bits(ledger):
    failure_bits = dict(ledger.select("doc_id", "failure_bits").collect())
    assert all(
        failure_bits[doc_id] & RULE_BITS[rule]
        for doc_id, rule in enumerate(LOW_QUALITY_TEXTS)
    )
    assert (failure_bits[5], failure_bits[6]) == (0, RULE_BITS["unpunctuated"])


@pytest.mark.parametrize(
    ("policy", "kept"),
    [(BASE_POLICY, [2, 3, 4, 5, 6]), (STANDARD_POLICY, [5, 6]), (STRICT_POLICY, [5])],
)
def test_each_policy_keeps_expected_documents(ledger, policy, kept):
    assert sorted(values(apply_policy(ledger, policy).filter("kept"), "doc_id")) == kept


def test_ablations_match_applying_policy_without_each_rule(ledger):
    failure_masks = values(ledger, "failure_bits")
    baseline_count = ledger.filter(STANDARD_POLICY.keeps()).count()
    ablations = quality_rules.compute_rule_ablations(ledger).collect()
    assert {ablation.rule for ablation in ablations} == set(RULE_BITS)
    for ablation in ablations:
        matching_masks = [
            mask for mask in failure_masks if mask & RULE_BITS[ablation.rule]
        ]
        assert ablation.failing == len(matching_masks)
        assert (
            ablation.regained
            == ledger.filter(STANDARD_POLICY.without(ablation.rule).keeps()).count()
            - baseline_count
        )
        assert all(
            ablation.always_with & ~mask == 0 and mask & ~ablation.ever_with == 0
            for mask in matching_masks
        )


def test_compare_policies_counts_documents_by_outcome(ledger):
    changes = quality_rules.compare_policies(ledger, BASE_POLICY, STRICT_POLICY).drop(
        "words"
    )
    assert_same_rows(changes, [(False, False, 3), (True, False, 4), (True, True, 1)])


def test_ledger_round_trips_and_mismatched_rules_are_rejected(spark, ledger, tmp_path):
    quality_rules.write_ledger(ledger, str(tmp_path))
    assert_same_rows(
        apply_policy(quality_rules.read_ledger(spark, str(tmp_path))),
        apply_policy(ledger),
    )
    write_json(spark, str(tmp_path / "rules.json"), {"too_few_words": "n_words < 5"})
    with pytest.raises(CorruptFileError, match="other rules"):
        quality_rules.read_ledger(spark, str(tmp_path))
    with pytest.raises(ValueError, match="unknown rules"):
        Policy("typo-1", frozenset({"shouty"}))


def test_filter_preserves_input_columns_and_computes_metrics_once(table):
    valid_text = generate_text(6, 200)
    docs = with_conflicting_columns(
        table(
            DOCS_SCHEMA,
            [
                (1, valid_text),
                (1, valid_text),
                (None, valid_text),
                (2, None),
                (3, LOW_QUALITY_TEXTS["shouting"]),
            ],
        )
    )
    filtered_df = filter_by_policy(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)
    assert_same_rows(filtered_df, docs.filter(docs.text == valid_text))
    assert (
        filter_by_policy(docs.limit(0)).count()
        == quality_rules.compute_rule_ablations(build_ledger(docs.limit(0))).count()
        == 0
    )
