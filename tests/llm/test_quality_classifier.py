import math

import pytest

from tabwright.llm.quality_classifier import (
    Condition,
    EnsembleSettings,
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_quality_score,
    score_quality,
    extract_tree_rules,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, values

LABEL_SCHEMA = "doc_id long, label int"
FAST_SETTINGS = EnsembleSettings(trees=8, iterations=25)
SINGLE_RULE_ENSEMBLE = RuleEnsemble(
    -1.0,
    ((Condition("length", ">", 2.0), Condition("capital_share", "<=", 0.5)),),
    (3.0,),
)


def make_labelled_example(doc_id: int) -> tuple[str, int]:
    """Return (text, label). Only short, uppercase texts get label 0, so no single feature separates the classes."""
    is_short = doc_id % 2
    is_uppercase = doc_id % 3 == 0
    text = generate_text(doc_id, 20 + doc_id % 7 if is_short else 80 + doc_id % 11)
    return text.upper() if is_uppercase else text, int(not (is_short and is_uppercase))


@pytest.fixture(scope="module")
def docs(table):
    return table(
        DOCS_SCHEMA,
        [(doc_id, make_labelled_example(doc_id)[0]) for doc_id in range(400)],
    )


@pytest.fixture(scope="module")
def model(docs, table):
    labels = [(doc_id, make_labelled_example(doc_id)[1]) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
        (4, 1),
    ]
    return fit_rule_ensemble(
        with_conflicting_columns(docs).withColumn("label", docs.text),
        table(LABEL_SCHEMA, labels),
        FAST_SETTINGS,
    )


def test_extracts_rule_for_each_tree_path():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 2.5E-1)
      Predict: 0.0
     Else (feature 0 > 2.5E-1)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 1.0
"""
    short = ("length", "<=", 9.5)
    empty = ("length", "<=", 0.25)
    non_empty = ("length", ">", 0.25)
    assert list(extract_tree_rules(debug_string)) == [
        (short,),
        (empty,),
        (short, non_empty),
        (("length", ">", 9.5),),
    ]


def test_conjunctive_rules_classify_held_out_texts(docs, model):
    scores = score_quality(docs.filter("doc_id >= 300"), model).collect()
    assert (
        sum(
            (score >= 0.5) == make_labelled_example(doc_id)[1]
            for doc_id, score in scores
        )
        >= 97
    )
    assert any(len(rule) > 1 for rule in model.rules) and len(model.describe()) == len(
        model.rules
    )


def test_stronger_regularization_selects_fewer_rules(docs, table, model):
    labels = table(
        LABEL_SCHEMA,
        [(doc_id, make_labelled_example(doc_id)[1]) for doc_id in range(300)],
    )
    sparse_model = fit_rule_ensemble(
        docs, labels, EnsembleSettings(trees=8, iterations=25, penalty=0.08)
    )
    assert 0 < len(sparse_model.rules) < len(model.rules)


def test_score_is_sigmoid_of_intercept_plus_matching_rule_weights(table):
    rows = [
        (1, "three small words"),
        (1, "three small words"),
        (None, "THREE LOUD WORDS"),
        (3, None),
        (4, ""),
    ]
    scores = score_quality(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)), SINGLE_RULE_ENSEMBLE
    )
    high_score, low_score = (1 / (1 + math.exp(-logit)) for logit in (2, -1))
    assert_same_rows(
        scores,
        [
            (1, high_score),
            (1, high_score),
            (None, low_score),
            (3, low_score),
            (4, low_score),
        ],
    )
    assert "Exchange" not in get_executed_plan(scores)


def test_edge_case_texts_get_valid_probabilities(table, model):
    scores = values(
        score_quality(
            table(
                DOCS_SCHEMA, enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)])
            ),
            model,
        ),
        "score",
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score <= 1 for score in scores
    )


def test_missing_class_falls_back_to_smoothed_prior_of_capped_sample(docs, table):
    positive_labels = table(LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(50)])
    capped_model = fit_rule_ensemble(
        docs.union(docs), positive_labels, EnsembleSettings(most_examples=9)
    )
    assert capped_model == RuleEnsemble(math.log(10))
    assert (
        fit_rule_ensemble(docs.limit(0), positive_labels)
        == fit_rule_ensemble(docs, positive_labels.limit(0))
        == RuleEnsemble(0.0)
    )


def test_identical_features_with_conflicting_labels_produce_no_rules(table):
    assert fit_rule_ensemble(
        table(DOCS_SCHEMA, [(1, None), (2, "")]), table(LABEL_SCHEMA, [(1, 0), (2, 1)])
    ) == RuleEnsemble(0.0)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert RuleEnsemble.load(spark, str(tmp_path / "model.json")) == model


def test_filter_preserves_input_columns(table):
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, [(1, "three small words"), (2, "short"), (3, None)])
    )
    assert_same_rows(
        filter_by_quality_score(docs, SINGLE_RULE_ENSEMBLE), docs.filter("doc_id = 1")
    )
    assert (
        filter_by_quality_score(docs.limit(0), SINGLE_RULE_ENSEMBLE).dtypes
        == docs.dtypes
    )
    assert score_quality(docs.limit(0), SINGLE_RULE_ENSEMBLE).count() == 0
