import math
from collections import Counter

import numpy as np
import pytest

from tabwright.llm import language_model
from tabwright.llm.language_model import (
    BackoffSettings,
    _sort_positions_by_hash,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 60, 12) for seed in range(30)),
    generate_text(99, 20_000, 40),
]
ROWS = [*enumerate(TEXTS), (9, TEXTS[9]), (None, "one two")]


def ngram_counts(texts, order: int) -> Counter:
    """Count n-grams up to the given order. The empty tuple maps to the total word count."""
    counts = Counter()
    for words in map(split_lowercase_words, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def compute_expected_scores(text: str | None, counts: Counter, order: int) -> tuple:
    words = split_lowercase_words(text)
    n_unknown = 0
    n_backoffs = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while ngram and not counts[ngram]:
            ngram = ngram[1:]
            n_backoffs = n_backoffs + 1
            log_score = log_score + math.log(0.4)
        n_unknown += not ngram
        log_score += math.log(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1)
        )
    return (
        len(words),
        n_unknown,
        n_backoffs,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


@pytest.mark.parametrize(
    "settings",
    [BackoffSettings(waves=3, block_bytes=2000), BackoffSettings(order=5, waves=1)],
)
def test_leave_one_out_scores_exclude_own_ngram_counts(table, settings):
    corpus_counts = ngram_counts((text for _, text in ROWS), settings.order)
    expected = [
        (
            doc_id,
            *compute_expected_scores(
                text,
                corpus_counts - ngram_counts([text], settings.order),
                settings.order,
            ),
        )
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        score_leave_one_out(
            with_conflicting_columns(table(DOCS_SCHEMA, ROWS)), settings
        ),
        expected,
    )


def test_scores_documents_against_reference_corpus_counts(table):
    settings = BackoffSettings(waves=2, block_bytes=2000)
    reference_texts = [None, *(generate_text(seed, 50, 9) for seed in range(8))]
    counts = count_ngrams(
        table(DOCS_SCHEMA, enumerate(reference_texts)), settings
    ).cache()
    expected_counts = ngram_counts(reference_texts, 3)
    assert_same_rows(
        counts.drop("gram"),
        [(len(ngram), count) for ngram, count in expected_counts.items() if ngram],
    )
    expected = [
        (doc_id, *compute_expected_scores(text, expected_counts, 3))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        score_documents(table(DOCS_SCHEMA, ROWS), counts, settings), expected
    )


def test_task_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    original_map_batches = language_model.map_batches
    oversized_count = spark.sparkContext.accumulator(0)

    def track_oversized_batches(batches):
        for batch in batches:
            oversized_count.add(int(batch.nbytes > 4 << 20))
            yield batch

    def map_batches_with_tracking(df, func, schema):
        return original_map_batches(
            df, lambda batches: func(track_oversized_batches(batches)), schema
        )

    monkeypatch.setattr(language_model, "map_batches", map_batches_with_tracking)
    docs = spark.range(100, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('something else ', 5000) AS text"
    )
    scores = score_leave_one_out(docs, BackoffSettings(waves=1, block_bytes=1 << 20))
    assert scores.filter("n_words = 10000 AND n_backoffs = 0").count() == 100
    assert oversized_count.value == 0


def test_scores_are_unchanged_with_multiple_buckets_per_task(table, monkeypatch):
    settings = BackoffSettings(waves=2, block_bytes=2000)
    expected = score_leave_one_out(table(DOCS_SCHEMA, ROWS), settings)
    monkeypatch.setattr(language_model, "NGRAMS_PER_TASK", 300)
    monkeypatch.setattr(language_model, "MOST_PARTITIONS", 2)
    assert_same_rows(score_leave_one_out(table(DOCS_SCHEMA, ROWS), settings), expected)


def test_single_document_has_only_unknown_words_and_empty_input_returns_no_rows(table):
    settings = BackoffSettings(waves=1)
    scores = score_leave_one_out(table(DOCS_SCHEMA, [(1, "a a")]), settings)
    assert_same_rows(scores, [(1, 2, 2, 3, math.log(0.4**3), 0.4**-1.5)])
    assert score_leave_one_out(table(DOCS_SCHEMA, []), settings).count() == 0


def test_scores_blocks_without_words(table):
    scores = score_leave_one_out(
        table(DOCS_SCHEMA, [(1, None), (2, " ")]), BackoffSettings(waves=1)
    )
    assert_same_rows(scores, [(doc_id, 0, 0, 0, 0.0, None) for doc_id in (1, 2)])


@pytest.mark.parametrize("waves", [1, 3, 4, 7])
def test_hash_ranges_cover_int64_without_overlap(waves):
    lower_bounds, upper_bounds = zip(
        *map(BackoffSettings(waves=waves).hash_range, range(waves))
    )
    assert [*lower_bounds, 2**63] == [-(2**63), *(upper + 1 for upper in upper_bounds)]


def test_sorts_hashes_that_differ_only_in_low_bits():
    sorted_hashes, positions = _sort_positions_by_hash(
        np.array([3, 1, -2, 3, 0, 1, -1]), np.array([0, 1, 2, 3, 5, 6])
    )
    assert list(zip(sorted_hashes, positions)) == [
        (-2, 2),
        (-1, 6),
        (1, 1),
        (1, 5),
        (3, 0),
        (3, 3),
    ]
