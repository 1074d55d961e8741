"""Test the built-in queries and the corpus pipeline against the supplied tables."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tabwright.llm import queries, queries_sql
from tabwright.llm.workspace import workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_near_duplicates import compute_expected_clusters
from tests.llm.test_packing import assert_contiguous, build_tokenizers
from tests.support import assert_same_rows, compute_pairwise_auc, run_duckdb_query


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.rule_verdicts, queries_sql.RULE_VERDICTS_SQL),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
    ],
    ids=["rule_verdicts", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    result = query(spark, medium_data)
    assert_same_rows(result, run_duckdb_query(medium_data, sql, result.columns))


def test_quality_scores_rank_held_out_documents(spark, medium_data):
    rows = queries.quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    labels = dict(run_duckdb_query(medium_data, "SELECT doc_id, quality FROM labels"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        compute_pairwise_auc((labels[row.doc_id], row.score) for row in held_out_rows)
        > 0.95
    )
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_near_duplicate_groups_match_brute_force(spark, medium_data):
    expected = compute_expected_clusters(
        run_duckdb_query(medium_data, "SELECT doc_id, text FROM documents"), 3, 85
    )
    assert_same_rows(queries.near_duplicate_groups(spark, medium_data), expected)


def test_packed_pieces_match_token_checksums_and_pack_efficiently(spark, small_data):
    packed_rows = queries.packed_pieces(spark, small_data).collect()
    expected = []
    for doc_id, text in run_duckdb_query(
        small_data, "SELECT doc_id, text FROM documents"
    ):
        token_ids = np.array(
            [*build_tokenizers()[0].encode(text, add_special_tokens=False).ids, 0],
            "<u4",
        )
        chunks = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, i, 2048 * i, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert_contiguous(packed_rows, 2048)
    assert (
        len({row.sequence_id for row in packed_rows})
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_declared_licences_match_notice_lines(spark, medium_data):
    notices = {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    texts = run_duckdb_query(medium_data, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, sorted(name for name, line in notices.items() if line in text))
        for doc_id, text in texts
    ]
    result = queries.declared_licences(spark, medium_data).collect()
    assert_same_rows([(row.doc_id, sorted(row.licences)) for row in result], expected)


@pytest.mark.slow
def test_each_pipeline_stage_processes_previous_stage_output(
    spark, table, stored, tmp_path
):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150), "abc"[doc_id % 3] if doc_id % 10 else None)
        for doc_id in range(60)
    ]
    clean_rows += [
        (60, generate_text(60, 5000), "a"),
        (None, generate_text(61, 150), "a"),
    ]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 150).replace(" ", "! "), "a")
        for doc_id in range(100, 120)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1], "b"),
        (201, clean_rows[2][1] + " more", "c"),
    ]
    edge_case_rows = [(300 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    schema = "doc_id long, text string, source string"
    rows = clean_rows + low_quality_rows + duplicate_rows + edge_case_rows
    stored("documents.parquet", schema, rows)
    stored(
        "labels.parquet",
        "doc_id long, quality int",
        [(doc_id, int(doc_id < 100)) for doc_id in range(120)],
    )

    docs = with_conflicting_columns(table(schema, rows))
    stage_outputs = []
    with workspace(spark, "test") as materialize:
        for _, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == with_conflicting_columns(table(schema, [])).dtypes
            docs = materialize(stage(spark, docs, str(tmp_path)))
            stage_outputs.append(docs.collect())
    *filter_outputs, mixed_rows, packed_rows = stage_outputs
    for actual, expected in zip(
        filter_outputs,
        [
            clean_rows + low_quality_rows + duplicate_rows,
            clean_rows + duplicate_rows,
            clean_rows,
        ],
        strict=True,
    ):
        assert_same_rows([row[:3] for row in actual], expected)
    doc_counts = Counter(row.doc_id for row in mixed_rows)
    assert {row[:3] for row in mixed_rows} <= set(clean_rows) and max(
        doc_counts.values()
    ) == 2
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == doc_counts
    assert_contiguous(packed_rows, 2048)


@pytest.mark.slow
def test_pipeline_returns_no_sequences_for_empty_corpus(spark, stored, tmp_path):
    stored("documents.parquet", "doc_id long, text string, source string", [])
    stored("labels.parquet", "doc_id long, quality int", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
