"""Tests for the corpus pipeline. The toxic documents use a made-up insult."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyard.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_multiset

BENCHMARK_ITEM = generate_text(1, 30)
CLEAN_DOCS = [(n, generate_text(100 + n, 60)) for n in range(60)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} snarkface {generate_text(-n, 30)}")
    for n in range(200, 220)
]
DUPLICATE_DOC = (300, CLEAN_DOCS[0][1].replace("a", "A"))
NEAR_DUPLICATE_DOC = (301, CLEAN_DOCS[1][1].replace(" ", "  "))
CONTAMINATED_DOC = (302, f"{generate_text(2, 50)} {BENCHMARK_ITEM}")


@pytest.fixture
def data_dir(tmp_path):
    return write_corpus(
        tmp_path,
        documents=[
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            DUPLICATE_DOC,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
        ],
        labels=[
            (doc_id, 1, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS
        ],
        benchmark=[(1, BENCHMARK_ITEM), (2, None)],
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, data_dir):
    docs_df = make_documents(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            DUPLICATE_DOC,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
            *EDGE_CASE_ROWS,
        ],
    )
    dropped_by_stage = [
        TOXIC_DOCS,
        [CLEAN_DOCS[0], (None, None), (9001, None), (9006, generate_text(906, 120))],
        [NEAR_DUPLICATE_DOC, (9003, " \t\n")],
        [CONTAMINATED_DOC],
    ]
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), dropped_rows in zip(filter_stages, dropped_by_stage, strict=True):
        expected = collect_multiset(docs_df) - Counter(
            (*row, *CONFLICTING_COLUMN_NAMES) for row in dropped_rows
        )
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
            and collect_multiset(docs_df) == expected
        )
    decoded = collect_multiset(tokenize(spark, docs_df, data_dir), "doc_id", "text")
    assert decoded == collect_multiset(docs_df.fillna({"text": ""}), "doc_id", "text")


def test_pipeline_end_to_end(spark, data_dir):
    tokenized_df = corpus_pipeline.run(spark, data_dir)
    assert collect_multiset(tokenized_df, "doc_id", "text") == Counter(
        [*CLEAN_DOCS[1:], DUPLICATE_DOC]
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized_df.collect())


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def run_with_filters(**conditions):
        def make_filter_stage(condition):
            return lambda spark, docs_df, sf_dir: docs_df.filter(condition)

        stages = [
            (name, make_filter_stage(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, output_dir=f"{tmp_path}/stages")

    failing_condition = "assert_true(doc_id < 0, 'made-up fault') IS NULL"
    with pytest.raises(Exception, match="made-up fault"):
        run_with_filters(first="doc_id < 3", second=failing_condition)
    assert collect_multiset(
        run_with_filters(first=failing_condition, second="doc_id > 0"), "doc_id"
    ) == {(1,): 1, (2,): 1}


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
