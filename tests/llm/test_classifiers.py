"""Tests for the quality and toxicity classifiers. All insults and junk text are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyard.llm import queries
from tallyard.llm.quality import QualityModel, fit_quality, score_quality
from tallyard.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tallyard.llm.training import Sample, draw_sample
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    labels,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import sample_dir, collect_multiset

INSULTS = ["grumbleworm", "snarkface", "blatherskite"]
JOBS = [
    pytest.param(queries.quality_scores, "quality", 5, 0, 0.3, id="quality"),
    pytest.param(queries.toxicity_scores, "toxic", 3, 1, 0.7, id="toxicity"),
]


def assign_fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def generate_toxic_text(seed):
    words = generate_text(seed, 80).split()
    rng = random.Random(seed)
    words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80))
        for n in range(240)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)]
    return fit_toxicity(make_documents(spark, rows), labels(spark, label_rows))


@pytest.mark.parametrize("job, column, folds, remainder, threshold", JOBS)
def test_held_out_accuracy(spark, job, column, folds, remainder, threshold):
    scored_df = job(spark, sample_dir("sf0.1"))
    rows = scored_df.collect()
    true_labels = dict(read_sample_rows("sf0.1", "labels", "doc_id", column))
    assert (
        len(rows) == 10_000
        and get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    )
    for doc_id, held_out, score, predicted, *_ in rows:
        assert held_out == (assign_fold(doc_id, folds) == remainder)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    recalls = [confusion[c, c] / (confusion[c, 0] + confusion[c, 1]) for c in (0, 1)]
    assert min(recalls) > 0.8 and max(recalls) > 0.99


@pytest.mark.parametrize("job, column, folds, remainder, threshold", JOBS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path, job, column, folds, remainder, threshold
):
    flipped_labels = [
        (
            doc_id,
            *(
                label ^ (assign_fold(doc_id, folds) == remainder)
                for label in doc_labels
            ),
        )
        for doc_id, *doc_labels in read_sample_rows(
            "sf0.001", "labels", "doc_id", "quality", "toxic"
        )
    ]
    doc_rows = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    flipped_dir = write_corpus(
        tmp_path, documents=doc_rows[::-1], labels=flipped_labels
    )
    assert collect_multiset(job(spark, flipped_dir)) == collect_multiset(
        job(spark, sample_dir("sf0.001"))
    )


def test_locates_toxic_sentences_from_document_labels(spark, toxicity):
    text = f"😀 {generate_text(500, 18)} You SNARKFACE, you! {generate_text(501, 18)}\nWhat grumbleworms"
    (row,) = score_toxicity(make_documents(spark, [(1, text)]), toxicity).collect()
    assert [text[start:end] for start, end, _ in row.sentences] == [
        "You SNARKFACE, you",
        "What grumbleworms",
    ]
    p_clean_first, p_clean_second = (1 - sentence.score for sentence in row.sentences)
    assert 1 - row.score == pytest.approx(p_clean_first * p_clean_second, rel=0.01)


def test_drops_only_toxic_rows_even_with_insult_at_end(spark, toxicity):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, generate_text(7, 60_000) + " blatherskite")]
    )
    zero_score_rows = score_toxicity(docs_df, toxicity).filter("score = 0").collect()
    assert Counter(row.doc_id for row in zero_score_rows) == Counter(
        [None, 9001, 9002, 9003]
    )
    filtered_df = drop_toxic(docs_df, toxicity, 0.7)
    assert collect_multiset(filtered_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS
    )


def test_length_alone_does_not_increase_toxicity(toxicity):
    (short_score, _), (long_score, _) = toxicity.judge(["Fine.", "Fine. " * 500_000])
    assert short_score == long_score < 0.1


def test_quality_scores_junk_low_and_handles_edge_cases(spark):
    def generate_junk(seed):
        return generate_text(seed, 80).upper().replace(" ", "$$$ ")

    train_rows = [
        (n, generate_text(n, 80) if n % 2 else generate_junk(n)) for n in range(120)
    ]
    labels_df = labels(spark, [(n, n % 2) for n, _ in train_rows])
    model = fit_quality(make_documents(spark, train_rows + EDGE_CASE_ROWS), labels_df)
    test_rows = [
        *EDGE_CASE_ROWS,
        (1, generate_junk(700)),
        (2, generate_text(701, 80)),
        (3, generate_text(702, 80) + generate_junk(703) * 50),
    ]
    actual = score_quality(make_documents(spark, test_rows), model).collect()
    scores = dict(actual)
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        doc_id for doc_id, _ in test_rows
    )
    assert all(0 <= score <= 1 for _, score in actual) and scores[9001] == scores[9002]
    assert scores[1] < 0.1 < 0.9 < scores[2] and scores[3] < scores[2]


def test_sample_respects_limits_and_weights_restore_class_proportions(spark):
    docs_df = make_documents(
        spark, [(n, f"{n:010}") for n in range(100)] + [(0, None), (100, "long" * 99)]
    )
    label_rows = [(n, int(n < 10)) for n in range(101)]
    label_rows += [(0, 0), (1, None), (2, 7), (None, 1), (500, 1)]
    row_limited = draw_sample(
        docs_df, labels(spark, label_rows), class_rows=5, class_bytes=10_000
    )
    assert Counter(row_limited.labels) == {0: 5, 1: 5}
    assert np.average(row_limited.labels, weights=row_limited.weights) == pytest.approx(
        10 / 101
    )
    byte_limited = draw_sample(
        docs_df, labels(spark, label_rows), class_rows=99, class_bytes=205
    )
    assert Counter(byte_limited.labels) == {0: 20, 1: 10}


@pytest.mark.parametrize("marks", [[0, 0], [1, 1], [0, 1]])
@pytest.mark.parametrize("texts", [["", ""], ["a b", ""], ["a b", "a c"]])
def test_degenerate_samples_yield_valid_probabilities(texts, marks):
    sample = Sample(texts, np.array(marks), np.ones(2))
    scores = [
        score for score, _ in ToxicityModel.from_sample(sample).judge(["", "a b"])
    ]
    scores += [*QualityModel.from_sample(sample).scores(["", "a b"])]
    assert all(0 <= score <= 1 for score in scores)


def test_handles_empty_labels_or_documents(spark, tmp_path):
    unlabelled_dir = write_corpus(tmp_path, documents=[(None, "some text")])
    assert queries.quality_scores(spark, unlabelled_dir).collect() == [
        (None, True, 0.5, 1)
    ]
    assert queries.toxicity_scores(spark, unlabelled_dir).collect() == [
        (None, True, 0.0, 0, "")
    ]
    no_docs_dir = write_corpus(tmp_path, labels=[(1, 1, 1)])
    assert queries.quality_scores(spark, no_docs_dir).count() == 0
    assert queries.toxicity_scores(spark, no_docs_dir).count() == 0
