import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyard.llm import queries
from tallyard.llm.bm25 import InvertedIndex, with_bm25_weights
from tallyard.llm.decontamination import LeakRule, drop_leaked, find_leaks, split_items
from tallyard.sources.inline import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir, collect_multiset

QUESTION = generate_text(1, 30)
ANSWER = generate_text(2, 10)
LONG = generate_text(3, 300)
BENCHMARK_ITEMS = [
    *[(1, QUESTION, ANSWER)] * 2,
    (2, LONG, None),
    (None, generate_text(4, 12), "yes"),
    (3, None, None),
    (4, "ba", "de"),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_local_df(
        spark, rows, "item_id bigint, question string, answer string"
    )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_pruned_search_matches_brute_force(threshold):
    rng = random.Random(7)

    def sample_terms(count):
        return {int(rng.paretovariate(0.5)) for _ in range(count)}

    postings = [
        [(t, math.log(t + 1) * rng.uniform(1, 2)) for t in sample_terms(20)]
        for _ in range(101)
    ]
    query_terms = [
        sample_terms(80) | {t for t, _ in entry_postings[n % 4 :]}
        for n, entry_postings in enumerate(postings)
    ] + [set()]
    expected = {
        (query, entry): score
        for query, terms in enumerate(query_terms)
        for entry, entry_postings in enumerate(postings)
        if (
            score := sum(w for t, w in entry_postings if t in terms)
            / sum(w for _, w in entry_postings)
        )
        >= threshold
    }
    index = InvertedIndex(postings, threshold)
    pairs = [
        (n, term_idx)
        for n, terms in enumerate(query_terms)
        for term_idx, t in enumerate(index.terms)
        if t in terms
    ]
    actual = {
        (query, entry): score
        for query, entry, score in index.search(*np.array(pairs * 2).T)
    }
    assert expected and actual == pytest.approx(expected)


def test_weights_match_bm25_formula(spark):
    entries_df = create_local_df(
        spark, [(1, [7, 7, 8]), (2, [8])], "entry bigint, terms array<bigint>"
    )
    weights = dict(with_bm25_weights(entries_df).filter("entry = 1").first().postings)
    assert weights == pytest.approx(
        {7: math.log(2) * 4.4 / 3.65, 8: math.log(1.2) * 2.2 / 2.65}
    )


def test_sample_leaks_match_substring_search(spark):
    expected = Counter(
        (doc_id, item_id)
        for item_id, item_text in read_sample_rows(
            "sf0.01", "benchmark", "item_id", "text"
        )
        for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text")
        if " ".join(item_text.lower().split()) in " ".join(text.lower().split())
    )
    leaks_df = queries.benchmark_leaks(spark, sample_dir("sf0.01"))
    assert (
        len(expected) > 10
        and collect_multiset(leaks_df, "doc_id", "item_id") == expected
    )
    assert (
        "Exchange" not in get_executed_plan(leaks_df)
        and get_executed_plan(leaks_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(shard_words=250)], ids=["whole", "sharded"]
)
def test_detects_leaks_at_any_offset_without_false_positives(spark, rule):
    words = f"{QUESTION} {ANSWER}".split()
    leaked_rows = [
        (n, f"{generate_text(100 + n, n)} {QUESTION} {ANSWER} {generate_text(-n, 9)}")
        for n in range(140)
    ]
    leaked_rows += [
        (200, "!! ".join(words).upper()),
        (201, " ".join([*words[:11], "changed", *words[12:]])),
        (202, QUESTION),
        (203, f"{generate_text(8, 50_000)} {LONG}"),
        *[(None, f"{generate_text(4, 12)} yes")] * 2,
    ]
    clean_rows = [
        (300, " ".join(sorted(words))),
        (301, ANSWER),
        (302, "ba de"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents(spark, leaked_rows + clean_rows)
    leaks = find_leaks(docs_df, items(spark), rule).collect()
    item_id_by_doc_id = {203: 2, None: None}
    assert Counter(row[:2] for row in leaks) == Counter(
        (n, item_id_by_doc_id.get(n, 1)) for n, _ in leaked_rows
    )
    leaks_by_doc_id = {row.doc_id: row for row in leaks}
    assert (
        leaked_rows[70][1][leaks_by_doc_id[70].start : leaks_by_doc_id[70].end]
        == f"{QUESTION} {ANSWER}"
    )
    assert leaks_by_doc_id[201][3:5] == (29 / 30, 1.0) and leaks_by_doc_id[202][
        3:5
    ] == (1.0, 0.0)
    decontaminated_df = drop_leaked(docs_df, items(spark), rule)
    assert collect_multiset(decontaminated_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    )


def test_splits_items_at_marker_or_before_last_quarter(spark):
    texts = ["Why? How? So.", "Q: 1+1 Answer: 2", "aa bb cc dd", "word", None]
    split_rows = split_items(
        create_local_df(spark, enumerate(texts), "item_id int, text string")
    ).collect()
    assert [row[1:] for row in sorted(split_rows)] == [
        ("Why? How?", " So."),
        ("Q: 1+1 Answer:", " 2"),
        ("aa bb ", "cc dd"),
        ("word", ""),
        ("", ""),
    ]


def test_handles_empty_tables(spark):
    assert find_leaks(make_documents(spark, []), items(spark)).collect() == []
    assert (
        drop_leaked(make_documents(spark, [(1, QUESTION)]), items(spark, [])).count()
        == 1
    )
