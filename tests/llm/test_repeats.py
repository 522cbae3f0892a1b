import hashlib
import random
import re
from collections import Counter
from itertools import compress

import pytest
from hypothesis import given
from hypothesis import strategies as some

from tallyard.llm import queries, repeats
from tallyard.llm.repeats import remove_repeated_strings
from tallyard.llm.suffix_buckets import bucket_pointers
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir, collect_multiset


def brute_force_dedup(rows, width):
    contents = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        c[i : i + width] for c in contents for i in range(len(c) - width + 1)
    )
    for (doc_id, _), content in zip(rows, contents, strict=True):
        keep_mask = bytearray([1] * len(content))
        for i in range(len(content) - width + 1):
            if substring_counts[content[i : i + width]] > 1:
                keep_mask[i : i + width] = bytes(width)
        removed_spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(content), removed_spans, bytes(compress(content, keep_mask))


def assert_matches_brute_force(spark, rows, width, **options):
    actual = remove_repeated_strings(
        make_documents(spark, rows), width, **options
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ) == Counter(brute_force_dedup(rows, width))


@given(
    some.lists(some.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff" * 20])),
    some.integers(1, 90),
)
def test_bucket_pointers_match_suffix_sort_order(chunks, depth):
    data = b"".join(chunks)
    pointers = bucket_pointers(data, depth)
    ranked = sorted(
        {(data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)}
    )
    assert len(dict(ranked)) == len(ranked)
    assert [pointer for _, pointer in ranked] == sorted(
        {pointer for _, pointer in ranked}
    )


def test_sample_documents_match_brute_force(spark):
    rows = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    assert collect_multiset(
        queries.repeated_string_removal(spark, sample_dir("sf0.001"))
    ) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in brute_force_dedup(rows, 400)
    )


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    at_threshold, below_threshold = (
        "0123456789" * 3 + "ABCDEFGHIJ",
        "abcdefghijklmnopqrstuvwxyz!#$%&()*+-/<>",
    )
    texts = [
        *(f"left{at_threshold}right", at_threshold),
        *(f"1{below_threshold}2", f"3{below_threshold}4"),
        *("q" * 40, "r" * 41, "st" * 21),
        *(at_threshold[:20].lower(), at_threshold[20:].lower(), at_threshold.lower()),
        *(f"{generate_text(3, 20)}é", f"{generate_text(3, 20)}è"),
        generate_text(904, 60_000)[58_000:62_000],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 40)


def test_splits_skewed_buckets_without_missing_repeats(spark, monkeypatch):
    rng = random.Random(4)
    passage = generate_text(5, 12)
    max_lane_sizes = []
    original_open_buckets = repeats._open_buckets

    def spy_open_buckets(spans_df, limit):
        lanes_df = original_open_buckets(spans_df, limit)
        max_lane_sizes.append(
            max(collect_multiset(lanes_df, "bucket", "lane").values(), default=0)
        )
        return lanes_df

    def generate_noise():
        return "".join(rng.choices("abc", k=12))

    monkeypatch.setattr(repeats, "_open_buckets", spy_open_buckets)
    texts = [
        generate_noise() + passage[: rng.randint(30, 50)] + generate_noise()
        for _ in range(200)
    ]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts + [generate_text(6, 30)] * 100)),
        40,
        lane_fragments=16,
    )
    assert len(max_lane_sizes) > 2 and max(max_lane_sizes) <= 48


def test_handles_empty_table_and_rejects_invalid_width(spark):
    assert_matches_brute_force(spark, [], 400)
    with pytest.raises(ValueError):
        remove_repeated_strings(make_documents(spark, []), 1)
