"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from tallyard.llm import queries
from tallyard.llm.pii import detect_pii
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    get_executed_plan,
    read_sample_rows,
    write_corpus,
)
from tests.support import collect_multiset


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def luhn_checksum(card_number):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(card_number)[::-1])
        )
        % 10
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19 and not luhn_checksum(m),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_spans(spark, *texts):
    rows = sorted(detect_pii(make_documents(spark, enumerate(texts))).collect())
    return [
        [(span.kind, text[span.start : span.end], span.score) for span in row.spans]
        for text, row in zip(texts, rows, strict=True)
    ]


def test_base_spans_match_reference_patterns(spark, tmp_path):
    fragments = "a@b.c _ @ . - + 😀 é 0 00255 256 1.2.3.4 +49 (30) 1234 4111111111111111 \n".split(
        " "
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments, " "], k=rng.randint(0, 60)))
        for _ in range(400)
    ]
    texts += [
        None,
        *(text for (text,) in read_sample_rows("sf0.001", "documents", "text")),
    ]
    result_df = queries.personal_data(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        expected = reference_spans(text)
        kind_counts = Counter(span.split(":")[0] for span in expected)
        assert row[1:5] == tuple(kind_counts[kind] for kind in REFERENCE_RULES)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.spans.startswith(",".join(expected))


def test_validates_iban_and_card_checksums(spark):
    assert collect_detected_spans(
        spark,
        "pay GB82 WEST 1234 5698 7654 32 or NL91ABNA0417164300",
        "pay GB83 WEST 1234 5698 7654 32",
        "4111-1111-1111-1111, 4111-1111-1111-1112",
    ) == [
        [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85),
            ("iban", "NL91ABNA0417164300", 0.85),
        ],
        [],
        [("card", "4111-1111-1111-1111", 0.7)],
    ]


def test_context_confirms_low_confidence_matches_without_dropping_base_spans(spark):
    assert collect_detected_spans(
        spark,
        "Amex 378282246310005",
        "it was 378282246310005 or 078-05-1120 or (555) 010-4477",
        "my SSN: 078-05-1120",
        "Call (555) 010-4477.",
        "call +1 (555) 010-4477",
        "version 10.2.3.4",
        "client 10.2.3.4",
    ) == [
        [("short_card", "378282246310005", 0.7)],
        [],
        [("ssn", "078-05-1120", 0.7)],
        [("local_phone", "(555) 010-4477", 0.6)],
        [("phone", "+1 (555) 010-4477", 1.0)],
        [("ip", "10.2.3.4", 0.3)],
        [("ip", "10.2.3.4", 0.9)],
    ]


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    long_texts = (
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "+1" + " 1" * 100_000,
    )
    *long_text_spans, email_spans = collect_detected_spans(
        spark, *long_texts, "😀 a@b.co " * 20_000
    )
    assert [len(spans) for spans in long_text_spans] == [0, 0, 1, 0]
    assert email_spans == [("email", "a@b.co", 0.8)] * 20_000


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark, tmp_path):
    span_counts_df = detect_pii(make_documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_multiset(span_counts_df) == Counter(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    empty_df = queries.personal_data(spark, write_corpus(tmp_path))
    assert empty_df.collect() == [] and not re.search(
        "Python|Arrow|Exchange", get_executed_plan(empty_df)
    )
