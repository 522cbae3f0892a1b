import hashlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from tallyard.llm import bpe, queries
from tallyard.llm.vocabulary import ByteVocabulary, tokenizer_path
from tallyard.sources.inline import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir, collect_multiset

TOKENIZER_FILE = tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
VOCABULARY = ByteVocabulary(Path(TOKENIZER_FILE).read_bytes())
EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x85\x1c　'!é中😀",
    "  ",
    "'s",
    "ll",
    "the",
    "12",
    "<|endoftext|>",
    "<|end",
]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500)
@given(
    some.lists(some.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1),
    some.sets(some.integers(1, 80)),
)
def test_merged_pieces_match_reference_for_any_split(fragments, split_offsets):
    text = "".join(fragments)
    bounds = [
        0,
        *sorted(offset for offset in split_offsets if offset < len(text)),
        len(text),
    ]
    pieces = [
        VOCABULARY.encode(text[start:end].encode()) for start, end in pairwise(bounds)
    ]
    assert bpe.merge_encoded_pieces(
        VOCABULARY, text.encode(), pieces
    ).tolist() == reference_token_ids(text)


def test_vocabulary_matches_reference_on_all_tokens_and_common_characters():
    tokens = "\n".join(
        REFERENCE_TOKENIZER.decode([token_id], False)
        for token_id in range(REFERENCE_TOKENIZER.get_vocab_size())
    )
    characters = "".join(
        f"{chr(codepoint)}'s \n{chr(codepoint)}1" for codepoint in range(0x3100)
    )
    for text in (tokens, characters, " " * 1_100_000 + "x"):
        assert VOCABULARY.encode(text.encode()).tolist() == reference_token_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary(Path(tokenizer_path("word_bpe_49k.json")).read_bytes())


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 2000).encode()
    prefix = b"some words before "
    original = bpe.find_chunk_boundaries(passage, 256)
    shifted = bpe.find_chunk_boundaries(prefix + passage, 256)
    assert len(original) > 20 and set(original[2:]) <= {
        offset - len(prefix) for offset in shifted
    }


def test_sample_round_trip_matches_reference(spark):
    expected = Counter()
    for doc_id, text in read_sample_rows("sf0.001", "documents", "doc_id", "text"):
        ids = reference_token_ids(text)
        decoded = REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert (
        collect_multiset(queries.token_round_trip(spark, sample_dir("sf0.001")))
        == expected
    )


def test_encode_reuses_shared_passages_and_matches_reference_on_edge_cases(spark):
    passage = generate_text(2, 150) + " <|endoftext|>  \n" * 20 + generate_text(3, 150)
    overlapping_rows = [
        (n, generate_text(10 + n, n % 17) + passage + generate_text(-n, 5))
        for n in range(450)
    ]
    rows = [*overlapping_rows, *EDGE_CASE_ROWS]
    actual = bpe.encode(
        make_documents(spark, rows), TOKENIZER_FILE, chunk_bytes=100, round_trip=True
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in actual
    ) == Counter(
        (doc_id, tuple(reference_token_ids(text)), text or "") for doc_id, text in rows
    )
    reused_bytes = {row.doc_id: row.reused_bytes for row in actual}
    assert (
        all(reused_bytes[n] > len(passage) / 2 for n, _ in overlapping_rows)
        and reused_bytes[9004] == 0
    )


def test_decode_tolerates_malformed_input(spark):
    partial_char_ids = reference_token_ids("😀")[:1]
    token_id_lists = [
        reference_token_ids("Hi <|endoftext|>"),
        partial_char_ids,
        [None, -1, 64, 10**6],
        None,
        [],
    ]
    df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    texts = [text for _, text in sorted(bpe.decode(df, TOKENIZER_FILE).collect())]
    assert texts == [
        "Hi <|endoftext|>",
        REFERENCE_TOKENIZER.decode(partial_char_ids),
        "a",
        "",
        "",
    ]


def test_round_trip_handles_empty_input(spark):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), TOKENIZER_FILE), TOKENIZER_FILE
        ).collect()
        == []
    )
