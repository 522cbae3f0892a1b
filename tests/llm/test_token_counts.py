import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tallyard.llm import queries
from tallyard.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from tallyard.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir, collect_multiset

TOKENIZER_FILE = tokenizer_path(queries.PIECE_TOKENIZER)
MODEL = UnigramModel(Path(TOKENIZER_FILE).read_bytes())


def reference_viterbi(text):
    """Return the best segmentation's log probability, computed without pre-tokenization or a trie."""
    text, best_scores = MODEL.normalize(text), [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(0, end - 16), end)
            if text[start:end] in MODEL.log_probs
        ]
        candidate_scores = [
            best_scores[start] + MODEL.log_probs[text[start:end]] for start in starts
        ]
        best_scores.append(
            max([best_scores[-1] + MODEL.unknown_log_prob, *candidate_scores])
        )
    return best_scores[-1]


def write_unigram_model(output_dir):
    """Write a synthetic SentencePiece unigram model as hand-encoded protobuf and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(3)
    text = "▁" + generate_text(1, 300).replace(" ", "▁")
    ngrams = {text[i : i + size] for size in range(1, 5) for i in range(len(text))}
    normal_pieces = sorted(ngram for ngram in ngrams if "▁" not in ngram[1:])
    encoded_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    encoded_pieces += [
        encode_piece(piece, -rng.randrange(4, 60) / 4, 1) for piece in normal_pieces
    ]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    model_path = output_dir / "unigram.model"
    model_path.write_bytes(
        b"".join(encoded_pieces) + unigram_with_byte_fallback + encode_field(3, b"")
    )
    return str(model_path)


@pytest.mark.parametrize("trie_chars", [50, 500_000])
def test_counts_match_sentencepiece_for_unigram_model(spark, tmp_path, trie_chars):
    model_path = write_unigram_model(tmp_path)
    rows = [(n, generate_text(n, 200)) for n in range(30)] + EDGE_CASE_ROWS
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    actual = collect_multiset(
        count_tokens(make_documents(spark, rows), model_path, trie_chars),
        "doc_id",
        "n_tokens",
    )
    expected = [
        (doc_id, len(reference_tokenizer.encode(text or ""))) for doc_id, text in rows
    ]
    assert sorted(actual.elements(), key=str) == sorted(expected, key=str)


def test_bpe_vocabulary_gives_optimal_scores_and_approximate_counts(spark):
    counts_df = queries.unigram_token_counts(spark, sample_dir("sf0.001"))
    results_by_doc_id = {row.doc_id: row for row in counts_df.collect()}
    rows = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    for doc_id, text in rows[:40]:
        assert results_by_doc_id[doc_id].log_prob == pytest.approx(
            reference_viterbi(text)
        )
    bpe_token_count = sum(
        map(
            len,
            SentencePieceProcessor(TOKENIZER_FILE).encode([text for _, text in rows]),
        )
    )
    assert sum(row.n_tokens for row in results_by_doc_id.values()) == pytest.approx(
        bpe_token_count, rel=0.05
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_trie_computes_shared_prefix_once():
    trie = PrefixTrie(["▁state", "▁station", "▁stations"])
    assert len(trie) == 1 + len("▁stations") + len("e")
    batch_result = trie.segment(MODEL)
    single_result = PrefixTrie(["▁station"]).segment(MODEL)
    assert [values[1] for values in batch_result] == [
        values[0] for values in single_result
    ]


def test_handles_empty_table(spark):
    assert count_tokens(make_documents(spark, []), TOKENIZER_FILE).collect() == []
