"""Byte-pair encoding that tokenises text shared across documents only once.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the
same chunks at any offset. Chunks are counted across the corpus; each repeated chunk is encoded once
and its token ids are joined to all occurrences. A chunk boundary may split a word, so the text
around each boundary is re-encoded in a growing window until the tokens match on both sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyard.llm.arrays import rolling_hash
from tallyard.llm.shuffles import salted_join, store
from tallyard.llm.tables import row_key, encode_utf8
from tallyard.llm.vocabulary import ByteVocabulary
from tallyard.llm.workers import BLOCK_BYTES, map_rows

HASH_WINDOW = 16
MIN_CHUNK_BYTES = 64

_load_vocabulary = lru_cache(maxsize=1)(ByteVocabulary)


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``token_ids`` and ``reused_bytes``.

    The ids are identical to encoding the full text with the byte-level ``tokenizer_file``, with no
    added special tokens, truncation or padding. ``chunk_bytes`` is the mean chunk size and only
    affects reuse. With ``round_trip``, a ``decoded`` column is computed in the same pass.

    Null or empty text yields no tokens, and long texts are encoded in full. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    definition = _broadcast_tokenizer(docs, tokenizer_file)
    texts = docs.select(row_key(), encode_utf8("text"))
    occurrences = store(
        map_rows(
            texts,
            partial(_list_chunks, chunk_bytes=chunk_bytes),
            "chunk bigint, key {key}, start int, end int",
        )
    )
    first_occurrence = F.min(F.struct("key", "start", "end")).alias("first")
    chunk_counts = occurrences.groupBy("chunk").agg(
        F.count("*").alias("uses"), first_occurrence
    )
    shared_chunks = store(
        chunk_counts.filter("uses > 1").select("chunk", "uses", "first.*")
    )

    # Compress texts before the shuffle, which roughly halves the shuffle write size.
    compressed = map_rows(texts, _compress_texts, "key {key}, packed binary")
    source_spans = shared_chunks.groupBy("key").agg(
        F.collect_list(F.array("chunk", "start", "end"))
    )
    encoded_chunks = store(
        map_rows(
            compressed.join(source_spans, "key"),
            partial(_encode_chunks, definition=definition),
            "chunk bigint, ids binary",
        ).dropDuplicates(["chunk"])
    )
    encoded_occurrences = salted_join(
        occurrences, encoded_chunks, shared_chunks.select("chunk", "uses"), "key"
    )
    chunk_set = F.collect_set(F.struct("start", "ids")).alias("known")
    chunks_by_doc = store(encoded_occurrences.groupBy("key").agg(chunk_set))
    return map_rows(
        compressed.join(chunks_by_doc, "key", "left").withColumn(
            "key", F.col("key.doc_id")
        ),
        partial(_encode_texts, definition=definition, round_trip=round_trip),
        "doc_id {key}, token_ids array<int>, reused_bytes bigint"
        + round_trip * ", decoded string",
    )


def decode(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens; return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and unknown token ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Each input row yields one output row, as in :func:`encode`.
    """
    definition = _broadcast_tokenizer(rows, tokenizer_file)
    return map_rows(
        rows.select("doc_id", F.array_compact("token_ids")),
        partial(_decode_texts, definition=definition),
        "doc_id {doc_id}, text string",
    )


def find_chunk_boundaries(content: bytes, chunk_bytes: int) -> list[int]:
    """Return the byte offsets of the chunk boundaries, never splitting a UTF-8 character."""
    threshold = np.uint64(((1 << 64) - 1) // chunk_bytes)
    boundaries, prev_candidate = [0], 0
    for offset in range(0, len(content), BLOCK_BYTES):
        hashes = rolling_hash(
            content[offset : offset + BLOCK_BYTES + HASH_WINDOW - 1], HASH_WINDOW
        )
        for candidate in (np.flatnonzero(hashes <= threshold) + offset).tolist():
            # Measure from the last candidate, not the last boundary, so earlier text has no effect.
            if (
                candidate - prev_candidate >= MIN_CHUNK_BYTES
                and content[candidate] & 0xC0 != 0x80
            ):
                boundaries.append(candidate)
            prev_candidate = candidate
    return [*boundaries, len(content)]


def merge_encoded_pieces(
    vocabulary: ByteVocabulary, content: bytes, pieces: list[np.ndarray]
) -> np.ndarray:
    """Merge consecutive, independently encoded pieces into the token ids of ``content``.

    Whole words around each boundary are re-encoded. The window doubles until its first and last
    words match their original tokens exactly, or it reaches text that is already merged.
    """
    ids = np.concatenate(pieces)
    if len(pieces) == 1:
        return ids
    starts = vocabulary.word_starts(ids)
    offsets = np.append(0, np.cumsum(vocabulary.byte_lengths[ids]))[starts]
    boundaries = np.cumsum([len(piece) for piece in pieces[:-1]])
    num_words = len(starts) - 1
    merged = []
    merged_end = 0
    for word_idx in (np.searchsorted(starts, boundaries, "right") - 1).tolist():
        radius = 1
        while merged_end <= word_idx < num_words:
            low = max(merged_end, word_idx - radius)
            high = min(num_words, word_idx + radius + 1)
            reencoded = vocabulary.encode(content[offsets[low] : offsets[high]])
            first = ids[starts[low] : starts[low + 1]]
            last = ids[starts[high - 1] : starts[high]]
            left_matches = low == merged_end or np.array_equal(
                reencoded[: len(first)], first
            )
            right_matches = high == num_words or np.array_equal(
                reencoded[-len(last) :], last
            )
            if left_matches and right_matches:
                merged += [ids[starts[merged_end] : starts[low]], reencoded]
                merged_end = high
            radius *= 2
    return np.concatenate([*merged, ids[starts[merged_end] :]])


def _broadcast_tokenizer(rows: DataFrame, tokenizer_file: str) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())


def _list_chunks(texts: Iterable[tuple], chunk_bytes: int) -> Iterator[tuple]:
    for key, content in texts:
        for start, end in pairwise(find_chunk_boundaries(content, chunk_bytes)):
            if end - start >= MIN_CHUNK_BYTES:
                yield xxh3_64_intdigest(content[start:end]) - (1 << 63), key, start, end


def _compress_texts(texts: Iterable[tuple]) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return ((key, compress(content)) for key, content in texts)


def _token_id_dtype(vocabulary: ByteVocabulary) -> np.dtype:
    return np.min_scalar_type(len(vocabulary.byte_lengths))


def _encode_chunks(rows: Iterable[tuple], definition: Broadcast) -> Iterator[tuple]:
    vocabulary = _load_vocabulary(definition.value)
    decompress = zstandard.ZstdDecompressor().decompress
    id_dtype = _token_id_dtype(vocabulary)
    for _, compressed, chunks in rows:
        content = decompress(compressed)
        for chunk_hash, start, end in chunks:
            yield chunk_hash, vocabulary.encode(content[start:end]).astype(
                id_dtype
            ).tobytes()


def _encode_texts(
    rows: Iterable[tuple], definition: Broadcast, round_trip: bool
) -> Iterator[tuple]:
    vocabulary = _load_vocabulary(definition.value)
    decompress = zstandard.ZstdDecompressor().decompress
    id_dtype = _token_id_dtype(vocabulary)
    for doc_id, compressed, encoded_chunks in rows:
        content = decompress(compressed)
        pieces = []
        offset = 0
        reused_bytes = 0
        for start, id_buffer in sorted(
            (chunk["start"], chunk["ids"]) for chunk in encoded_chunks or ()
        ):
            ids = np.frombuffer(id_buffer, id_dtype).astype(np.int32)
            chunk_content = vocabulary.decode(ids)
            # Guard against hash collisions: a mismatched chunk is encoded with its neighbours.
            if start >= offset and content.startswith(chunk_content, start):
                if start > offset:
                    pieces.append(vocabulary.encode(content[offset:start]))
                pieces.append(ids)
                offset = start + len(chunk_content)
                reused_bytes = reused_bytes + len(chunk_content)
        if offset < len(content) or not pieces:
            pieces.append(vocabulary.encode(content[offset:]))
        ids = merge_encoded_pieces(vocabulary, content, pieces)
        decoded = (
            [vocabulary.decode(ids).decode(errors="replace")] if round_trip else []
        )
        yield doc_id, ids, reused_bytes, *decoded


def _decode_texts(rows: Iterable[tuple], definition: Broadcast) -> Iterator[tuple]:
    vocabulary = _load_vocabulary(definition.value)
    for doc_id, token_ids in rows:
        ids = np.array(token_ids or [], np.int64)
        valid_ids = ids[(ids >= 0) & (ids < len(vocabulary.byte_lengths))]
        yield doc_id, vocabulary.decode(valid_ids).decode(errors="replace")
