"""Vectorised word and sentence splitting of text batches into arrays of hashes and offsets."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from tallyard.llm.arrays import find_runs

SENTENCE_ENDS = ".!?\n…。！？"

_SEPARATOR, _SENTENCE_END = 0, 1
_CHUNK_CHARS = 1 << 17
_BASE = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """One entry per word, in text order. ``hashes`` and ``stems`` are case-insensitive."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opens_sentence: np.ndarray
    hashes: np.ndarray
    stems: list[np.ndarray]


def split_words(texts: Sequence[str], stem_lengths: Sequence[int] = ()) -> Words:
    """Split ``texts`` into words, defined as runs of letters, marks and digits.

    ``owners`` holds the index of each word's text, and offsets are in code points within that text.
    For each of the ``stem_lengths``, the word's prefix of that length is also hashed.
    """
    columns = zip(*_scan_chunks("\n".join(texts) + "\n", stem_lengths), strict=True)
    sentence_ends, starts, ends, hashes, *stems = map(np.concatenate, columns)
    is_sentence_start = np.zeros(len(starts) + 1, bool)
    is_sentence_start[np.append(0, np.searchsorted(starts, sentence_ends))] = True
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    text_starts = offsets[text_ids]
    return Words(
        text_ids,
        starts - text_starts,
        ends - text_starts,
        is_sentence_start[:-1],
        hashes,
        stems,
    )


def _scan_chunks(
    text: str, stem_lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sentence ends, word starts, word ends and hashes for each chunk of the text."""
    powers = _powers(_BASE)
    inverse_powers = _powers(pow(_BASE, -1, 1 << 64))
    offset = 0
    while offset < len(text):
        chunk = text[offset : offset + _CHUNK_CHARS]
        codes = _case_fold_table().take(np.frombuffer(chunk.encode("utf-32-le"), "<u4"))
        starts, ends = find_runs(codes > _SENTENCE_END)
        size = len(chunk)
        if len(starts) and ends[-1] == size and starts[-1] > 0:
            # The last word may cross the chunk boundary, so defer it to the next chunk.
            size, starts, ends = int(starts[-1]), starts[:-1], ends[:-1]
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=prefix_sums[1:])
        span_ends = [
            ends,
            *(np.minimum(ends, starts + length) for length in stem_lengths),
        ]
        hashes = [
            ((prefix_sums[end] - prefix_sums[starts]) * inverse_powers[starts])
            for end in span_ends
        ]
        sentence_ends = np.flatnonzero(codes == _SENTENCE_END)
        yield sentence_ends + offset, starts + offset, ends + offset, *(
            h.view(np.int64) for h in hashes
        )
        offset += size


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_CHUNK_CHARS, base, np.uint64))


@cache
def _case_fold_table() -> np.ndarray:
    """Map word characters to lowercase, and other code points to a separator or sentence end."""

    def fold_case(character: str) -> int:
        if unicodedata.category(character)[0] in "LMN":
            return ord(character.lower()[0])
        return _SENTENCE_END if character in SENTENCE_ENDS else _SEPARATOR

    return np.fromiter(map(fold_case, map(chr, range(sys.maxunicode + 1))), np.uint32)
