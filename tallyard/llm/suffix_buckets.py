"""The two in-memory steps of suffix sorting: bucket assignment and bucket refinement."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyard.llm.arrays import change_mask, rolling_hash, rolling_min

GRAM_BYTES = 8
MAX_RUN = 4096


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``recurs`` flags runs in which it repeats."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: bytes, mask: np.ndarray, width: int, gram_size: int, seed: int
) -> AnchorRuns:
    """Group the ``width``-byte windows selected by ``mask`` into runs with the same anchor.

    The *anchor* is the window's minimizer, its lowest n-gram hash. It depends only on the window's
    content, so equal windows have the same anchor at any position. Adjacent windows usually share
    an anchor and can therefore be shuffled as a single text fragment.
    """
    hashes = rolling_hash(data, gram_size, seed)
    position_mask = np.uint64((1 << 32) - 1)
    packed_keys = hashes & ~position_mask
    packed_keys |= np.arange(len(hashes), dtype=np.uint64)
    positions = (rolling_min(packed_keys, width - gram_size + 1) & position_mask).view(
        np.int64
    )
    anchors = hashes[positions]
    mask = mask[: len(positions)]
    is_run_start = change_mask(anchors) | change_mask(mask)
    is_run_start[::MAX_RUN] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(positions))
    is_selected = mask[bounds[:-1]]
    starts = bounds[:-1][is_selected]
    ends = bounds[1:][is_selected]
    recurs = positions[starts] != positions[ends - 1]
    return AnchorRuns(starts, ends - starts, anchors[starts].view(np.int64), recurs)


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Two suffixes of at least ``depth`` bytes share a pointer if and only if their first ``depth``
    bytes match.

    Suffixes are first bucketed by their leading bytes. Each pass then sorts the non-singleton
    buckets by the pointers of the suffixes at later offsets. Those pointers encode the results of
    all previous passes, so the sorted depth multiplies without comparing any bytes again.
    """
    size, sorted_depth = len(data), min(GRAM_BYTES, depth)
    bits = max(size - 1, 1).bit_length()
    grams = np.ndarray(size, ">u8", data + bytes(GRAM_BYTES), strides=1)
    keys = grams.astype(np.uint64) >> np.uint64(8 * (GRAM_BYTES - sorted_depth))
    pointers = np.zeros(size + depth, np.uint64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_start = change_mask(keys[order])
        previous = pointers[tied]
        pointers[tied] = (
            previous
            + _bucket_start_indices(is_start)
            - _bucket_start_indices(change_mask(previous))
        )
        if sorted_depth == depth:
            break
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        offsets = sorted(
            {min(sorted_depth * i, depth - sorted_depth) for i in range(1, 64 // bits)}
        )
        keys = pointers[tied]
        for offset in offsets:
            keys <<= np.uint64(bits)
            keys |= pointers[offset:][tied]
        sorted_depth += offsets[-1]
    return pointers[:size].view(np.int64)


def _bucket_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the index of the nearest bucket start at or before each position."""
    return np.maximum.accumulate(np.arange(len(is_start), dtype=np.uint64) * is_start)
