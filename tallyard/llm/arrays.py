"""Vectorised NumPy helpers for sliding windows, runs and ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def rolling_hash(data: bytes, width: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit polynomial hash per ``width``-byte window. The high bits are best mixed."""
    base = pow(_BASE, 2 * seed + 1, 1 << 64)
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    hashes += np.uint64(1)
    for step in _doubling_steps(width):
        shifted = hashes[:-step] * np.uint64(pow(base, step, 1 << 64))
        hashes = np.add(shifted, hashes[step:], out=shifted)
    hashes *= np.uint64(base)
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from the previous one. The first value is always flagged."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)`` into arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and their positions in it."""
    if not len(sorted_keys):
        return np.zeros(0, int), np.zeros(0, int)
    positions = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    match_indices = np.flatnonzero(sorted_keys[positions] == values)
    return match_indices, positions[match_indices]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the offsets at which to merge window pairs to grow from size 1 to ``width``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
