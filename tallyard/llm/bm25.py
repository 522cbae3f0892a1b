"""BM25 weighting and an inverted index with block-max WAND threshold search."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import change_mask, expand_ranges
from tallyard.llm.shuffles import salted_join

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_SCORE_TOLERANCE = 1e-9


def with_bm25_weights(entries: DataFrame) -> DataFrame:
    """Add ``postings``, an array of (term, weight), to each unique ``entry`` with ``terms``."""
    num_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    occurrences = entries.selectExpr(
        "entry", "size(terms) AS length", "explode(terms) AS term"
    )
    term_freqs = occurrences.groupBy("entry", "length", "term").agg(
        F.count("*").alias("tf")
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((num_entries - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / (mean_length or 1))
    weight = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + length_norm)
    postings = F.sort_array(F.collect_list(F.struct("term", weight.alias("weight"))))
    term_stats = salted_join(term_freqs, doc_freqs, doc_freqs, "entry")
    return entries.join(
        term_stats.groupBy("entry").agg(postings.alias("postings")), "entry"
    )


class InvertedIndex:
    """Posting lists partitioned into blocks of consecutive entries, with a max weight per block.

    Scores are normalised so that a query containing all of an entry's terms scores 1, which lets
    a single ``threshold`` apply regardless of entry length.
    """

    def __init__(
        self, postings: Sequence[Sequence[tuple[int, float]]], threshold: float
    ):
        self.threshold = threshold
        self._block_count = -(-len(postings) // BLOCK_ENTRIES)
        entries = np.repeat(
            np.arange(len(postings)), [len(vector) for vector in postings]
        )
        hashes = np.array([term for vector in postings for term, _ in vector], np.int64)
        weights = np.array([weight for vector in postings for _, weight in vector])
        weights /= np.bincount(entries, weights)[entries]
        self.terms, term_ids = np.unique(hashes, return_inverse=True)

        order = np.lexsort((entries, term_ids))
        self._entries = entries[order]
        self._weights = weights[order]
        keys = term_ids[order] * self._block_count + self._entries // BLOCK_ENTRIES
        starts = np.flatnonzero(change_mask(keys))
        self._keys = keys[starts]
        self._bounds = np.append(starts, len(keys))
        self._maxima = np.maximum.reduceat(self._weights, starts)

        # An entry's lowest-weight terms are the common ones, with the longest posting lists. Block
        # pruning assumes a query matches all of them, so it only scans the remaining short lists.
        is_low_weight = self._cumulative_weights() <= threshold / 4
        assumed_scores = np.bincount(self._entries, self._weights * is_low_weight)
        self._granted = np.maximum.reduceat(
            assumed_scores, np.arange(0, len(assumed_scores), BLOCK_ENTRIES)
        )
        heavy_maxima = np.maximum.reduceat(self._weights * ~is_low_weight, starts)
        heavy_terms, self._heavy_blocks = np.divmod(
            self._keys[heavy_maxima > 0], self._block_count
        )
        self._heavy_maxima = heavy_maxima[heavy_maxima > 0]
        self._heavy_bounds = np.searchsorted(
            heavy_terms, np.arange(len(self.terms) + 1)
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that meets the threshold, ordered by query.

        The parallel arrays pair each query id with the index of one of its terms in ``self.terms``.
        """
        pairs = np.sort(query_ids * len(self.terms) + term_ids)
        query_ids, term_ids = np.divmod(pairs[change_mask(pairs)], len(self.terms))
        for query_id, block in self._live_blocks(query_ids, term_ids):
            query_terms = term_ids[
                slice(*np.searchsorted(query_ids, [query_id, query_id + 1]))
            ]
            for entry, score in self._wand(query_terms, block):
                yield query_id, entry, score

    def _cumulative_weights(self) -> np.ndarray:
        """Return each posting's cumulative weight within its entry, summed in ascending order."""
        order = np.lexsort((self._weights, self._entries))
        totals = np.empty(len(order))
        totals[order] = np.cumsum(self._weights[order]) - self._entries[order]
        return totals

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (query, block) pairs whose upper bound meets the threshold; prune the rest."""
        starts = self._heavy_bounds[term_ids]
        range_ids, positions = expand_ranges(
            starts, self._heavy_bounds[term_ids + 1] - starts
        )
        pair_keys = (
            query_ids[range_ids] * self._block_count + self._heavy_blocks[positions]
        )
        pairs, inverse = np.unique(pair_keys, return_inverse=True)
        bounds = np.bincount(inverse, self._heavy_maxima[positions])
        is_candidate = (
            bounds + self._granted[pairs % self._block_count] + _SCORE_TOLERANCE
            >= self.threshold
        )
        return (
            divmod(pair, self._block_count) for pair in pairs[is_candidate].tolist()
        )

    def _wand(self, term_ids: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Traverse the terms' posting lists within one block, scoring only the pivot entries.

        With cursors sorted by entry, the pivot is the first whose cumulative block maxima meet
        the threshold. No earlier entry can qualify, so the preceding cursors skip to the pivot.
        """
        lookup_keys = term_ids * self._block_count + block
        list_ids = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        list_ids = list_ids[self._keys[list_ids] == lookup_keys]
        starts = self._bounds[list_ids]
        columns = (
            self._entries[starts],
            starts,
            self._bounds[list_ids + 1],
            self._maxima[list_ids],
        )
        cursors = sorted(zip(*(column.tolist() for column in columns), strict=True))
        while True:
            bounds = list(accumulate(block_max for *_, block_max in cursors))
            pivot = bisect_left(bounds, self.threshold - _SCORE_TOLERANCE)
            if pivot == len(cursors):
                return
            target = cursors[pivot][0]
            if cursors[0][0] == target:
                score = self._weights[
                    [pos for entry, pos, *_ in cursors if entry == target]
                ].sum()
                if score + _SCORE_TOLERANCE >= self.threshold:
                    yield target, min(float(score), 1.0)
                target += 1
            cursors = sorted(self._advance(cursors, target))

    def _advance(self, cursors: list[tuple], target: int) -> Iterator[tuple]:
        for entry, pos, end, block_max in cursors:
            if entry >= target:
                yield entry, pos, end, block_max
            elif (pos := bisect_left(self._entries, target, pos + 1, end)) < end:
                yield int(self._entries[pos]), pos, end, block_max
