"""Remove long repeated substrings using a suffix array built by bucket-pointer refinement.

A *window* is the first ``min_bytes`` of a suffix. The suffix array is never held on a single node:

1. Suffixes are bucketed by an anchor q-gram from their window. Only positions are shuffled, and a
   bucket whose q-gram occurs once is pruned.
2. The remaining buckets are joined to their text, and tasks refine them to the window length.
   Suffixes that still share a bucket start a repeated substring. Hashes are only used for
   partitioning; equality is checked on the bytes.
3. A skewed bucket is salted into sub-partitions called *lanes*. Each lane emits its own repeats and
   forwards one copy of every window to the next round, where a longer anchor splits them further.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import find_runs
from tallyard.llm.shuffles import salted_join, store
from tallyard.llm.suffix_buckets import find_anchor_runs, bucket_pointers
from tallyard.llm.tables import let, row_key, encode_utf8
from tallyard.llm.workers import batch_by_size, map_rows
from tallyard.operators.joins import union_by_name

# Up to this size, four bucket pointers fit in a 64-bit sort key.
_BLOCK_BYTES = 1 << 16

# A span of a document. If it has a bucket, its windows still need sorting; if not, it is a repeat.
_SPAN_SCHEMA = (
    "key {key}, start int, end int, bucket bigint, recurs boolean, bytes binary"
)


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, lane_fragments: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but
    never cross text boundaries, and all are removed. Each output row has ``doc_id``, ``n_bytes``,
    ``removed`` (the maximal spans, as start and exclusive end) and ``kept``: the remaining bytes,
    binary because a span boundary may split a character. ``lane_fragments`` limits how much of a
    bucket one task receives and has no effect on the result.

    A null text is treated as empty, and long texts are searched in full. Duplicate rows count as
    repeats of each other, and each produces an output row. Null or duplicate ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 2 or lane_fragments < 2:
        raise ValueError("min_bytes and lane_fragments must be at least 2")
    texts = docs.select(row_key(), encode_utf8("text").alias("bytes"))
    bucketed = store(
        map_rows(texts, partial(_find_buckets, width=min_bytes), _SPAN_SCHEMA)
    )
    fragments = _with_span_bytes(_open_buckets(bucketed, lane_fragments), texts)
    repeat_dfs = []
    for level in count(1):
        lanes = fragments.select("bucket", "lane", "crowded", "key", "start", "bytes")
        partitioned = lanes.repartition("bucket", "lane").sortWithinPartitions(
            "bucket", "lane"
        )
        refined = store(
            map_rows(
                partitioned,
                partial(_refine_buckets, width=min_bytes, level=level),
                _SPAN_SCHEMA,
            )
        )
        repeat_dfs.append(refined.filter("bucket IS NULL"))
        pending = refined.filter("bucket IS NOT NULL")
        if not pending.count():
            break
        fragments = _open_buckets(pending, lane_fragments)
    spans = (
        union_by_name(repeat_dfs)
        .groupBy("key")
        .agg(F.collect_set(F.array("start", "end")))
    )
    return map_rows(
        texts.join(spans, "key", "left").withColumn("key", F.col("key.doc_id")),
        _remove_spans,
        "doc_id {key}, n_bytes bigint, removed array<struct<start:int, end:int>>, kept binary",
    )


def _open_buckets(stretches: DataFrame, lane_fragments: int) -> DataFrame:
    """Keep the spans whose bucket may contain duplicate windows, and assign each a ``lane``."""
    bucket_size = F.sum(1 + F.col("recurs").cast("int"))
    sizes = (
        stretches.groupBy("bucket").agg(bucket_size.alias("size")).filter("size > 1")
    )
    span_key = F.struct("bucket", "key", "start")
    n_lanes = F.ceil(F.col("size") / lane_fragments)
    return salted_join(stretches, sizes, sizes, span_key).withColumns(
        {"lane": F.pmod(F.xxhash64(span_key), n_lanes), "crowded": n_lanes > 1}
    )


def _with_span_bytes(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's bytes. Spans are grouped by text so that the join doesn't duplicate texts."""

    def slice_spans(content: Column) -> Column:
        def slice_span(span: Column) -> Column:
            span_bytes = F.substring(
                content, span["start"] + 1, span["end"] - span["start"]
            )
            return span.withField("bytes", span_bytes)

        return F.transform("wanted", slice_span)

    spans = F.collect_set(F.struct("bucket", "lane", "crowded", "start", "end"))
    spans_by_key = store(stretches.groupBy("key").agg(spans.alias("wanted")))
    return texts.join(spans_by_key, "key").select(
        "key", F.inline(let(F.col("bytes"), slice_spans))
    )


class _Fragment(NamedTuple):
    """A byte string and the (key, start) of each of its occurrences."""

    content: bytes
    places: list[tuple[dict, int]]
    crowded: bool = False


class _Block:
    """Fragments concatenated into a single buffer."""

    def __init__(self, fragments: list[_Fragment], width: int):
        self.fragments = fragments
        self.width = width
        self.data = b"".join(fragment.content for fragment in fragments)
        self.lengths = np.array([len(fragment.content) for fragment in fragments])
        ends = np.cumsum(self.lengths)
        self.offsets = ends - self.lengths
        self.is_window = np.arange(len(self.data)) <= np.repeat(
            ends - width, self.lengths
        )

    def windows_of(self, fragment_mask: list[bool]) -> np.ndarray:
        """Return a boolean mask of the window start positions in the selected fragments."""
        return self.is_window & np.repeat(fragment_mask, self.lengths)

    def locate(self, positions: np.ndarray) -> Iterator[tuple[_Fragment, int]]:
        """Map each buffer position to its fragment and the offset within that fragment."""
        indices = np.searchsorted(self.offsets, positions, "right") - 1
        offsets = (positions - self.offsets[indices]).tolist()
        return zip(
            map(self.fragments.__getitem__, indices.tolist()), offsets, strict=True
        )

    def deal(self, window_mask: np.ndarray, level: int) -> Iterator[tuple]:
        """Yield the selected windows as bucketed spans, including their bytes from level 1 on.

        Each level cuts the gap between anchor and window length to a quarter, until it is zero.
        """
        gram_size = self.width - (self.width * 4 // 5 >> 2 * level)
        starts, *rest = find_anchor_runs(
            self.data, window_mask, self.width, gram_size, seed=level
        )
        runs = zip(
            self.locate(starts), *(column.tolist() for column in rest), strict=True
        )
        for (fragment, offset), n_windows, anchor, recurs in runs:
            key, start = fragment.places[0]
            end = offset + n_windows + self.width - 1
            content = fragment.content[offset:end] if level else None
            yield key, start + offset, start + end, anchor, recurs, content


def _find_buckets(texts: Iterable[tuple], width: int) -> Iterator[tuple]:
    chunks = (
        _Fragment(content[start : start + _BLOCK_BYTES + width - 1], [(key, start)])
        for key, content in texts
        for start in range(0, len(content) - width + 1, _BLOCK_BYTES)
    )
    for fragments in batch_by_size(
        chunks, lambda chunk: len(chunk.content), _BLOCK_BYTES
    ):
        block = _Block(fragments, width)
        yield from block.deal(block.is_window, level=0)


def _refine_buckets(rows: Iterable[tuple], width: int, level: int) -> Iterator[tuple]:
    """Sort the suffixes of whole lanes. Yield repeats, plus next-round spans for skewed buckets."""
    for lanes in batch_by_size(_group_fragments(rows), _total_bytes, _BLOCK_BYTES):
        fragments = [fragment for lane in lanes for fragment in lane]
        block = _Block(fragments, width)
        windows = np.flatnonzero(block.is_window)
        buckets = bucket_pointers(block.data, width)[windows]

        is_repeated = block.windows_of(
            [len(fragment.places) > 1 for fragment in fragments]
        )
        is_repeated[windows[np.bincount(buckets)[buckets] > 1]] = True
        starts, ends = find_runs(is_repeated)
        lengths = (ends - starts + width - 1).tolist()
        for (fragment, offset), length in zip(
            block.locate(starts), lengths, strict=True
        ):
            for key, start in fragment.places:
                yield key, start + offset, start + offset + length, None, None, None

        if any(is_skewed := [fragment.crowded for fragment in fragments]):
            is_first = np.zeros_like(is_repeated)
            is_first[windows[np.unique(buckets, return_index=True)[1]]] = True
            yield from block.deal(is_first & block.windows_of(is_skewed), level)


def _group_fragments(rows: Iterable[tuple]) -> Iterator[list[_Fragment]]:
    """Yield each lane's fragments, deduplicated by content."""
    for (_, _, is_skewed), lane_rows in groupby(rows, lambda row: row[:3]):
        by_content = defaultdict(list)
        for *_, key, start, content in lane_rows:
            by_content[content].append((key, start))
        yield [
            _Fragment(content, locations, is_skewed)
            for content, locations in by_content.items()
        ]


def _total_bytes(fragments: list[_Fragment]) -> int:
    return sum(len(fragment.content) for fragment in fragments)


def _remove_spans(rows: Iterable[tuple]) -> Iterator[tuple]:
    for doc_id, content, spans in rows:
        removed_spans, kept_chunks, cursor = [], [], 0
        for start, end in sorted(spans or ()):
            if removed_spans and start <= cursor:
                start = removed_spans.pop()[0]
            else:
                kept_chunks.append(content[cursor:start])
            cursor = max(cursor, end)
            removed_spans.append((start, cursor))
        yield doc_id, len(content), removed_spans, b"".join(
            [*kept_chunks, content[cursor:]]
        )
