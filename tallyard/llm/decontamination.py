"""Detect training documents contaminated with benchmark items.

Items are indexed with BM25, and every passage of every document is run as a query. Candidates that
meet the score threshold are then verified by n-gram overlap with the question and the answer.
The corpus is only scanned, never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyard.llm.arrays import lookup_sorted
from tallyard.llm.bm25 import InvertedIndex, with_bm25_weights
from tallyard.llm.shuffles import store
from tallyard.llm.tables import null_to_empty
from tallyard.llm.words import Words, split_words
from tallyard.llm.workers import batch_by_size, make_text_udf
from tallyard.operators.joins import union_by_name

MIN_STRIDE = 64


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a passage contains a benchmark item.

    The passage must reach ``min_score``, as a fraction of the item's own BM25 score. Shared n-grams
    of ``ngram`` words must then cover ``min_overlap`` of both the question and the answer, or
    ``question_only`` of the question alone. Case and punctuation are ignored. Items shorter than
    ``ngram`` words never match, and an empty question or answer counts as fully covered.

    Items are broadcast in shards of at most ``shard_words`` words, with one corpus scan per shard.
    Sharding does not affect the result.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    question_only: float = 0.8
    ngram: int = 4
    shard_words: int = 500_000


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer is the text after the last ``Answer:`` or question mark. If neither is present, the
    item is treated as a completion task and its last quarter is the answer.
    """
    text = null_to_empty("text")
    explicit_question = F.regexp_extract(text, r"(?is)^.*(?:\banswer:|\?)", 0)
    prefix = F.regexp_extract(
        F.left(text, (F.length(text) * 0.75).cast("int")), r"(?s)^.*\s", 0
    )
    question = (
        F.when(explicit_question != "", explicit_question)
        .when(prefix != "", prefix)
        .otherwise(text)
    )
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``question``, ``answer``).

    Each row has ``doc_id``, ``item_id`` and the best passage's ``score``, ``question_overlap``,
    ``answer_overlap``, and the ``start`` and exclusive ``end`` of the match in code points.
    Ties are broken by the earliest passage.

    Null texts, questions and answers are treated as empty, and empty text never matches. Long texts
    are searched in full. Null ids are preserved. Duplicate documents are reported separately, while
    duplicate items are deduplicated. Other columns are ignored. If either input is empty, no rows
    are returned.
    """
    return union_by_name(
        docs.select("doc_id", F.inline(leaks)) for leaks in _leaks_by_shard(items, rule)
    )


def drop_leaked(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows not flagged by :func:`find_leaks`, with all columns."""
    for shard_idx, leaks in enumerate(_leaks_by_shard(items, rule)):
        # Materialise between shards so that no task loads two shards at once.
        docs = (store(docs) if shard_idx else docs).filter(F.size(leaks) == 0)
    return docs


def _leaks_by_shard(items: DataFrame, rule: LeakRule) -> list[Column]:
    """Build one array column per index shard, listing the leaks found in ``text``."""
    spark = items.sparkSession
    hash_words = make_text_udf(spark, _word_hashes, "array<bigint>")
    entries = store(
        items.select(
            "item_id",
            hash_words("question").alias("q"),
            hash_words("answer").alias("a"),
        )
        .selectExpr("item_id", "size(q) AS question_words", "concat(q, a) AS terms")
        .distinct()
        .withColumn("entry", F.monotonically_increasing_id())
    )
    weighted = store(with_bm25_weights(entries.filter(F.size("terms") >= rule.ngram)))
    result_type = f"""array<struct<item_id:{dict(items.dtypes)["item_id"]}, score:double,
        question_overlap:double, answer_overlap:double, start:int, end:int>>"""

    def build_leaks_column(rows: list[Row]) -> Column:
        shard = spark.sparkContext.broadcast(_IndexShard(rows, rule))
        return make_text_udf(
            spark, lambda texts: shard.value.leaks(texts), result_type
        )("text")

    shards = batch_by_size(
        weighted.toLocalIterator(), lambda row: len(row.terms), rule.shard_words
    )
    return [build_leaks_column(rows) for rows in shards] or [build_leaks_column([])]


def _word_hashes(texts: Sequence[str]) -> list[np.ndarray]:
    words = split_words(texts)
    return np.split(
        words.hashes, np.searchsorted(words.owners, np.arange(1, len(texts)))
    )


class _IndexShard:
    """A shard of items with one index per *stride* (item length rounded up to a power of two).

    Passages are sliding windows two strides long and one stride apart, so any copy of an item is
    fully contained in at least one passage.
    """

    def __init__(self, rows: list[Row], rule: LeakRule):
        self._rule = rule
        by_stride = defaultdict(list)
        for row in sorted(rows, key=lambda row: len(row.terms)):
            by_stride[max(MIN_STRIDE, 1 << (len(row.terms) - 1).bit_length())].append(
                row
            )
        self._indexes = [
            (
                stride,
                InvertedIndex([row.postings for row in stride_rows], rule.min_score),
                [
                    (row.item_id, row.question_words, np.array(row.terms))
                    for row in stride_rows
                ],
            )
            for stride, stride_rows in by_stride.items()
        ]

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        words = split_words(texts)
        leaks_by_doc = [[] for _ in texts]
        for stride, index, items in self._indexes:
            best_matches = {}
            for passage, entry, score in _retrieve(words, stride, index):
                item_id, question_words, terms = items[entry]
                overlaps, word_span = self._verify(
                    words.hashes[passage], terms, question_words
                )
                pair = (words.owners[passage.start], entry)
                rank_key = (sum(overlaps), score)
                if word_span and (
                    pair not in best_matches or rank_key > best_matches[pair][0]
                ):
                    span = (
                        words.starts[passage][word_span[0]],
                        words.ends[passage][word_span[1]],
                    )
                    best_matches[pair] = rank_key, (item_id, score, *overlaps, *span)
            for (doc_idx, _), (_, leak) in best_matches.items():
                leaks_by_doc[doc_idx].append(leak)
        return leaks_by_doc

    def _verify(
        self, passage: np.ndarray, item: np.ndarray, question_words: int
    ) -> tuple:
        """Return both overlaps and the first and last matched word positions (None if no leak)."""
        rule = self._rule
        item_grams = _ngrams(item, rule.ngram)
        passage_grams = _ngrams(passage, rule.ngram)
        common = set(item_grams).intersection(passage_grams)
        is_shared = (
            np.convolve([gram in common for gram in item_grams], np.ones(rule.ngram))
            > 0
        )
        parts = np.split(is_shared, [question_words])
        question_overlap, answer_overlap = overlaps = [
            float(part.mean()) if len(part) else 1.0 for part in parts
        ]
        has_question = question_words > 0 and question_overlap >= rule.question_only
        if not common or not (
            has_question or min(question_overlap, answer_overlap) >= rule.min_overlap
        ):
            return overlaps, None
        positions = [pos for pos, gram in enumerate(passage_grams) if gram in common]
        return overlaps, (positions[0], positions[-1] + rule.ngram - 1)


def _retrieve(words: Words, stride: int, index: InvertedIndex) -> Iterator[tuple]:
    """Query the index with every passage, yielding (word slice, entry, score) for each hit."""
    positions, term_ids = lookup_sorted(index.terms, words.hashes)
    bounds = np.append(0, np.cumsum(np.bincount(words.owners)))
    doc_start = bounds[words.owners[positions]]
    doc_end = bounds[words.owners[positions] + 1]
    stride_start = positions - (positions - doc_start) % stride
    # A document's last stride does not start a passage unless it is the only stride.
    in_current = (stride_start + stride < doc_end) | (stride_start == doc_start)
    in_previous = stride_start > doc_start
    query_ids = np.concatenate(
        [stride_start[in_current], stride_start[in_previous] - stride]
    )
    for start, entry, score in index.search(
        query_ids, np.append(term_ids[in_current], term_ids[in_previous])
    ):
        yield slice(
            start, min(start + 2 * stride, bounds[words.owners[start] + 1])
        ), entry, score


def _ngrams(hashes: np.ndarray, size: int) -> list[tuple]:
    values = hashes.tolist()
    return list(zip(*(values[offset:] for offset in range(size)), strict=False))
