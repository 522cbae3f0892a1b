"""Held-out folds and size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.shuffles import store
from tallyard.llm.tables import encode_utf8
from tallyard.operators.joins import union_by_name


@dataclass(frozen=True)
class HeldOutFold:
    """The documents whose id, cast to string, has a CRC-32 of ``remainder`` modulo ``folds``."""

    folds: int
    remainder: int

    def holds(self) -> Column:
        """Return whether a row is held out. Null ids always are, as they can't join to a label."""
        fold = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return F.coalesce(fold == self.remainder, F.lit(True))


class Sample(NamedTuple):
    """Texts with binary labels, and sample weights that restore the true class proportions."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def draw_sample(
    docs: DataFrame, labels: DataFrame, class_rows: int, class_bytes: int
) -> Sample:
    """Sample untruncated texts, up to ``class_rows`` rows and ``class_bytes`` bytes per class.

    ``labels`` has ``doc_id`` and ``label``. Rows are sampled in id hash order, so the result
    doesn't depend on partitioning. Texts larger than an eighth of the byte budget are skipped.
    Labels other than 0 and 1, and those with no matching document, are ignored. An id with both
    labels gets label 1, and an id with several texts uses the lexicographically greatest.
    """
    valid_labels = store(
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sampled = union_by_name(
        valid_labels.filter(F.col("label") == c).sort("draw").limit(class_rows)
        for c in (0, 1)
    )
    candidates = store(
        docs.select("doc_id", encode_utf8("text").alias("text"))
        .filter(F.length("text") <= class_bytes // 8)
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("label", "draw")
        .agg(F.max("text").alias("text"))
    )
    total_bytes, hash_cutoffs = [0, 0], [None, None]
    for id_hash, label, size in sorted(
        candidates.select("draw", "label", F.length("text")).collect()
    ):
        total_bytes[label] += size
        if total_bytes[label] <= class_bytes:
            hash_cutoffs[label] = id_hash
    within_budget = F.col("draw") <= F.array(*map(F.lit, hash_cutoffs))[F.col("label")]
    rows = sorted(
        candidates.filter(within_budget).select("draw", "label", "text").collect()
    )

    classes = np.array([row.label for row in rows], int)
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    weights = (
        np.array([class_counts[label] for label in classes])
        / np.bincount(classes)[classes]
    )
    texts = [row.text.decode(errors="replace") for row in rows]
    return Sample(texts, classes, weights * len(rows) / max(weights.sum(), 1))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
