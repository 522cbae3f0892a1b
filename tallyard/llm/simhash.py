"""Near-duplicate detection using 64-bit SimHash fingerprints.

To avoid an all-pairs comparison, each fingerprint is split into segments and embedded as the
vector of their bit counts. Flipping a bit changes one coordinate by one, so the Manhattan distance
between two points is a lower bound on the fingerprints' Hamming distance. A range join on the grid
of points generates all candidate pairs, which are then verified by exact Hamming distance.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyard.llm.shuffles import salted_join, store
from tallyard.llm.tables import row_key
from tallyard.llm.workers import make_text_udf
from tallyard.operators.graph import with_component
from tallyard.operators.joins import skew_join

SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component. Ids may have any orderable type.

    Null or blank texts have fingerprint zero and are matched normally; long texts aren't truncated.
    Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint_udf = make_text_udf(docs.sparkSession, fingerprint_fn, "bigint")
    hashed_docs = store(
        docs.select("doc_id", fingerprint_udf("text").alias("fingerprint"))
    )
    # Deduplicate by fingerprint, so any number of exact duplicates becomes a single point.
    points = store(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("lowest"), F.count("*").alias("n")
        )
    )
    edges = find_similar_pairs(points.select("fingerprint"), max_distance, segment_bits)
    points = with_component(points, "fingerprint", edges)
    components = points.groupBy("component").agg(
        F.min("lowest").alias("component_id"), F.count("*").alias("points")
    )
    sizes = components.select("component", "points")
    doc_counts = points.select("fingerprint", "n")
    labelled_points = salted_join(
        points, components, sizes, "fingerprint", both_large=True
    )
    component_ids = labelled_points.select("fingerprint", "component_id")
    grouped = salted_join(
        hashed_docs, component_ids, doc_counts, "doc_id", both_large=True
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id.

    Null ids sort last, ties on id are broken by text hash, and identical rows are deduplicated.
    """
    rank = F.struct(F.isnull("doc_id").alias("is_unnamed"), row_key())
    ranked = docs.select(rank.alias("doc_id"), "text")
    groups = near_duplicate_groups(ranked, shingle_words, max_distance)
    min_ranks = store(
        groups.filter("doc_id = component_id").select(F.col("doc_id").alias("rank"))
    )
    unique_docs = docs.select(
        rank.alias("rank"), F.struct("*").alias("row")
    ).dropDuplicates(["rank"])
    # Use a sort-merge join: nearly every row is kept, and broadcasting the ranks would take many
    # times their stored size.
    return unique_docs.join(min_ranks.hint("merge"), "rank", "left_semi").select(
        "row.*"
    )


def fingerprints(texts: list[str], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has none.
    """
    majority_bits = np.zeros((len(texts), 64), bool)
    for i, text in enumerate(texts):
        words = text.encode().lower().split()
        shifted = [
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ]
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(SEED)
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        majority_bits[i] = 2 * bit_counts > n_shingles
    return np.packbits(majority_bits).view(np.int64)


def find_similar_pairs(
    df: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Find all (``low``, ``high``) pairs of distinct fingerprints within ``max_distance`` bits.

    Two points are within a given Manhattan distance if and only if some grid cell is within half
    that distance of both. Replicating each ``fingerprint`` to its neighbouring cells therefore
    turns the range join into an equi-join on the cell. A pair is returned once per shared cell.

    Narrower segments give more cells per point but fewer points per cell. With two bits and
    distance two, a point covers about 49 cells, and unrelated fingerprints collide once in 5e10
    pairs.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("segment_bits must be 2, 4, 8, 16 or 32")
    points = df.select(
        "fingerprint", _grid_cell_id("fingerprint", segment_bits).alias("cell")
    )
    low = _explode_neighbor_cells(points, (max_distance + 1) // 2, segment_bits).toDF(
        "low", "cell"
    )
    high = _explode_neighbor_cells(points, max_distance // 2, segment_bits).toDF(
        "high", "cell"
    )
    within_distance = (
        F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    )
    # Use a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    candidates = skew_join(low.hint("merge"), high, "cell")
    return candidates.filter("low < high").filter(within_distance).select("low", "high")


def _grid_strides(segment_bits: int) -> list[int]:
    """Return the place value of each digit of a cell id, whose digits are segment bit counts."""
    return [(segment_bits + 1) ** segment for segment in range(64 // segment_bits)]


def _grid_cell_id(column: str, segment_bits: int) -> Column:
    mask = (1 << segment_bits) - 1
    terms = [
        f"bit_count(shiftrightunsigned({column}, {segment * segment_bits}) & {mask}) * {stride}L"
        for segment, stride in enumerate(_grid_strides(segment_bits))
    ]
    return F.expr(" + ".join(terms))


def _explode_neighbor_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each point into one row per grid cell within Manhattan distance ``radius``."""
    steps = [
        0,
        *(sign * stride for stride in _grid_strides(segment_bits) for sign in (-1, 1)),
    ]
    exploded_steps = F.expr(
        f"explode(array({', '.join(f'{step}L' for step in steps)}))"
    )
    coordinate = f"cell div greatest(abs(step), 1) % {segment_bits + 1}"
    for hop in range(radius):
        points = (
            points.withColumn("step", exploded_steps)
            .filter(f"{coordinate} + sign(step) BETWEEN 0 AND {segment_bits}")
            .selectExpr("fingerprint", "cell + step AS cell")
        )
        if hop:
            points = points.distinct()
    return points
