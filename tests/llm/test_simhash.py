import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyard.llm import queries
from tallyard.llm.shuffles import store
from tallyard.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tallyard.sources.inline import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import collect_multiset


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and labels[i] != labels[
            j
        ]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    members = list(zip(rows, labels, fingerprints, strict=True))
    id_label_pairs = sorted(
        (doc_id, label) for (doc_id, _), label, _ in members if doc_id is not None
    )
    min_id_by_label = {label: doc_id for doc_id, label in reversed(id_label_pairs)}
    return [
        (doc_id, fingerprint, min_id_by_label.get(label))
        for (doc_id, _), label, fingerprint in members
    ]


def make_near_duplicate_chain(count):
    """Yield ``count`` texts, each differing from the previous one by a single word."""
    words = generate_text(1, 1500).split()
    for step in range(count):
        words[step * 7] = f"edit{step}"
        yield " ".join(words)


def test_groups_match_brute_force_and_are_transitive(spark, tmp_path):
    rows = [*read_sample_rows("sf0.001", "documents", "doc_id", "text")]
    rows += enumerate(
        [*make_near_duplicate_chain(40), "A", "a\x0b", "one two", "É", "é", "a\xa0b"],
        1000,
    )
    rows += [(doc_id, "a hot text of many copies") for doc_id in range(2000, 2500)]
    expected = reference_groups(rows)
    fingerprint_by_id = {doc_id: fingerprint for doc_id, fingerprint, _ in expected}
    assert any(
        (fingerprint ^ fingerprint_by_id[component]).bit_count() > 2
        for _, fingerprint, component in expected
    )
    groups_df = queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    assert collect_multiset(groups_df) == Counter(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )


@pytest.mark.parametrize(
    "distance, segment_bits", [(0, 2), (1, 2), (2, 2), (2, 16), (3, 8), (4, 32)]
)
def test_range_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng, fingerprints = random.Random(distance), set()
    for base_fingerprint in [
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(5)),
    ]:
        for _ in range(40):
            candidate_bits = [0, 1, 2, 3, 31, 32, 62, 63, rng.randrange(4, 31)]
            flipped_bits = rng.sample(candidate_bits, rng.randint(0, 4))
            fingerprints.add(base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
    signed_fingerprints = sorted(
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    )
    fingerprints_df = create_local_df(
        spark,
        [(fingerprint,) for fingerprint in signed_fingerprints],
        "fingerprint bigint",
    )
    assert set(
        collect_multiset(find_similar_pairs(fingerprints_df, distance, segment_bits))
    ) == {
        (low, high)
        for low, high in combinations(signed_fingerprints, 2)
        if ((low ^ high) % 2**64).bit_count() <= distance
    }


def test_handles_edge_case_rows_and_empty_table(spark):
    groups = near_duplicate_groups(make_documents(spark, EDGE_CASE_ROWS)).collect()
    actual = Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups
    )
    assert actual == Counter(reference_groups(EDGE_CASE_ROWS))
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (9999, generate_text(906, 120).replace(" ", "\n"))]
    )
    expected = set(EDGE_CASE_ROWS) - {(None, None), (9002, ""), (9003, " \t\n")}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_multiset(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def test_range_join_does_not_broadcast_small_input(spark, capsys):
    find_similar_pairs(store(spark.range(100).toDF("fingerprint")), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_per_document_tables_are_not_broadcast(spark, capsys, operator):
    result_df = operator(
        make_documents(
            spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
        )
    )
    assert len(result_df.collect()) == 20
    result_df.explain()
    assert not re.search("BroadcastHashJoin.*(Inner|LeftSemi)", capsys.readouterr().out)
