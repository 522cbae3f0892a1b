"""Compare distributed operators with brute-force results on small random inputs with edge cases."""

import random
from collections import Counter
from itertools import product
from statistics import median_low

from pyspark.sql import functions as F

from tallyard.operators.graph import find_roots, with_component
from tallyard.operators.near_match import pairs_within_one_edit
from tallyard.operators.ordered import (
    SUM,
    as_of_join,
    lower_median,
    top_ranks,
    with_preceding,
)
from tallyard.sources.inline import create_local_df
from tests.support import collect_multiset


def nested_buckets(column):
    return [F.floor(F.col(column) / 25), F.floor(F.col(column) / 4)]


def test_running_totals_cross_bucket_boundaries(spark):
    rng = random.Random(1)
    data = [
        (key, time, rng.choice([None, 1, 5, -2]))
        for key in range(3)
        for time in rng.sample(range(-100, 100), 60)
    ]
    df = create_local_df(spark, data, "key int, at int, value int")
    result_df = with_preceding(
        df, ["value"], SUM, keys=["key"], order=["at"], buckets=nested_buckets("at")
    )

    def sum_preceding(key, time):
        values = [v for k, t, v in data if k == key and t < time and v is not None]
        return sum(values) if values else None

    expected = Counter((key, time, sum_preceding(key, time)) for key, time, _ in data)
    assert collect_multiset(result_df, "key", "at", "preceding_value") == expected


def test_as_of_join_finds_latest_candidate(spark):
    rng = random.Random(2)

    def make_random_rows():
        return [
            (
                rng.choice([1, 2, None]),
                rng.choice([None, *range(100)]),
                rng.randrange(50),
            )
            for _ in range(200)
        ]

    def find_latest_candidate(key, time):
        if key is None or time is None:
            return None
        eligible = [
            (t, v) for k, t, v in candidates if k == key and t is not None and t <= time
        ]
        return max(eligible, default=None)

    probes = make_random_rows() * 2
    candidates = make_random_rows()
    input_dfs = (
        create_local_df(spark, side, "key int, at int, id int")
        for side in (probes, candidates)
    )
    result_df = as_of_join(
        *input_dfs, keys=["key"], time="at", value="id", buckets=nested_buckets("at")
    )
    expected = Counter(
        (key, time, find_latest_candidate(key, time)) for key, time, _ in probes
    )
    assert collect_multiset(result_df, "key", "at", "match") == expected


def test_lower_median_and_top_ranks(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randint(-40, 40) for _ in range(size)]
        for size in (1, 2, 7, 100, 501)
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_df(spark, data, "key int, value int")

    medians_df = lower_median(df, ["key"], "value", nested_buckets("value"))
    assert dict(medians_df.collect()) == {
        key: median_low(values) for key, values in groups.items()
    }

    ranked = [
        (key, value, 1 + sum(v > value for v in groups[key])) for key, value in data
    ]
    expected = Counter(row for row in ranked if row[2] <= 10)
    assert collect_multiset(top_ranks(df, ["key"], "value", 10)) == expected


def test_near_match_returns_exactly_the_pairs_within_one_edit(spark):
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("AB", repeat=size)
    ]

    def generate_edits(word):
        for index, letter in product(range(len(word) + 1), ["A", "B", ""]):
            yield word[:index] + letter + word[index:]
            yield word[:index] + letter + word[index + 1 :]

    df = create_local_df(spark, [(word,) for word in words * 2], "ours string")
    result_df = pairs_within_one_edit(df, "ours", df.toDF("theirs"), "theirs")
    expected = {
        (a, b, int(a != b)) for a in words for b in generate_edits(a) if b in words
    }
    assert collect_multiset(result_df) == Counter(expected)


def test_find_roots_handles_long_chains_orphans_and_cycles(spark):
    rng = random.Random(4)
    parents = {node: node - 1 if node else None for node in range(70)}
    parents |= {100: 100, 101: 102, 102: 101, 103: 101, 104: 999, 105: 104}
    parents |= {node: rng.randrange(200, 310) for node in range(200, 300)}

    def traverse_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if len(path) > len(parents):
                return node, None, None, None
            path.append(parents[path[-1]])
        return node, path[-1], len(path) - 1, parents[path[-1]]

    result_df = find_roots(
        create_local_df(spark, parents.items(), "id int, parent int")
    )
    assert collect_multiset(result_df) == Counter(map(traverse_to_root, parents))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(99)] + [
        (100, node) for node in range(100, 200)
    ] * 2
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    components = {node: frozenset([node]) for node in range(510)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = with_component(
        spark.range(510), "id", create_local_df(spark, edges, "a bigint, b bigint")
    )
    members = (
        result_df.groupBy("component").agg(F.collect_list("id").alias("ids")).collect()
    )
    assert sorted(sorted(row.ids) for row in members) == sorted(
        map(sorted, set(components.values()))
    )
