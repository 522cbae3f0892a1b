"""Compare estimates with exact results, using enough rows for the sketches to be approximate."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest

from tallyard.plans.analytics import estimates
from tests.builders import item, write_warehouse
from tests.support import collect_multiset

RUNS = [
    {"run_key": 1, "run_year": 2024},
    {"run_key": 2, "run_year": 2024},
    {"run_key": 3},
]


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    return [
        item(
            item_id,
            run_key=rng.choice([1, 1, 1, 2, 2, 3, 9, None]),
            account_key=rng.choice([7, rng.randrange(10**6), rng.randrange(10**6)]),
            rep_key=None,
            product_key=rng.choice([1, None, rng.randrange(170)]),
            gross_commission=rng.choice(
                [*[rng.gauss(50, 80)] * 9, nan, inf, 1e15, None]
            ),
        )
        for item_id in range(120_000)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, items):
    return write_warehouse(
        tmp_path_factory.mktemp("data"), commission_runs=RUNS, commission_items=items
    )


def test_active_account_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path, items, data_dir
):
    result_df = estimates.approx_active_accounts(spark, data_dir)
    run_keys_by_group = {
        ("year", 2024): {1, 2},
        ("year", None): {3},
        ("total", None): {1, 2, 3},
    }
    results = result_df.collect()
    assert len(results) == 6
    for result in results:
        run_keys = run_keys_by_group.get(
            (result.level, result.run_year), {result.run_key}
        )
        account_keys = [
            row["account_key"] for row in items if row["run_key"] in run_keys
        ]
        assert (result.item_rows, result.active_reps) == (len(account_keys), 0)
        assert result.active_accounts == pytest.approx(len(set(account_keys)), rel=0.05)

    duplicated_dir = write_warehouse(
        tmp_path, commission_runs=RUNS, commission_items=items[::-1] * 2
    )
    rerun_df = estimates.approx_active_accounts(spark, duplicated_dir)
    assert collect_multiset(rerun_df.drop("item_rows")) == collect_multiset(
        result_df.drop("item_rows")
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, items, data_dir):
    results = estimates.approx_commission_quantiles(spark, data_dir).collect()
    assert {result.supplier_id for result in results} == {"S1", None}
    for result in results:
        supplier_items = (
            row
            for row in items
            if (row["product_key"] == 1) == (result.supplier_id == "S1")
        )
        amounts = (row["commission_item_gross_commission"] for row in supplier_items)
        values = sorted(
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount in amounts
            if amount is not None and abs(amount) < 1e15
        )
        assert result.value_count == len(values)
        tolerance = 0.001 * len(values) + 1
        for column, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, result[column]) + 1
            max_rank = bisect_right(values, result[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_heavy_keys_match_exact_counts_at_or_above_frequency_threshold(
    spark, items, data_dir
):
    counts = Counter(
        (column, row[column]) for row in items for column in estimates.HEAVY_KEY_COLUMNS
    )
    assert set(collect_multiset(estimates.approx_heavy_keys(spark, data_dir))) == {
        (column, key, count)
        for (column, key), count in counts.items()
        if key is not None and count * 500 >= len(items)
    }
