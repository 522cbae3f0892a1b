"""Test that the models beat their naive baselines on held-out months without data leakage."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyard.batch import Batch
from tallyard.plans.models.adjusted_rates import adjusted_rate_model
from tallyard.plans.models.forecast import account_commission_forecast
from tallyard.sources.files import read_table
from tests.builders import item, write_warehouse
from tests.support import query_duckdb, sample_dir, collect_multiset

SIX_MONTH_MEANS_SQL = """
    SELECT account_key,
           coalesce(sum(gross) FILTER (isfinite(gross) AND abs(gross) < 1e15), 0) / 6
    FROM (SELECT *, commission_item_gross_commission AS gross FROM commission_items)
    JOIN commission_runs USING (run_key)
    WHERE run_first_day_of_month BETWEEN '2024-12-01' AND '2025-05-31' AND account_key IS NOT NULL
    GROUP BY account_key
    HAVING max(run_first_day_of_month) >= '2025-03-01'
"""
TRAINING_SHARE_SQL = """
    SELECT avg(commission_item_is_adjusted_rate::INT)
               FILTER (run_first_day_of_month < '2025-05-01'),
           count(*) FILTER (run_first_day_of_month >= '2025-05-01')
    FROM commission_items JOIN commission_runs USING (run_key)
"""


@pytest.fixture
def data_dir():
    return sample_dir("sf0.01")


def copy_with_modified_future_runs(
    spark, data_dir, output_dir, start_date, column, value
):
    """Copy the dataset, overwriting ``column`` in all runs on or after ``start_date``."""
    for table in ("commission_runs", "reps", "products"):
        read_table(spark, data_dir, table).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
    items_df = read_table(spark, data_dir, "commission_items")
    joined_df = items_df.join(
        read_table(spark, data_dir, "commission_runs"), "run_key", "left"
    )
    modified_col = F.when(
        F.col("run_first_day_of_month") >= start_date, value
    ).otherwise(F.col(column))
    joined_df.withColumn(column, modified_col).write.parquet(
        f"{output_dir}/commission_items.parquet"
    )
    return str(output_dir)


def test_forecast_beats_six_month_mean_without_data_leakage(spark, data_dir, tmp_path):
    forecast_df = account_commission_forecast(spark, data_dir)
    rows = forecast_df.collect()
    means = dict(query_duckdb(SIX_MONTH_MEANS_SQL, data_dir)[1])
    assert sorted(row.account_key for row in rows) == sorted(means)
    model_error = sum(abs(row.forecast - float(row.actual_commission)) for row in rows)
    baseline_error = sum(
        abs(means[row.account_key] - float(row.actual_commission)) for row in rows
    )
    assert model_error < baseline_error

    gross_column = "commission_item_gross_commission"
    modified_dir = copy_with_modified_future_runs(
        spark, data_dir, tmp_path, date(2025, 6, 1), gross_column, 1e6
    )
    rerun_df = account_commission_forecast(spark, modified_dir)
    assert collect_multiset(rerun_df, "account_key", "forecast") == collect_multiset(
        forecast_df, "account_key", "forecast"
    )


def test_forecast_falls_back_to_last_month_without_history(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, commission_items=[item(1, gross_commission=12.5), item(2)]
    )
    forecast_df = account_commission_forecast(
        spark, data_dir, batch=Batch.starting(datetime(2025, 8, 1))
    )
    assert collect_multiset(forecast_df) == {(1, 12.5, 0, 12.5): 1}


@pytest.mark.parametrize(
    ("old_months", "forecast"), [(range(1, 13), 10), (range(1, 2), 0)]
)
def test_forecast_trains_on_full_history(spark, tmp_path, old_months, forecast):
    """A new account is forecast to stay active only if earlier new accounts were retained."""
    runs = [
        {"run_key": key, "run_first_day_of_month": date(2020, key, 1)}
        for key in old_months
    ]
    items = [item(key, run_key=key, gross_commission=7.0) for key in old_months]
    runs.append({"run_key": 99, "run_first_day_of_month": date(2025, 5, 1)})
    items.append(item(99, run_key=99, account_key=2, gross_commission=10.0))
    data_dir = write_warehouse(tmp_path, commission_runs=runs, commission_items=items)
    assert collect_multiset(account_commission_forecast(spark, data_dir)) == {
        (2, 10, 0, forecast): 1
    }


def test_rate_model_distinguishes_all_suppliers_and_large_billed_amounts(
    spark, tmp_path
):
    runs = [
        {"run_key": month, "run_first_day_of_month": date(2025, month, 1)}
        for month in (1, 6)
    ]
    keys = range(600)
    items = [item(key, product_key=key, is_adjusted_rate=key % 2 == 1) for key in keys]
    items += [item(key, run_key=6, product_key=key) for key in keys]
    for exponent in (5, 8):
        bill_fields = dict(
            product_key=None, net_billed=10.0**exponent, is_adjusted_rate=exponent == 8
        )
        items += [item(0, **bill_fields)] * 50 + [
            item(-exponent, run_key=6, **bill_fields)
        ]
    products = [{"product_key": key, "product_supplier_id": f"S{key}"} for key in keys]
    data_dir = write_warehouse(
        tmp_path, commission_runs=runs, commission_items=items, products=products
    )
    scored_df = adjusted_rate_model(spark, data_dir)
    probabilities = dict(
        scored_df.select("commission_item_id", "probability").collect()
    )
    assert all(abs(probabilities[key] - key % 2) < 0.2 for key in keys)
    assert probabilities[-8] > probabilities[-5] + 0.1


def test_rate_model_beats_base_rate_without_label_leakage(spark, data_dir, tmp_path):
    rows = adjusted_rate_model(spark, data_dir).collect()
    ((base_rate, holdout_count),) = query_duckdb(TRAINING_SHARE_SQL, data_dir)[1]
    assert len(rows) == holdout_count and all(0 <= row.probability <= 1 for row in rows)
    labelled_rows = [row for row in rows if row.is_adjusted_rate is not None]
    model_error = sum(
        (row.probability - row.is_adjusted_rate) ** 2 for row in labelled_rows
    )
    assert model_error < 0.95 * sum(
        (base_rate - row.is_adjusted_rate) ** 2 for row in labelled_rows
    )

    label_column = "commission_item_is_adjusted_rate"
    modified_dir = copy_with_modified_future_runs(
        spark, data_dir, tmp_path, date(2025, 5, 1), label_column, True
    )
    rerun_probabilities = sorted(
        row.probability for row in adjusted_rate_model(spark, modified_dir).collect()
    )
    assert rerun_probabilities == pytest.approx(sorted(row.probability for row in rows))


@pytest.mark.parametrize(("label", "chance"), [(None, 0.5), (False, 0.0), (True, 1.0)])
def test_rate_model_handles_insufficient_training_data(spark, tmp_path, label, chance):
    runs = [
        {"run_key": month, "run_first_day_of_month": date(2025, month, 1)}
        for month in (1, 6)
    ]
    items = [
        item(1, is_adjusted_rate=label),
        item(2, run_key=6, rep_key=None, product_key=9),
    ]
    data_dir = write_warehouse(tmp_path, commission_runs=runs, commission_items=items)
    assert collect_multiset(adjusted_rate_model(spark, data_dir), "probability") == {
        (chance,): 1
    }
