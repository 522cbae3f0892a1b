"""Forecast each account's monthly commission from the previous three months.

Most commission recurs unchanged, but months get skipped or paid twice and accounts churn, so
squared-error regression overfits to outliers. The forecast is instead a weighted blend of three
robust predictors: last month, the three-month median and the three-month maximum. Accounts are
segmented by activity pattern (which of those months had items), and each pattern uses the blend
with the lowest absolute error in a backtest over all earlier months.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH, Batch
from tallyard.functions.times import month_number
from tallyard.plans.analytics.months import read_items_with_month, monthly_commission
from tallyard.scratch import materialize

LAGS = (1, 2, 3)

# Weights of (last month, median, maximum). They may sum to less than 1, as an inactive account has
# probably churned. The first blend (last month only) wins ties and is used for unseen patterns.
BLEND_WEIGHTS = [
    blend for blend in product((1.0, 0.5, 0.0), repeat=3) if sum(blend) <= 1
]


def account_commission_forecast(
    spark: SparkSession, data_dir: str, *, batch: Batch = DEFAULT_BATCH
) -> DataFrame:
    """Return the open month's forecast and commission to date for each recently active account.

    The open month is the one before the batch's as-of date, whose statements are still coming in.
    """
    age = month_number(F.lit(batch.month_start(1))) - F.col("month")
    items = read_items_with_month(spark, data_dir, "account_key").filter(age >= 0)
    # Map age in months to commission, with one entry per month in which the account had items.
    by_age = F.map_from_entries(F.collect_list(F.struct(age, "commission"))).alias(
        "by_age"
    )
    accounts = materialize(
        monthly_commission(items, "account_key").groupBy("account_key").agg(by_age)
    )

    # Every closed month with account activity in its lag window is a training example.
    target_ages = F.transform(
        F.map_keys("by_age"), lambda x: F.array(*(x - lag for lag in LAGS))
    )
    history = accounts.withColumn(
        "age", F.explode(F.array_distinct(F.flatten(target_ages)))
    )
    model = _select_best_blends(_build_training_examples(history.filter("age > 0")))
    return (
        _build_training_examples(accounts.withColumn("age", F.lit(0)))
        .join(F.broadcast(model), "pattern", "left")
        .select(
            "account_key",
            "last_commission",
            "actual_commission",
            _forecast_expr(F.zeroifnull("blend")).alias("forecast"),
        )
    )


def _build_training_examples(accounts: DataFrame) -> DataFrame:
    """Build the features (from earlier months only) and label for the month at each ``age``."""
    actual, *lagged = (F.col("by_age")[F.col("age") + lag] for lag in (0, *LAGS))
    amounts = [F.zeroifnull(amount).cast("double") for amount in lagged]
    sorted_amounts = F.sort_array(F.array(*amounts))
    pattern = sum(
        amount.isNotNull().cast("int") * 2**i for i, amount in enumerate(lagged)
    )
    return accounts.select(
        "account_key",
        pattern.alias("pattern"),
        F.array(amounts[0], sorted_amounts[1], sorted_amounts[2]).alias("guesses"),
        F.zeroifnull(lagged[0]).alias("last_commission"),
        F.zeroifnull(actual).alias("actual_commission"),
    ).filter("pattern > 0")


def _select_best_blends(examples: DataFrame) -> DataFrame:
    """Return the index of the lowest-error blend for each of the seven activity patterns."""
    candidates = examples.withColumn(
        "actual", F.col("actual_commission").cast("double")
    ).withColumn(
        "blend", F.explode(F.sequence(F.lit(0), F.lit(len(BLEND_WEIGHTS) - 1)))
    )
    # Round to whole cents so the sum is order-independent and the selection is deterministic.
    error = F.rint(F.abs(_forecast_expr(F.col("blend")) - F.col("actual")) * 100)
    return (
        candidates.groupBy("pattern", "blend")
        .agg(F.sum(error).alias("error"))
        .groupBy("pattern")
        .agg(F.min(F.struct("error", "blend"))["blend"].alias("blend"))
    )


def _forecast_expr(blend_index: Column) -> Column:
    weights = (F.lit(list(column))[blend_index] for column in zip(*BLEND_WEIGHTS))
    return sum(weight * F.col("guesses")[i] for i, weight in enumerate(weights))
