"""Predict which items get a manually adjusted rate, so unusual rate decisions can be reviewed.

The model is a logistic regression on the product's supplier, the tier of the rep's agency and the
billed amount. Amounts are binned, so items with equal features aggregate into one weighted example:
the items are read once, and the optimiser iterates over a few thousand rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH, Batch
from tallyard.functions.money import is_plausible
from tallyard.operators.joins import skew_join
from tallyard.scratch import materialize_and_count
from tallyard.sources.files import read_table

CATEGORICAL_FEATURES = ["supplier", "tier"]
NUMERIC_FEATURES = ["size", "lacks_size"]

BANDS_PER_DOUBLING = 2
# Bin imputed for missing sizes (a bill of about 130). The lacks_size coefficient applies on top.
NEUTRAL_BAND = 14
REGULARISATION = 0.01
TOLERANCE = 1e-4


def adjusted_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    batch: Batch = DEFAULT_BATCH,
    months_back: int = 2,
) -> DataFrame:
    """Predict each recent item's probability of an adjusted rate, training on all earlier runs.

    Recent runs are those from ``months_back`` months before the batch's as-of date onward. With no
    training data, every probability is 0.5.
    """
    items = _read_items_with_size(spark, data_dir)
    is_recent = F.col("run_first_day_of_month") >= batch.month_start(months_back)
    label = F.col("is_adjusted_rate").cast("double").alias("label")
    counts_by_rep = (
        items.filter(~is_recent & F.col("is_adjusted_rate").isNotNull())
        .groupBy("rep_key", "supplier", *NUMERIC_FEATURES, label)
        .count()
    )
    reps = read_table(spark, data_dir, "reps")
    training_df, training_count = materialize_and_count(
        _add_rep_tier(counts_by_rep, reps)
        .groupBy(*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "label")
        .agg(F.sum("count").alias("weight"))
    )
    log_odds = _log_odds_expr(_fit_model(training_df)) if training_count else F.lit(0.0)
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    recent_items = _add_rep_tier(items.filter(is_recent), reps)
    return recent_items.select(
        "commission_item_id", "run_key", "is_adjusted_rate", probability
    )


def _fit_model(training_df: DataFrame) -> PipelineModel:
    index_cols = [f"{name}_index" for name in CATEGORICAL_FEATURES]
    encoded_cols = [f"{name}_encoded" for name in CATEGORICAL_FEATURES]
    stages = [
        # The indexer reserves the last index for unseen categories, which the encoder drops.
        StringIndexer(
            inputCols=CATEGORICAL_FEATURES, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols),
        VectorAssembler(
            inputCols=[*encoded_cols, *NUMERIC_FEATURES], outputCol="features"
        ),
        LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=REGULARISATION,
            tol=TOLERANCE,
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def _log_odds_expr(model: PipelineModel) -> Column:
    """Convert the fitted model to a column expression, so scoring needs no per-row feature vector."""
    indexer, *_, regression = model.stages
    coefficients = iter(regression.coefficients.toArray().tolist())
    log_odds = F.lit(regression.intercept)
    for name, categories in zip(CATEGORICAL_FEATURES, indexer.labelsArray, strict=True):
        map_args = [
            F.lit(arg)
            for category in categories
            for arg in (category, next(coefficients))
        ]
        log_odds += F.zeroifnull(F.create_map(*map_args)[F.col(name)])
    for name, coefficient in zip(NUMERIC_FEATURES, coefficients, strict=True):
        log_odds += coefficient * F.col(name)
    return log_odds


def _read_items_with_size(spark: SparkSession, data_dir: str) -> DataFrame:
    billed_amount = F.abs("commission_item_net_billed")
    size_bin = F.rint(F.log2(billed_amount + 1) * BANDS_PER_DOUBLING)
    size = F.when(is_plausible(billed_amount) & (billed_amount > 0), size_bin)
    return (
        read_table(spark, data_dir, "commission_items")
        .join(read_table(spark, data_dir, "commission_runs"), "run_key")
        .join(read_table(spark, data_dir, "products"), "product_key", "left")
        .select(
            "commission_item_id",
            "run_key",
            "rep_key",
            "run_first_day_of_month",
            F.col("commission_item_is_adjusted_rate").alias("is_adjusted_rate"),
            _encode_category("product_supplier_id").alias("supplier"),
            F.coalesce(size, F.lit(NEUTRAL_BAND)).alias("size"),
            size.isNull().cast("double").alias("lacks_size"),
        )
    )


def _add_rep_tier(df: DataFrame, reps: DataFrame) -> DataFrame:
    tier = _encode_category(F.lower(F.trim("rep_agency_group"))).alias("tier")
    return skew_join(df, reps, "rep_key", "left").select(*df.columns, tier)


def _encode_category(column: Column | str) -> Column:
    """Encode each distinct value as a unique non-null string, treating null as its own category."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit("null"))
