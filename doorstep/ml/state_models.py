"""Separate late-delivery models for each customer state with enough training data.

Each model is a scorecard: naive Bayes over binned features with uniform class priors. Fitting only
requires counts, so a single aggregation fits all states at once, regardless of the number of states
or the skew between them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    struct,
)

from doorstep.ml.features import CATEGORICAL_FEATURES, MISSING_VALUE
from doorstep.ml.metrics import predicted_class
from doorstep.operators.joins import skew_safe_join

SHARED_MODEL = "shared"
"""Name of the fallback model for all other orders. Too long to collide with a state code."""

MIN_ROWS_PER_CLASS = 50

SMOOTHING = 5
"""Pseudocount added to each class in every bin, shrinking sparse bins' log odds towards zero."""

BINS_PER_DOUBLING = {
    "promised_days": 3.0,
    "weight_g": 0.5,
    "volume_cm3": 0.5,
    "payment_value": 0.5,
    "payment_installments": 0.5,
}


def count_training_rows_per_model(
    train_df: DataFrame, min_rows_per_class: int = MIN_ROWS_PER_CLASS
) -> DataFrame:
    """Return each `model` to fit, with its total (`train_rows`) and late (`train_late`) counts."""
    minority_size = least("train_late", col("train_rows") - col("train_late"))
    return (
        _explode_state_and_shared_models(train_df)
        .groupBy("model")
        .agg(count("*").alias("train_rows"), F.sum("late").alias("train_late"))
        .filter((col("model") == SHARED_MODEL) | (minority_size >= min_rows_per_class))
    )


def fit_scorecards(train_df: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the late-delivery log-odds contribution (`points`) per `model`, `feature` and `bin`."""
    counts = (
        _bin_features(_explode_state_and_shared_models(train_df), "model", "late")
        .groupBy("model", "feature", "bin")
        .agg(F.sum("late").alias("late"), expr("sum(1 - late) AS on_time"))
    )
    balanced_on_time = expr("on_time * (train_late / (train_rows - train_late))")
    points = log((col("late") + SMOOTHING) / (balanced_on_time + SMOOTHING))
    # Decimal sums do not depend on summation order, so identical features get identical scores.
    return skew_safe_join(counts, models, "model").select(
        "model", "feature", "bin", points.cast("decimal(8,6)").alias("points")
    )


def apply_scorecards(
    features_df: DataFrame, models: DataFrame, scorecards: DataFrame
) -> DataFrame:
    """Add each order's assigned `model`, its `probability` and its `predicted` class."""
    state_models = models.filter(col("model") != SHARED_MODEL).selectExpr(
        "model AS customer_state", "model"
    )
    assigned_df = skew_safe_join(
        features_df, state_models, "customer_state", "left"
    ).fillna({"model": SHARED_MODEL})
    log_odds = coalesce(F.sum("points").cast("double"), lit(0.0))
    binned_df = _bin_features(assigned_df, *assigned_df.columns)
    return (
        skew_safe_join(binned_df, scorecards, ["model", "feature", "bin"], "left")
        .groupBy(*features_df.columns, "model")
        .agg((1 / (1 + exp(-log_odds))).alias("probability"))
        .withColumn("predicted", predicted_class())
    )


def _explode_state_and_shared_models(train_df: DataFrame) -> DataFrame:
    model_names = array_compact(array("customer_state", lit(SHARED_MODEL)))
    return train_df.withColumn("model", explode(model_names))


def _bin_features(features_df: DataFrame, *keep: str) -> DataFrame:
    """Unpivot to one row per order and feature, binning numeric values on a fixed log scale."""

    def compute_log_bin(name: str) -> Column:
        log2_value = log2(greatest(name, lit(0.0)) + 1)
        return floor(log2_value * BINS_PER_DOUBLING[name]).cast("string")

    bins = {name: compute_log_bin(name) for name in BINS_PER_DOUBLING}
    bins |= {name: coalesce(name, lit(MISSING_VALUE)) for name in CATEGORICAL_FEATURES}
    entries = [
        struct(lit(name).alias("feature"), bins[name].alias("bin")) for name in bins
    ]
    return features_df.select(*keep, inline(array(*entries)))
