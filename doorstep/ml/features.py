"""Feature engineering: flatten order documents and encode them as numeric model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from doorstep.operators.joins import skew_safe_join
from doorstep.operators.ordering import add_row_numbers
from doorstep.sources.tables import scratch_table

CATEGORICAL_FEATURES = ("category", "customer_state", "seller_state", "payment_type")

ALL_FEATURES = (
    "promised_days",
    "weight_g",
    "volume_cm3",
    "payment_value",
    "payment_installments",
    "review_score",
    *(f"{name}_code" for name in CATEGORICAL_FEATURES),
)
"""The review score is known only after delivery, so models using it are explanatory only."""

PURCHASE_TIME_FEATURES = tuple(name for name in ALL_FEATURES if name != "review_score")

MISSING_VALUE = "None"
"""Placeholder used to encode null categorical values."""

UNSEEN_CODE = -1
"""Code assigned to values that were not seen when the encoding was fitted."""


def flatten_features(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten each document into one row, with `late` as 0 or 1 and the `keep` columns last."""
    return documents.selectExpr(
        "order_id",
        "int(delivery.late) AS late",
        "delivery.promised_days",
        "delivery.actual_days",
        "product.category",
        "product.weight_g",
        "product.volume_cm3",
        "customer.state AS customer_state",
        "seller.state AS seller_state",
        "payment.type AS payment_type",
        "payment.value AS payment_value",
        "payment.installments AS payment_installments",
        "review.score AS review_score",
        *keep,
    )


def purchase_time_rows(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten documents and drop post-delivery features, which also avoids reading reviews."""
    return flatten_features(documents, keep).drop("actual_days", "review_score")


def label_encode(
    features_df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Index each column's sorted values from 0. Returns `feature`, `value`, `code` and `orders`."""
    counts = (
        features_df.select(*columns)
        .fillna(MISSING_VALUE)
        .unpivot([], list(columns), "feature", "value")
        .groupBy("feature", "value")
        .agg(count("*").alias("orders"))
    )
    numbered = add_row_numbers(counts, ["value"], partition_by=["feature"])
    return numbered.selectExpr("feature", "value", "position - 1 AS code", "orders")


def materialize_codes(features_df: DataFrame) -> DataFrame:
    """Materialize the label encoding so that the joins applying it do not recompute it."""
    return scratch_table(label_encode(features_df))


def apply_codes(
    features_df: DataFrame,
    codes: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Add `<column>_code` for each column, using a lookup join to support any cardinality."""
    for name in columns:
        lookup_df = codes.filter(col("feature") == name).selectExpr(
            "value AS _value", f"code AS {name}_code"
        )
        keyed_df = features_df.withColumn("_value", coalesce(name, lit(MISSING_VALUE)))
        features_df = skew_safe_join(keyed_df, lookup_df, "_value", "left").drop(
            "_value"
        )
    return features_df.fillna({f"{name}_code": UNSEEN_CODE for name in columns})


def feature_matrix(
    encoded_df: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Select the order ID, the label and the features, casting the features to double."""
    return encoded_df.selectExpr(
        "order_id", "late", *(f"double({name}) AS {name}" for name in features)
    )
