"""Additional features known at purchase time: calendar fields, distance and seller history.

`records` are the flat order records from `doorstep.etl.documents.order_records`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_dt_interval,
    month,
    struct,
)

from doorstep.etl.documents import to_order_documents
from doorstep.functions.numbers import great_circle_km
from doorstep.functions.times import iso_weekday
from doorstep.ml.features import PURCHASE_TIME_FEATURES, purchase_time_rows
from doorstep.operators.joins import skew_safe_join
from doorstep.operators.ordering import running_totals
from doorstep.operators.profiling import compute_grouped_median
from doorstep.session import concurrently, materialize
from doorstep.sources.tables import scratch_table

EXTRA_FEATURES = ("weekday", "month", "distance_km", "prior_orders", "prior_late_rate")
ENRICHED_FEATURES = (*PURCHASE_TIME_FEATURES, *EXTRA_FEATURES)

UNKNOWN = -1
"""Sentinel for a missing extra feature. It is below every valid value, so a tree can isolate it."""


def zip_locations(zip_points: DataFrame) -> DataFrame:
    """Return the median `lat` and `lng` of each zip's valid points, which is robust to outliers."""
    coordinates = (
        zip_points.filter("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
        .withColumnRenamed("zip_code_prefix", "zip")
        .unpivot("zip", ["lat", "lng"], "axis", "degrees")
    )
    medians = compute_grouped_median(coordinates, ["zip", "axis"], "degrees")
    return scratch_table(
        medians.groupBy("zip").pivot("axis", ["lat", "lng"]).max("median")
    )


def with_distance(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Add `distance_km` from the seller's zip to the customer's; null if either has no location."""
    zip_lookup = locations.select("zip", struct("lat", "lng").alias("place"))
    joined = records
    for party in ("seller", "customer"):
        joined = skew_safe_join(
            joined, zip_lookup.toDF(f"{party}_zip", f"_{party}"), f"{party}_zip", "left"
        )
    coord_cols = ("_seller.lat", "_seller.lng", "_customer.lat", "_customer.lng")
    return joined.select(
        *records.columns, great_circle_km(*map(col, coord_cols)).alias("distance_km")
    )


def seller_history_features(records: DataFrame, recent_days: int = 90) -> DataFrame:
    """For each order, count the seller's total and late deliveries strictly before the purchase.

    A self-join on seller would be quadratic. Instead, each order emits three events on the seller's
    timeline: a delivery, that delivery's expiry from the `recent_days` window, and a purchase, which
    reads the running totals at that point. Purchases sort first when timestamps tie.
    """
    purchased_at = col("purchase_timestamp")
    delivered_at = col("customer_delivery_timestamp")
    expires_at = delivered_at + make_dt_interval(lit(recent_days))

    def make_event(time: Column, prior_delta: int, recent_delta: int) -> Column:
        deltas = lit(prior_delta).alias("prior"), lit(recent_delta).alias("recent")
        return struct(
            time.alias("time"), lit(recent_delta != 0).alias("is_change"), *deltas
        )

    # Out-of-order timestamps can put an order's own delivery before its purchase.
    own_prior = coalesce(delivered_at < purchased_at, lit(False))
    events = records.select(
        "order_id",
        "seller_id",
        "late",
        own_prior.cast("int").alias("own_prior"),
        (own_prior & (expires_at >= purchased_at)).cast("int").alias("own_recent"),
        inline(
            array(
                make_event(purchased_at, 0, 0),
                make_event(delivered_at, 1, 1),
                make_event(expires_at, 0, -1),
            )
        ),
    )
    totals = {
        "prior_orders": col("prior"),
        "prior_late": expr("prior * late"),
        "recent_orders": col("recent"),
        "recent_late": expr("recent * late"),
    }
    sort_keys = [asc_nulls_first("time"), "is_change", "order_id"]
    return (
        running_totals(events, sort_keys, totals, partition_by=["seller_id"])
        .filter("NOT is_change")
        .selectExpr(
            "order_id",
            "seller_id",
            "prior_orders - own_prior AS prior_orders",
            "prior_late - own_prior * late AS prior_late",
            "try_divide(prior_late - own_prior * late, prior_orders - own_prior) prior_late_rate",
            "recent_orders - own_recent AS recent_orders",
            "recent_late - own_recent * late AS recent_late",
        )
    )


def enriched_features(records: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Return each order's purchase-time features with `EXTRA_FEATURES` added."""
    timestamp_cols = ("purchase_timestamp", "customer_delivery_timestamp")
    source_cols = ("seller_id", "seller_zip", "customer_zip", *timestamp_cols)
    features_df = materialize(
        purchase_time_rows(to_order_documents(records, source_cols), source_cols)
    )
    history, locations = concurrently(
        features_df.sparkSession,
        [
            lambda: seller_history_features(features_df),
            lambda: zip_locations(zip_points),
        ],
    )
    purchased_at = col("purchase_timestamp")
    return (
        with_distance(features_df, locations)
        .join(history.select("order_id", "prior_orders", "prior_late_rate"), "order_id")
        .withColumns(
            {
                "weekday": iso_weekday(purchased_at),
                "month": month(purchased_at.cast("date")),
            }
        )
        .fillna(UNKNOWN, list(EXTRA_FEATURES))
        .drop(*source_cols)
    )
