"""Standard delivery reports built from the order documents.

Rows are numbered in `position`. Ties are broken by group key, ascending with nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if, desc, expr

from doorstep.functions.numbers import round_metric
from doorstep.functions.text import abbreviate_id, class_label
from doorstep.operators.nested import select_nested_fields
from doorstep.operators.ordering import top_k
from doorstep.operators.profiling import count_by_bucket

WEEKLY_BOUNDS = (0, 7, 14, 21, 30, 60, 90)
FIVE_DAY_BOUNDS = (0, 5, 10, 15, 20, 30, 60, 120)

MAX_BAD_REVIEW_SCORE = 2
"""The highest score that counts as a bad review."""

MIN_SELLER_ORDERS = 20
"""Minimum number of orders for a seller's late rate to be meaningful."""

FOLLOW_UP_FIELDS = (
    "order_id",
    "status",
    "customer.state",
    "product.category",
    "delivery.promised_days",
    "delivery.actual_days",
    "review.score",
    "review.title",
)


def delivery_split(documents: DataFrame) -> DataFrame:
    """Return the order count and mean delivery days for on-time and late orders."""
    class_stats = (
        documents.groupBy(col("delivery.late").alias("late"))
        .agg(count("*").alias("orders"), avg("delivery.actual_days").alias("mean_days"))
        .select("late", class_label(col("late")).alias("label"), "orders", "mean_days")
    )
    return top_k(class_stats, ["late"], k=2)


def top_late_states(documents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customer states by late order count, with their mean delay in days."""
    delay_days = col("delivery.actual_days") - col("delivery.promised_days")
    state_stats = (
        documents.filter("delivery.late")
        .groupBy(col("customer.state").alias("customer_state"))
        .agg(
            count("*").alias("late_orders"),
            round_metric(avg(delay_days), 1).alias("mean_extra_days"),
        )
    )
    return top_k(
        state_stats, [desc("late_orders"), asc_nulls_last("customer_state")], k
    )


def worst_categories(documents: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` categories with the lowest mean score among reviewed orders."""
    category_stats = (
        documents.filter("review.score > 0")
        .groupBy(col("product.category").alias("category"))
        .agg(count("*").alias("orders"), avg("review.score").alias("mean_score"))
    )
    lowest_rated = top_k(category_stats, ["mean_score", "category"], k)
    return lowest_rated.withColumn("mean_score", round_metric(col("mean_score"), 2))


def problem_orders(
    documents: DataFrame, max_score: int = MAX_BAD_REVIEW_SCORE, k: int = 10
) -> DataFrame:
    """Return the first `k` late orders with a bad review, sorted by order ID."""
    problem_docs = documents.filter(_is_late_with_score_between(1, max_score))
    return top_k(select_nested_fields(problem_docs, FOLLOW_UP_FIELDS), ["order_id"], k)


def document_totals(
    documents: DataFrame, max_score: int = MAX_BAD_REVIEW_SCORE
) -> DataFrame:
    """Count all documents and problem orders (late with a bad review).

    `with_unreviewed` counts problem orders plus late orders with no review.
    """
    return documents.agg(
        count("*").alias("documents"),
        count_if(_is_late_with_score_between(1, max_score)).alias("problem_orders"),
        count_if(_is_late_with_score_between(0, max_score)).alias("with_unreviewed"),
    )


def delivery_day_buckets(
    documents: DataFrame, bounds: Sequence[int] = WEEKLY_BOUNDS
) -> DataFrame:
    """Count orders per bucket of delivery days, labelling each bucket by its lower bound."""
    buckets = count_by_bucket(
        documents, "delivery.actual_days", bounds, default=f"{bounds[-1]}+"
    )
    return buckets.withColumnRenamed("row_count", "orders")


def late_sellers_by_count(
    documents: DataFrame, min_orders: int = MIN_SELLER_ORDERS, k: int = 10
) -> DataFrame:
    """Select the top `k` sellers by late order count, then rank them by late percentage."""
    seller_stats = _count_orders_by_seller(documents, min_orders).select(
        "seller_id",
        abbreviate_id(col("seller_id")).alias("short_id"),
        "seller_state",
        "orders",
        "late_orders",
        round_metric(col("late_rate") * 100, 1).alias("late_pct"),
    )
    sort_keys = [desc("late_orders"), "seller_id"]
    return top_k(seller_stats, sort_keys, k, number_by=[desc("late_pct"), "seller_id"])


def late_sellers_by_rate(
    documents: DataFrame, min_orders: int = MIN_SELLER_ORDERS, k: int = 10
) -> DataFrame:
    """Return the top `k` sellers by late rate."""
    seller_stats = _count_orders_by_seller(documents, min_orders).drop("seller_state")
    return top_k(seller_stats, [desc("late_rate"), "seller_id"], k)


def _is_late_with_score_between(min_score: int, max_score: int) -> Column:
    return col("delivery.late") & col("review.score").between(min_score, max_score)


def _count_orders_by_seller(documents: DataFrame, min_orders: int) -> DataFrame:
    # Each seller has one state, so adding it to the grouping key does not change the grain.
    return (
        documents.groupBy(
            expr("seller.id AS seller_id"), expr("seller.state AS seller_state")
        )
        .agg(count("*").alias("orders"), count_if("delivery.late").alias("late_orders"))
        .filter(col("orders") >= min_orders)
        .withColumn("late_rate", col("late_orders") / col("orders"))
    )
