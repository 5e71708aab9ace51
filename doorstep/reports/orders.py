"""Reports on orders of all statuses. Ties are broken by group key, ascending with nulls last.

Items and reviews are pre-aggregated per order to avoid join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, expr

from doorstep.etl.lines import is_late, item_counts, star_join
from doorstep.etl.sales import Sales
from doorstep.functions.numbers import exact_ratio
from doorstep.operators.ordering import add_row_numbers, top_k


def with_review_totals(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's review count (`reviews`), non-null score count (`scores`) and `score_sum`."""
    totals = reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        F.count("review_score").alias("scores"),
        F.sum("review_score").alias("score_sum"),
    )
    return orders.join(totals, "order_id", "left").fillna(
        0, ["reviews", "scores", "score_sum"]
    )


def late_by_status(orders: DataFrame) -> DataFrame:
    """Count all orders, orders with a delivery timestamp and late orders per status."""
    late_pct = exact_ratio(col("late_orders") * 100, col("with_delivery"), precision=5)
    status_stats = (
        orders.groupBy("order_status")
        .agg(
            F.count("*").alias("orders"),
            F.count("customer_delivery_timestamp").alias("with_delivery"),
            count_if(is_late()).alias("late_orders"),
        )
        .withColumn("late_pct", late_pct)
    )
    return add_row_numbers(status_stats, _order_count_sort_keys("order_status"))


def category_review_scores(sales: Sales) -> DataFrame:
    """Return the review count and mean score per raw category, ranked by ascending score.

    Each review is counted once per item in its order.
    """
    orders = with_review_totals(sales.orders, sales.reviews)
    category_stats = (
        star_join(orders, item_counts(sales.items, ["category_name"]))
        .groupBy("category_name")
        .agg(expr("sum(items * reviews) AS reviews"), _mean_score_per_item())
    )
    sort_keys = [asc_nulls_last("mean_score"), asc_nulls_last("category_name")]
    return add_row_numbers(category_stats, sort_keys)


def state_ticket(sales: Sales, k: int = 10) -> DataFrame:
    """Return the top `k` customer states by order count, with their mean item price."""
    order_totals = sales.items.groupBy("order_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("price")
    )
    state_stats = (
        sales.orders.join(order_totals, "order_id")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("orders"),
            exact_ratio(F.sum("price"), F.sum("items"), precision=10).alias(
                "mean_price"
            ),
        )
    )
    return top_k(state_stats, _order_count_sort_keys("customer_state"), k)


def status_review_scores(sales: Sales) -> DataFrame:
    """Return the count of orders with items and their item-weighted mean score per status."""
    status_stats = (
        with_review_totals(
            sales.orders.join(item_counts(sales.items), "order_id"), sales.reviews
        )
        .groupBy("order_status")
        .agg(F.count("*").alias("orders"), _mean_score_per_item())
    )
    return add_row_numbers(status_stats, _order_count_sort_keys("order_status"))


def _mean_score_per_item() -> Column:
    item_count = col("items").cast("decimal(18,0)")
    total, count = (F.sum(item_count * col(name)) for name in ("score_sum", "scores"))
    return exact_ratio(total, count, precision=3).alias("mean_score")


def _order_count_sort_keys(group_key: str) -> list[Column]:
    return [desc("orders"), asc_nulls_last(group_key)]
