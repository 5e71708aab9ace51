"""Build and clean order lines. A line is an item joined to its order and one of its reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, when

from doorstep.etl.sales import Sales
from doorstep.functions.numbers import clip_fill
from doorstep.functions.text import normalize_category
from doorstep.functions.times import elapsed_days, late_flag
from doorstep.operators.joins import (
    broadcast_if_small,
    skew_safe_left_join,
    skew_safe_join,
    find_orphans,
    filter_by_changed_keys,
    tiled_join,
)
from doorstep.schema import (
    DELIVERED,
    LINE_NO_COL,
    DEFAULT_PAYMENT_TYPE,
    DEFAULT_REVIEW_TITLE,
    OPEN_STATUSES,
)
from doorstep.session import materialize

REVIEW_SKEW_THRESHOLD = 32
"""Orders with more reviews than this are treated as hot keys and use a tiled join."""

LINE_COLUMNS = (
    "order_id",
    "item_seq",
    "review_id",
    "order_status",
    "purchase_timestamp",
    "customer_delivery_timestamp",
    "estimated_delivery_date",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "seller_id",
    "seller_city",
    "seller_state",
    "product_id",
    "category_name",
    "weight_g",
    "volume_cm3",
    "price",
    "freight_value",
    "review_score",
    "comment_title",
    "comment_message",
)

CLEANED_COLUMNS = (
    *LINE_COLUMNS,
    "payment_type",
    "payment_installments",
    "payment_value",
    "actual_days",
    "promised_days",
    "late",
)


def is_delivered() -> Column:
    """Return whether an order has the delivered status and a delivery timestamp; never null."""
    has_delivery_time = col("customer_delivery_timestamp").isNotNull()
    return col("order_status").eqNullSafe(DELIVERED) & has_delivery_time


def is_open() -> Column:
    """Return whether an order has an open status and no delivery timestamp; never null."""
    status = col("order_status")
    has_no_delivery_time = col("customer_delivery_timestamp").isNull()
    return status.isNotNull() & status.isin(*OPEN_STATUSES) & has_no_delivery_time


def is_late() -> Column:
    """Return whether an order arrived after its estimated delivery date; never null."""
    return late_flag(col("customer_delivery_timestamp"), col("estimated_delivery_date"))


def day_counts() -> dict[str, Column]:
    """Return the days from purchase to actual and estimated delivery, before clipping."""
    purchased_at = col("purchase_timestamp")
    return {
        "actual_days": elapsed_days(purchased_at, col("customer_delivery_timestamp")),
        "promised_days": elapsed_days(purchased_at, col("estimated_delivery_date")),
    }


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Return the delivered orders that have a delivery timestamp."""
    return orders.filter(is_delivered())


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: first non-null type, max installments, total and count."""
    type_sort_key = when(col("payment_type").isNotNull(), col(LINE_NO_COL))
    return (
        payments.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            min_by("payment_type", type_sort_key).alias("payment_type"),
            F.max("payment_installments").alias("payment_installments"),
            F.sum("payment_value").alias("payment_value"),
            F.count("*").alias("payments"),
        )
        .fillna({"payment_value": 0})
    )


def join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join payment aggregates to orders, filling missing values with defaults."""
    return orders.join(
        aggregate_payments(payments).drop("payments"), "order_id", "left"
    ).fillna(
        {
            "payment_type": DEFAULT_PAYMENT_TYPE,
            "payment_installments": 1,
            "payment_value": 0,
        }
    )


def join_reviews(orders: DataFrame, reviews: DataFrame, few: bool = False) -> DataFrame:
    """Left join reviews to orders. An order without reviews appears once, with null review columns.

    Set `few` when every order is known to have few reviews. This skips skew handling, so each side
    is shuffled at most once.
    """
    if few:
        return orders.join(reviews, "order_id", "left")
    return skew_safe_left_join(orders, reviews, "order_id")


def star_join(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join each item to its matching order rows. Orders without items are dropped."""
    return skew_safe_join(items, orders, "order_id")


def join_items_and_reviews(orders: DataFrame, sales: Sales) -> DataFrame:
    """Return one row per item-review pair of each order, spreading skewed orders across tasks."""
    review_counts = (
        sales.reviews.filter("order_id IS NOT NULL").groupBy("order_id").count()
    )
    hot_keys = materialize(review_counts.filter(col("count") > REVIEW_SKEW_THRESHOLD))
    if not (count := hot_keys.count()):
        return star_join(join_reviews(orders, sales.reviews, few=True), sales.items)
    hot_ids = broadcast_if_small(hot_keys, count).select("order_id")
    # Unlike `skew_safe_join`, this avoids reshuffling orders already partitioned by order_id.
    non_skewed = orders.join(hot_ids, "order_id", "left_anti")
    joined = join_reviews(
        non_skewed, find_orphans(sales.reviews, hot_ids, "order_id"), few=True
    )
    hot_items, *hot_dfs = (
        filter_by_changed_keys(df, hot_keys, "order_id", count)
        for df in (sales.items, orders, sales.reviews)
    )
    hot_lines = tiled_join(
        materialize(hot_items), materialize(join_reviews(*hot_dfs)), "order_id"
    )
    return star_join(joined, sales.items).unionByName(hot_lines)


def order_lines(sales: Sales) -> DataFrame:
    """Build the master view: one line per item-review pair, for orders of any status."""
    return join_items_and_reviews(sales.orders, sales).select(*LINE_COLUMNS)


def delivered_lines(sales: Sales) -> DataFrame:
    """Return the lines of delivered orders, filling null weights and volumes with 0."""
    lines = join_items_and_reviews(filter_delivered(sales.orders), sales)
    return lines.select(*LINE_COLUMNS).fillna({"weight_g": 0, "volume_cm3": 0})


def cleaned_lines(sales: Sales) -> DataFrame:
    """Return the lines of delivered orders with payments joined and all cleaning rules applied."""
    orders = join_payments(filter_delivered(sales.orders), sales.payments)
    return clean(join_items_and_reviews(orders, sales)).select(*CLEANED_COLUMNS)


def item_counts(items: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count `items`, grouped by order and `group_cols`."""
    return items.groupBy("order_id", *group_cols).agg(F.count("*").alias("items"))


def weighted_lines(
    orders: DataFrame,
    sales: Sales,
    item_cols: Sequence[str] = (),
    review_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Return weighted lines of `orders` for statistics, avoiding the item-by-review fan-out.

    Each order's items are pre-aggregated by `item_cols` and its reviews by `review_cols`. The
    `lines` column is the number of lines a row represents. `review_cols` must be low-cardinality.
    """
    reviews = sales.reviews.groupBy("order_id", *review_cols).agg(
        F.count("*").alias("reviews")
    )
    with_reviews = orders.join(reviews, "order_id", "left")
    items = item_counts(sales.items, item_cols)
    lines = (
        star_join(with_reviews, items)
        if item_cols
        else with_reviews.join(items, "order_id")
    )
    return lines.withColumn("lines", expr("items * ifnull(reviews, 1)"))


def impute_reviews(lines: DataFrame) -> DataFrame:
    """Fill null review scores, titles and messages independently with defaults."""
    return lines.fillna(
        {
            "review_score": 0,
            "comment_title": DEFAULT_REVIEW_TITLE,
            "comment_message": "",
        }
    )


def clean(lines: DataFrame) -> DataFrame:
    """Add day counts and the late flag, fill nulls, normalize categories and apply lower bounds."""
    days = day_counts()
    numeric_cols = ("price", "freight_value", "weight_g", "volume_cm3")
    return impute_reviews(lines).withColumns(
        {
            **{name: clip_fill(col(name), 0) for name in numeric_cols},
            "category_name": normalize_category(col("category_name")),
            "actual_days": clip_fill(days["actual_days"], 0),
            "promised_days": clip_fill(days["promised_days"], 1),
            "late": is_late().cast("int"),
        }
    )
