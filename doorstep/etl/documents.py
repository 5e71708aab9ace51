"""Order documents: one nested record per order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.etl.lines import join_payments, clean, filter_delivered
from doorstep.etl.sales import Sales
from doorstep.functions.times import format_timestamp
from doorstep.operators.dedup import group_first


def first_line_per_order(orders: DataFrame, sales: Sales) -> DataFrame:
    """Join each order to its first item and lowest-id review, dropping orders without items.

    Items and reviews are reduced to one row per order before the join to avoid fan-out.
    """
    first_reviews = group_first(sales.reviews, ["order_id"], ["review_id"])
    return orders.join(sales.first_items, "order_id").join(
        first_reviews, "order_id", "left"
    )


def order_records(sales: Sales, orders: DataFrame | None = None) -> DataFrame:
    """Return flat records with the document fields, the order timestamps and both zip codes.

    `orders` defaults to the delivered orders and must have the same schema as `sales.orders`.
    """
    orders = filter_delivered(sales.orders) if orders is None else orders
    lines = first_line_per_order(orders, sales)
    return clean(join_payments(lines, sales.payments))


def to_order_documents(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert cleaned lines to the nested document schema, then append the `keep` columns."""
    return records.withColumn(
        "purchased_at", format_timestamp(col("purchase_timestamp"))
    ).selectExpr(
        "order_id",
        "order_status AS status",
        "purchased_at",
        """struct(
            customer_unique_id AS id, customer_city AS city, customer_state AS state
        ) AS customer""",
        "struct(seller_id AS id, seller_city AS city, seller_state AS state) AS seller",
        """struct(
            product_id AS id,
            category_name AS category,
            double(weight_g) AS weight_g,
            double(volume_cm3) AS volume_cm3
        ) AS product""",
        """struct(
            payment_type AS type,
            double(payment_value) AS value,
            if(payment_installments = 0, 1, payment_installments) AS installments
        ) AS payment""",
        "struct(promised_days, actual_days, late = 1 AS late) AS delivery",
        "struct(review_score AS score, comment_title AS title, comment_message AS text) AS review",
        *keep,
    )


def order_documents(
    sales: Sales, orders: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one document per order that has an item. `orders` defaults to the delivered orders."""
    return to_order_documents(order_records(sales, orders), keep)
