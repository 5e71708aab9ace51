"""Audits of data changed or dropped by cleaning and nesting, plus payment reconciliation."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, when

from doorstep.etl.lines import (
    CLEANED_COLUMNS,
    join_payments,
    clean,
    filter_delivered,
    item_counts,
    aggregate_payments,
    weighted_lines,
)
from doorstep.etl.sales import Sales
from doorstep.functions.text import normalize_category
from doorstep.operators.frames import create_dataframe, sum_over_grid
from doorstep.operators.profiling import profile_nulls
from doorstep.schema import DELIVERED


def profile_cleaned_nulls(sales: Sales) -> DataFrame:
    """Report the data type and remaining nulls for each cleaned line column except `review_id`."""
    orders = join_payments(filter_delivered(sales.orders), sales.payments)
    # Only nullness matters here, so replace review text with empty strings before any shuffle.
    blanked_text_columns = [
        when(col(name).isNotNull(), "").alias(name)
        for name in ("comment_title", "comment_message")
    ]
    columns = [name for name in CLEANED_COLUMNS if name != "review_id"]
    item_columns = [
        name for name in sales.items.columns if name in columns and name != "order_id"
    ]
    lines = clean(
        weighted_lines(
            orders, sales, item_columns, ["review_score", *blanked_text_columns]
        )
    )
    return profile_nulls(lines.select(*columns, "lines"), weight="lines")


def audit_cleaning(sales: Sales) -> DataFrame:
    """Count lines with imputed scores, and distinct categories before and after normalization."""
    has_score = col("review_score").isNotNull().alias("scored")
    return (
        weighted_lines(
            filter_delivered(sales.orders), sales, ["category_name"], [has_score]
        )
        .groupBy("category_name")
        .agg(
            F.sum("lines").alias("lines"), expr("sum(if(scored, 0, lines)) AS unscored")
        )
        .groupBy(normalize_category(col("category_name")))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("unscored").alias("unscored"),
            count("category_name").alias("spellings"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("unscored").alias("imputed_scores"),
            F.sum("spellings").alias("categories_before"),
            count("*").alias("categories_after"),
        )
        .fillna(0)
    )


def audit_order_attrition(sales: Sales) -> DataFrame:
    """Report why orders have no document, and count items and reviews omitted from documents."""
    outcomes = ("not_delivered", "no_delivery_time", "no_items", "document")
    not_delivered, no_delivery_time, no_items, document = outcomes
    outcome = (
        when(~col("order_status").eqNullSafe(DELIVERED), not_delivered)
        .when(col("customer_delivery_timestamp").isNull(), no_delivery_time)
        .when(col("item_rows") == 0, no_items)
        .otherwise(document)
    )
    has_document = (outcome == document).cast("int")
    order_item_counts = item_counts(sales.items).withColumnRenamed("items", "item_rows")
    review_counts = sales.reviews.groupBy("order_id").agg(
        count("*").alias("review_rows")
    )
    order_metrics = (
        sales.orders.join(order_item_counts, "order_id", "left")
        .join(review_counts, "order_id", "left")
        .fillna({"item_rows": 0, "review_rows": 0})
        .select(
            outcome.alias("outcome"),
            lit(1).alias("orders"),
            "item_rows",
            "review_rows",
            (col("item_rows") - has_document).alias("items_lost"),
            (col("review_rows") - least("review_rows", has_document)).alias(
                "reviews_lost"
            ),
        )
    )
    grid = create_dataframe(order_metrics.sparkSession, zip(outcomes), "outcome string")
    return sum_over_grid(order_metrics, grid)


def compare_late_rules(documents: DataFrame) -> DataFrame:
    """Cross-tabulate documents by the timestamp-based and whole-day late flags."""
    flags = documents.selectExpr(
        "delivery.late AS late_by_time",
        "delivery.actual_days > delivery.promised_days AS late_by_days",
        "1 AS orders",
    )
    combinations = product((False, True), repeat=2)
    grid = create_dataframe(
        flags.sparkSession, combinations, "late_by_time boolean, late_by_days boolean"
    )
    return sum_over_grid(flags, grid)


def reconcile_payments(sales: Sales) -> DataFrame:
    """Find orders whose payments differ from price plus freight, and payments without an order."""
    billed_totals = sales.items.groupBy("order_id").agg(
        F.sum(col("price") + col("freight_value")).alias("billed")
    )
    paid_totals = aggregate_payments(sales.payments).selectExpr(
        "order_id", "payment_value AS paid"
    )
    billed, paid = col("billed"), col("paid")
    finding = (
        when(col("loaded").isNull(), "unknown_order")
        .when(paid.isNull(), "no_payment")
        .when(billed.isNull(), "no_items")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    amounts = {"billed": billed, "paid": paid, "difference": paid - billed}
    return (
        sales.orders.select("order_id", lit(True).alias("loaded"))
        .join(billed_totals, "order_id", "left")
        .join(paid_totals, "order_id", "full")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .fillna({"billed": 0, "paid": 0})
        .select(
            "order_id",
            "finding",
            *(
                amount.cast("decimal(22,2)").alias(name)
                for name, amount in amounts.items()
            ),
        )
    )
