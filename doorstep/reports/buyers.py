"""Reports on buyers affected by late deliveries and their repeat purchase rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from doorstep.etl.documents import order_records
from doorstep.etl.lines import filter_delivered, is_late, weighted_lines
from doorstep.etl.sales import Sales
from doorstep.functions.text import normalize_category
from doorstep.operators.dedup import dedup_keep_first
from doorstep.operators.joins import skew_safe_join

HLL_LG_CONFIG_K = 14
"""A sketch of 2^14 registers takes at most 16 kB and has a standard error of about 0.8%."""


def repeat_purchase_after_late(sales: Sales) -> DataFrame:
    """Compute the share of buyers who order again after their first delivery.

    Results are grouped by the first order's late flag and review score.
    """
    buyer_key = "customer_unique_id"
    dated_orders = order_records(sales).filter("purchase_timestamp IS NOT NULL")
    first_orders = dedup_keep_first(
        dated_orders, [buyer_key], ["purchase_timestamp", "order_id"]
    ).selectExpr(
        buyer_key,
        "order_id AS first_order_id",
        "customer_delivery_timestamp AS first_delivery",
        "late = 1 AS late",
        "review_score",
    )
    is_repeat_order = expr(
        "order_id != first_order_id AND purchase_timestamp > first_delivery"
    )
    return (
        skew_safe_join(
            sales.orders.select(buyer_key, "order_id", "purchase_timestamp"),
            first_orders,
            buyer_key,
        )
        .groupBy(buyer_key, "late", "review_score")
        .agg(bool_or(is_repeat_order).alias("came_back"))
        .groupBy("late", "review_score")
        .agg(count("*").alias("buyers"), count_if("came_back").alias("returned"))
        .withColumn("return_rate", col("returned") / col("buyers"))
    )


def approx_distinct_buyers(sales: Sales) -> DataFrame:
    """Estimate distinct buyers per category, both in total and with a late delivery.

    The row with a null category is the grand total. It merges the per-category HyperLogLog
    sketches, so each buyer is counted once.
    """
    # Hash the ID so that empty strings are counted; the sketch would otherwise skip them.
    buyer_hash = xxhash64("customer_unique_id")
    sketches = (
        weighted_lines(filter_delivered(sales.orders), sales, ["category_name"])
        .groupBy(normalize_category(col("category_name")).alias("category"))
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_agg(buyer_hash, HLL_LG_CONFIG_K).alias("buyers"),
            hll_sketch_agg(when(is_late(), buyer_hash), HLL_LG_CONFIG_K).alias(
                "late_buyers"
            ),
        )
    )
    grand_total = sketches.agg(
        coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
        hll_union_agg("buyers", True).alias("buyers"),
        hll_union_agg("late_buyers", True).alias("late_buyers"),
    )
    return sketches.unionByName(grand_total, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in ("buyers", "late_buyers")}
    )
