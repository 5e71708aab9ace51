"""Exploratory analysis comparing late and on-time order documents before modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from doorstep.functions.text import class_label
from doorstep.operators.ordering import top_k
from doorstep.operators.profiling import compute_class_histogram


def class_balance(documents: DataFrame) -> DataFrame:
    """Return the order count and share of each class present in the data."""
    return (
        documents.agg(
            count("*").alias("total"), count_if("delivery.late").alias("late_orders")
        )
        .selectExpr(
            "total",
            "stack(2, 0, total - late_orders, 1, late_orders) AS (late, orders)",
        )
        .filter("orders > 0")
        .select(
            "late",
            class_label(col("late")).alias("label"),
            "orders",
            (col("orders") / col("total")).alias("share"),
        )
    )


def promised_days_histogram(documents: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of promised days per class, binned over each class's own range."""
    days_df = documents.selectExpr(
        "int(delivery.late) AS late", "delivery.promised_days"
    )
    histogram = compute_class_histogram(days_df, "promised_days", by="late", bins=bins)
    return histogram.withColumnRenamed("row_count", "orders")


def score_crosstab(documents: DataFrame) -> DataFrame:
    """Cross-tabulate review score (0 if missing) against the late flag. Empty cells are null."""
    is_late = col("delivery.late")
    return documents.groupBy(col("review.score").alias("review_score")).agg(
        F.sum(when(~is_late, 1)).alias("on_time_orders"),
        F.sum(when(is_late, 1)).alias("late_orders"),
    )


def state_late_rate(documents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` non-null customer states by late rate, with no minimum order count."""
    state_stats = (
        documents.filter("customer.state IS NOT NULL")
        .groupBy(col("customer.state").alias("customer_state"))
        .agg(
            count("*").alias("orders"),
            (count_if("delivery.late") / count("*")).alias("late_rate"),
        )
    )
    return top_k(state_stats, [desc("late_rate"), "customer_state"], k)
