"""Order line statistics for profiling the data before documents are built."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from doorstep.etl.lines import (
    join_payments,
    day_counts,
    filter_delivered,
    is_late,
    weighted_lines,
)
from doorstep.etl.sales import Sales
from doorstep.functions.numbers import safe_percent
from doorstep.functions.text import normalize_category
from doorstep.operators.profiling import describe_numeric, value_counts


def late_summary(sales: Sales) -> DataFrame:
    """Compute the late rate at line and document grain. Multi-line orders make the rates differ."""
    orders = weighted_lines(filter_delivered(sales.orders), sales)
    weights = {"lines": col("lines"), "documents": lit(1)}
    grain_aggs = [
        struct(
            lit(grain).alias("grain"),
            F.sum(weight).alias("total"),
            F.sum(when(is_late(), weight)).alias("late_count"),
        )
        for grain, weight in weights.items()
    ]
    return (
        orders.agg(array(*grain_aggs).alias("grains"))
        .select(inline("grains"))
        .fillna(0)
        .withColumn("late_pct", safe_percent(col("late_count"), col("total")))
    )


def describe_delivery_days(sales: Sales) -> DataFrame:
    """Compute exact summary statistics for actual and promised delivery days.

    Values are not clipped to a lower bound, so invalid timestamps remain visible.
    """
    orders = filter_delivered(sales.orders).withColumns(day_counts())
    lines = weighted_lines(orders, sales)
    statistics = describe_numeric(
        lines, ["actual_days", "promised_days"], weight="lines"
    )
    return statistics.withColumnsRenamed(
        {s: f"{s}_days" for s in ("mean", "std", "min", "max")}
    )


def line_value_counts(sales: Sales, top_categories: int = 5) -> DataFrame:
    """Count cleaned order lines by payment type, by late flag and for the top categories."""
    orders = join_payments(filter_delivered(sales.orders), sales.payments)
    lines = weighted_lines(orders, sales, ["category_name"]).withColumns(
        {
            "late": is_late().cast("int"),
            "category_name": normalize_category(col("category_name")),
        }
    )
    return (
        value_counts(lines, ["payment_type", "late", "category_name"], weight="lines")
        .filter(
            (col("column_name") != "category_name")
            | (col("position") <= top_categories)
        )
        .withColumnRenamed("row_count", "line_count")
    )
