"""Monthly feature drift against all earlier orders, used to decide when to retrain."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, least, lit, when

from doorstep.ml.features import CATEGORICAL_FEATURES, purchase_time_rows
from doorstep.operators.frames import create_dataframe
from doorstep.operators.ordering import running_totals

NUMERIC_FEATURES = (
    "promised_days",
    "weight_g",
    "volume_cm3",
    "payment_value",
    "payment_installments",
)


def feature_drift(documents: DataFrame) -> DataFrame:
    """Compute each feature's `distance` (0 to 1) from all earlier months, per month after the first.

    Numeric features use the Kolmogorov-Smirnov statistic; categorical features and the late flag use
    total variation distance. Both are exact. Orders are pre-aggregated by value and month, so later
    steps scale only with the distinct values. Documents without a purchase time are excluded.
    """
    month_expr = "substring_index(purchased_at, '-', 2) AS month"
    rows = purchase_time_rows(documents, keep=[month_expr]).filter("month IS NOT NULL")
    monthly_counts = dict(sorted(rows.groupBy("month").count().collect()))
    baseline_counts = accumulate(monthly_counts.values(), initial=0)
    month_totals = list(
        zip(monthly_counts, monthly_counts.values(), baseline_counts, strict=False)
    )[1:]
    months = [month for month, _, _ in month_totals]

    cumulative_counts = running_totals(
        _monthly_value_counts(rows, NUMERIC_FEATURES, "double", months),
        order_by=["value"],
        values={"own": col("own"), "earlier": col("earlier")},
        partition_by=["purchase_month", "feature"],
    )
    category_counts = _monthly_value_counts(
        rows, (*CATEGORICAL_FEATURES, "late"), "string", months
    )
    schema = "purchase_month string, orders bigint, baseline_orders bigint"
    sample_sizes = broadcast(
        create_dataframe(documents.sparkSession, month_totals, schema)
    )
    abs_diff = F.abs(
        col("own") / col("orders") - col("earlier") / col("baseline_orders")
    )
    distance = when(col("feature").isin(*NUMERIC_FEATURES), F.max(abs_diff)).otherwise(
        F.sum(abs_diff) / 2
    )
    return (
        cumulative_counts.drop("value")
        .unionByName(category_counts.drop("value"))
        .join(sample_sizes, "purchase_month")
        .groupBy("purchase_month", "feature", "orders", "baseline_orders")
        .agg(least(distance, lit(1.0)).alias("distance"))
    )


def _monthly_value_counts(
    df: DataFrame, features: Sequence[str], dtype: str, months: list[str]
) -> DataFrame:
    """Count rows per feature value in each of `months` (`own`) and before it (`earlier`)."""
    target_months = F.filter(
        lit(months).cast("array<string>"), lambda target: target >= col("month")
    )
    return (
        df.select("month", *(col(name).cast(dtype) for name in features))
        .unpivot("month", list(features), "feature", "value")
        .groupBy("feature", "value", "month")
        .count()
        .withColumn("purchase_month", explode(target_months))
        .groupBy("purchase_month", "feature", "value")
        .agg(
            expr("sum(if(month = purchase_month, count, 0)) AS own"),
            expr("sum(if(month < purchase_month, count, 0)) AS earlier"),
        )
    )
