"""Delivery performance reports by period, route and fulfilment stage.

`records` refers to the flat order records returned by `doorstep.etl.documents.order_records`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    month,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
    year,
)

from doorstep.etl.lines import is_delivered, is_late, star_join
from doorstep.etl.sales import Sales
from doorstep.functions.numbers import clip_fill
from doorstep.functions.times import elapsed_days, elapsed_hours, iso_weekday
from doorstep.operators.ordering import running_totals
from doorstep.reports.orders import with_review_totals
from doorstep.schema import ABANDONED_STATUSES, SELLERS

QUANTILE_ACCURACY = 2_000
"""Accuracy for `percentile_approx`. The relative rank error is at most 1 / accuracy."""

MAX_TRACKED_ITEMS = 10_000
"""Number of counters in a frequent-items sketch."""


def calendar_late_rates(records: DataFrame) -> DataFrame:
    """Compute late rates by purchase `weekday`, `month` of the year and `year_month`."""
    day = col("day")
    periods = {
        "weekday": iso_weekday(day),
        "month": month(day),
        "year_month": year(day) * 100 + month(day),
    }
    return (
        records.filter("purchase_timestamp IS NOT NULL")
        .groupBy(col("purchase_timestamp").cast("date").alias("day"))
        .agg(count("*").alias("orders"), F.sum("late").alias("late_orders"))
        .withColumns(periods)
        .unpivot(["orders", "late_orders"], list(periods), "dimension", "period")
        .groupBy("dimension", "period")
        .agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"))
        .withColumn("late_rate", col("late_orders") / col("orders"))
    )


def route_delivery_times(records: DataFrame) -> DataFrame:
    """Compute late counts, delivery day percentiles and mean handling and transit hours per route.

    A route is a (seller state, customer state) pair. The means include only `timed_orders`, whose
    purchase, carrier handover and delivery timestamps are in chronological order.
    """
    purchase_ts = col("purchase_timestamp")
    handover_ts = col("carrier_delivery_timestamp")
    delivery_ts = col("customer_delivery_timestamp")
    has_valid_times = handover_ts.between(purchase_ts, delivery_ts)
    # An exact percentile needs only one counter per distinct day count, regardless of route volume.
    quantiles = percentile("actual_days", [0.5, 0.9])
    return records.groupBy("seller_state", "customer_state").agg(
        count("*").alias("orders"),
        F.sum("late").alias("late_orders"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
        count_if(has_valid_times).alias("timed_orders"),
        avg(when(has_valid_times, elapsed_hours(purchase_ts, handover_ts))).alias(
            "handling_hours"
        ),
        avg(when(has_valid_times, elapsed_hours(handover_ts, delivery_ts))).alias(
            "transit_hours"
        ),
    )


def route_promises(records: DataFrame, target_pct: int = 90) -> DataFrame:
    """Compute mean promised days, on-time rate and recommended lead time per route.

    `safe_days` is the fewest whole days within which at least `target_pct`% of orders arrived.
    """
    purchase_ts = col("purchase_timestamp")
    delivery_ts = col("customer_delivery_timestamp")
    days_rounded_up = clip_fill(-elapsed_days(delivery_ts, purchase_ts), 1)
    safe_days = expr(
        f"percentile_disc({target_pct / 100}) WITHIN GROUP (ORDER BY days_begun)"
    )
    return (
        records.filter(
            "purchase_timestamp IS NOT NULL AND estimated_delivery_date IS NOT NULL"
        )
        .withColumn("days_begun", days_rounded_up)
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("orders"),
            avg("promised_days").alias("mean_promised_days"),
            avg(1 - col("late")).alias("kept_rate"),
            safe_days.cast("int").alias("safe_days"),
        )
    )


def late_causes(records: DataFrame) -> DataFrame:
    """Compute late rates by `handover` status to attribute delays to the seller or the carrier.

    The status is `missed` if the carrier received the parcel after the item's shipping deadline,
    `met` if at or before it, and `unknown` if either timestamp is null. `share_of_late` is the
    group's share of all late orders.
    """
    missed_deadline = col("carrier_delivery_timestamp") > col("shipping_limit")
    handover_status = (
        when(missed_deadline, "missed")
        .when(~missed_deadline, "met")
        .otherwise("unknown")
    )
    total_late_orders = F.sum("late_orders").over(Window.partitionBy())
    return (
        records.groupBy(handover_status.alias("handover"))
        .agg(count("*").alias("orders"), F.sum("late").alias("late_orders"))
        .withColumn("late_rate", col("late_orders") / col("orders"))
        .withColumn("share_of_late", try_divide("late_orders", total_late_orders))
    )


def approx_delivery_quantiles(records: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p95 delivery time in hours per customer state."""
    hours = elapsed_hours(col("purchase_timestamp"), col("customer_delivery_timestamp"))
    percentiles = (50, 90, 95)
    quantiles = percentile_approx(
        hours, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        records.filter("purchase_timestamp IS NOT NULL")
        .groupBy("customer_state")
        .agg(
            count("*").alias("orders"),
            *(
                quantiles[index].alias(f"p{p}_hours")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def daily_open_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders at the end of each day that has a purchase.

    To avoid exploding orders into one row per open day, each order emits +1 on its purchase date
    and -1 on its delivery date. The backlog is the running total of these deltas.
    """
    purchase_date = col("purchased")
    delivery_date = col("delivered")
    due_date = col("due")
    status = col("order_status")
    order_dates = orders.filter(
        status.isNull() | ~status.isin(*ABANDONED_STATUSES)
    ).selectExpr(
        "date(purchase_timestamp) AS purchased",
        "date(customer_delivery_timestamp) AS delivered",
        "date(estimated_delivery_date) AS due",
    )

    def build_event(
        day: Column, bought: int = 0, opened: int = 0, overdue: int = 0
    ) -> Column:
        deltas = {"bought": bought, "opened": opened, "overdue": overdue}
        return struct(
            day.alias("day"), *(lit(n).alias(name) for name, n in deltas.items())
        )

    def get_interval_end(start: Column) -> Column:
        """Return the delivery date, clamped to `start` so that a negative interval nets to zero."""
        return when(
            start.isNotNull() & delivery_date.isNotNull(),
            greatest(start, delivery_date),
        )

    overdue_start = when(due_date.isNotNull(), greatest(purchase_date, due_date))
    events = array(
        build_event(purchase_date, bought=1, opened=1),
        build_event(get_interval_end(purchase_date), opened=-1),
        build_event(overdue_start, overdue=1),
        build_event(get_interval_end(overdue_start), overdue=-1),
    )
    daily_deltas = (
        order_dates.filter(purchase_date.isNotNull())
        .select(inline(events))
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("bought", "opened", "overdue")))
    )
    total_exprs = {"open_orders": col("opened"), "overdue_orders": col("overdue")}
    return (
        running_totals(daily_deltas, ["day"], total_exprs)
        .filter("bought > 0")
        .select("day", col("bought").alias("purchased"), *total_exprs)
    )


def seller_scorecard(sales: Sales) -> DataFrame:
    """Compute revenue, missed shipping deadlines, late deliveries and mean score for every seller.

    Unlike the documents, this attributes a multi-seller order to each of its sellers.
    """
    orders = with_review_totals(sales.orders, sales.reviews).withColumns(
        {"delivered": is_delivered(), "late": is_delivered() & is_late()}
    )
    missed_deadline = col("carrier_delivery_timestamp") > col("shipping_limit")
    seller_stats = (
        star_join(orders, sales.items)
        .groupBy("seller_id", "order_id", "delivered", "late", "scores", "score_sum")
        .agg(
            count("*").alias("item_rows"),
            F.sum("price").alias("revenue"),
            count_if(missed_deadline).alias("missed_limits"),
        )
        .groupBy("seller_id")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("missed_limits").alias("missed_limits"),
            count("*").alias("orders"),
            count_if("delivered").alias("delivered_orders"),
            count_if("late").alias("late_orders"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
        )
    )
    fill_cols = [
        name for name in seller_stats.columns if name not in ("seller_id", "mean_score")
    ]
    sellers = sales.tables(SELLERS).select("seller_id")
    return sellers.join(seller_stats, "seller_id", "left").fillna(0, fill_cols)


def approx_heavy_hitters(items: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find sellers and products that each account for at least `min_percent` of all items.

    These hot keys cause join skew. A frequent-items sketch finds them in one pass with no
    shuffle. It never undercounts, so there are no false negatives, and it overcounts by at most
    0.05% of all items.
    """
    max_candidates = 200 // min_percent
    sketch_exprs = (
        f"'{entity}', approx_top_k({entity}_id, {max_candidates}, {MAX_TRACKED_ITEMS})"
        for entity in ("seller", "product")
    )
    return (
        items.selectExpr(
            "count(*) AS total_rows", f"map({', '.join(sketch_exprs)}) AS sketches"
        )
        .selectExpr("total_rows", "explode(sketches) AS (kind, members)")
        .selectExpr("kind", "inline(members) AS (member, item_rows)", "total_rows")
        .filter(100 * col("item_rows") >= min_percent * col("total_rows"))
    )
