"""Alerts for orders with both a late delivery and a bad review, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    floor,
    inline,
    lit,
    struct,
    when,
)

from doorstep.etl.lines import is_delivered, is_late
from doorstep.etl.updates import as_orders
from doorstep.functions.times import elapsed_seconds
from doorstep.operators.ordering import running_minima
from doorstep.reports.deliveries import MAX_BAD_REVIEW_SCORE
from doorstep.streaming.core import StreamJob

ALERT_WINDOW_DAYS = 30


class ProblemAlerts(StreamJob):
    """Maintains an alert per order and bad review answered within 30 days of a late-delivery event.

    A stream-stream join would pair all of an order's late-delivery events with all of its reviews
    in one task. Instead, both event types are stored in `signals`, and each micro-batch recomputes
    the matches for the orders it contains.
    """

    SIGNALS = """
        order_id string, time timestamp_ntz, update_id bigint, review_id string, review_score int
    """
    ALERTS = "order_id string, review_id string, review_score int, update_id bigint"

    def __init__(self, updates: DataFrame, raw_reviews: DataFrame, location: str):
        super().__init__(updates.sparkSession, location)
        self.updates = updates
        self.raw_reviews = raw_reviews
        all_columns = ["order_id", "time", "update_id", "review_id", "review_score"]
        self.signals = self._lookup_table("signals", self.SIGNALS, all_columns)
        self.alerts = self._table("alerts", self.ALERTS, ["order_id", "review_id"])

    def changes(self) -> DataFrame:
        return extract_problem_events(self.updates, self.raw_reviews)

    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        self.signals.merge(changes)
        self.alerts.merge(
            match_problem_events(self.signals.matching(changes, row_count))
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def extract_problem_events(updates: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Return late-delivery events (with an `update_id`) and bad reviews (with a `review_id`)."""
    late_deliveries = (
        as_orders(updates)
        .filter(is_delivered() & is_late())
        .selectExpr("order_id", "changed_at AS time", "update_id")
    )
    bad_reviews = raw_reviews.filter(
        f"review_id IS NOT NULL AND review_score BETWEEN 1 AND {MAX_BAD_REVIEW_SCORE}"
    ).selectExpr(
        "order_id", "review_answer_timestamp AS time", "review_id", "review_score"
    )
    events = late_deliveries.unionByName(bad_reviews, allowMissingColumns=True)
    return events.filter("order_id IS NOT NULL AND time IS NOT NULL")


def match_problem_events(
    events: DataFrame, within_days: int = ALERT_WINDOW_DAYS
) -> DataFrame:
    """Match bad reviews to the same order's late-delivery events within `within_days` days.

    Returns the minimum score and matching `update_id` per order and review.

    Time is divided into blocks as long as a review's match window, so each window covers the end
    of one block and the start of the next. The lowest ID in each part is a backward or forward
    running minimum over the block, so the work is linear where a pairwise join would be quadratic.
    """
    max_gap_seconds = within_days * 86_400
    epoch_seconds = elapsed_seconds(
        lit("1970-01-01").cast("timestamp_ntz"), col("time")
    )
    is_review = col("review_id").isNotNull()

    def build_scan_key(direction: int) -> Column:
        position = when(
            is_review, epoch_seconds + direction * max_gap_seconds
        ).otherwise(epoch_seconds)
        return struct(
            lit(direction).alias("direction"),
            floor(position / (2 * max_gap_seconds)).alias("block"),
            (position * direction).alias("place"),
        )

    keyed_events = events.select(
        "*", inline(array(build_scan_key(1), build_scan_key(-1)))
    )
    deliveries_first_order = ["place", asc_nulls_first("review_id"), "update_id"]
    return (
        running_minima(
            keyed_events,
            deliveries_first_order,
            {"lowest": col("update_id")},
            ["order_id", "direction", "block"],
        )
        .filter(is_review & col("lowest").isNotNull())
        .groupBy("order_id", "review_id")
        .agg(
            F.min("review_score").alias("review_score"),
            F.min("lowest").alias("update_id"),
        )
    )
