"""Streaming jobs on the order change feed: current state, daily counts and overdue flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from doorstep.etl.lines import is_delivered, is_late, is_open
from doorstep.etl.updates import as_orders, latest_orders
from doorstep.functions.times import elapsed_days
from doorstep.operators.joins import broadcast_if_small, skew_safe_join
from doorstep.sources.buckets import lookup_table
from doorstep.streaming.core import StreamJob
from doorstep.streaming.totals import StoredTotals


class OrderStates(StreamJob):
    """Tracks each order's latest status, late flag, update count and first/last change times."""

    SCHEMA = """
        order_id string, order_status string, update_id bigint, late boolean, updates bigint,
        first_changed_at timestamp_ntz, last_changed_at timestamp_ntz
    """

    def __init__(self, updates: DataFrame, location: str):
        super().__init__(updates.sparkSession, location)
        self.updates = updates
        self.states = self._table("order_states", self.SCHEMA, ["order_id"])

    def changes(self) -> DataFrame:
        update = struct(
            "changed_at", "update_id", "order_status", is_late().alias("late")
        )
        return (
            as_orders(self.updates)
            .dropDuplicates(["update_id"])
            .groupBy("order_id")
            .agg(
                F.max(update).alias("latest"),
                count("*").alias("updates"),
                F.min("changed_at").alias("first_changed_at"),
            )
            .select("order_id", "latest.*", "updates", "first_changed_at")
            .withColumnRenamed("changed_at", "last_changed_at")
        )

    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        self.states.merge(changes)

    def result(self) -> DataFrame:
        return self.states.read()


class DailyLateCounts(StreamJob):
    """Counts updates, reported deliveries and late deliveries by change date and customer state."""

    def __init__(self, updates: DataFrame, customers: DataFrame, location: str):
        super().__init__(updates.sparkSession, location)
        self.updates = updates
        customer_states = customers.selectExpr("customer_id", "state AS customer_state")
        self.states = lookup_table(customer_states, "customer_id")
        self.counts = StoredTotals(
            self.spark,
            f"{self.location}/daily_late_counts",
            "day date, customer_state string",
            ["updates", "deliveries", "late_deliveries"],
        )
        self.counts.table.create_if_absent()

    def changes(self) -> DataFrame:
        deltas = as_orders(self.updates).select(
            "update_id",
            "customer_id",
            col("changed_at").cast("date").alias("day"),
            lit(1).alias("updates"),
            is_delivered().cast("int").alias("deliveries"),
            (is_delivered() & is_late()).cast("int").alias("late_deliveries"),
        )
        return deltas.dropDuplicates(["update_id"])

    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        states = self.states.matching(changes, row_count)
        self.counts.add(
            skew_safe_join(changes, states, "customer_id", "left"), row_count, batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class OverdueOrders(StreamJob):
    """Flags open orders past their estimated delivery date, and clears them once they close.

    Uses event time (the feed's maximum `changed_at`) rather than processing time, so replays are
    deterministic. Updates to other orders can advance event time and make an order overdue.
    """

    SCHEMA = """
        order_id string, order_status string, estimated_delivery_date timestamp_ntz, overdue boolean
    """

    def __init__(self, updates: DataFrame, location: str):
        super().__init__(updates.sparkSession, location)
        self.updates = updates
        self.awaited = self._table("awaited_orders", self.SCHEMA, ["order_id"])
        self.clock = self._table("clock", "changed_at timestamp_ntz", [])

    def changes(self) -> DataFrame:
        return latest_orders(self.updates).select(
            "order_id",
            "order_status",
            "estimated_delivery_date",
            "changed_at",
            (is_open() & col("estimated_delivery_date").isNotNull()).alias("awaited"),
        )

    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        event_times = changes.select("changed_at").unionByName(self.clock.read())
        self.clock.replace(event_times.agg(F.max("changed_at").alias("changed_at")))
        is_overdue = col("estimated_delivery_date") < self._now()
        changed_ids = broadcast_if_small(changes.select("order_id"), row_count)
        newly_overdue = (
            self.awaited.read()
            .filter(~col("overdue") & is_overdue)
            .join(changed_ids, "order_id", "left_anti")
            .withColumn("awaited", lit(True))
        )
        to_merge = changes.unionByName(newly_overdue, allowMissingColumns=True)
        self.awaited.merge(
            to_merge.withColumn("overdue", is_overdue), delete_when="NOT awaited"
        )

    def result(self) -> DataFrame:
        overdue_days = elapsed_days(col("estimated_delivery_date"), self._now())
        overdue_orders = self.awaited.read().filter("overdue").drop("overdue")
        return overdue_orders.withColumn("overdue_days", overdue_days)

    def _now(self) -> Column:
        # Collect the timestamp as a string to avoid time zone conversion to and from Python.
        (timestamp_str,) = (
            self.clock.read().selectExpr("string(max(changed_at))").first()
        )
        return lit(timestamp_str).cast("timestamp_ntz")
