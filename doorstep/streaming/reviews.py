"""Streaming ingestion of order reviews."""

from pyspark.sql import DataFrame

from doorstep.etl.conform import NULL_KEY, REPEATED_KEY, rename_select, screen
from doorstep.schema import LINE_NO_COL, ORDER_REVIEWS
from doorstep.sources.buckets import lookup_table
from doorstep.streaming.core import StreamJob


class ReviewLoader(StreamJob):
    """Keeps `order_reviews` and its quarantine consistent with a batch load of all records so far.

    Deduplication keeps a review's first record, even if it arrives after a duplicate. Each batch is
    therefore validated together with the stored first records that share its review keys.
    """

    def __init__(self, raw_reviews: DataFrame, orders: DataFrame, location: str):
        super().__init__(orders.sparkSession, location)
        self.raw_reviews = raw_reviews
        self.orders = lookup_table(orders.select("order_id"), "order_id")
        spec = ORDER_REVIEWS
        quarantine_schema = ORDER_REVIEWS.raw_schema.add("reason", "string")
        self.reviews = self._table(spec.name, spec.schema, spec.key)
        self.quarantine = self._table("quarantine", quarantine_schema, [LINE_NO_COL])
        self.firsts = self._lookup_table("first_records", spec.raw_schema, spec.raw_key)

    def changes(self) -> DataFrame:
        return self.raw_reviews

    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        records = changes.unionByName(self.firsts.matching(changes, row_count))
        validated = screen(
            ORDER_REVIEWS,
            records,
            lambda _: self.orders.matching(records, 2 * row_count),
        )
        first_records = validated.filter(
            f"reason IS NULL OR reason NOT IN {NULL_KEY, REPEATED_KEY}"
        )
        conformed = rename_select(ORDER_REVIEWS, first_records, keep=["reason"])
        self.quarantine.merge(validated, delete_when="reason IS NULL")
        self.reviews.merge(conformed, delete_when="reason IS NOT NULL")
        # Merge this table last so a retried batch can still read the records it supersedes.
        self.firsts.merge(first_records)

    def result(self) -> DataFrame:
        return self.reviews.read()
