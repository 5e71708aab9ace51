"""Streaming inference of late-delivery risk for new orders."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from doorstep.etl.documents import to_order_documents
from doorstep.etl.lines import join_payments, clean
from doorstep.etl.sales import RawSales, with_customer
from doorstep.etl.updates import as_orders
from doorstep.ml.features import purchase_time_rows
from doorstep.ml.models import Scorer
from doorstep.operators.dedup import dedup_keep_first
from doorstep.schema import CUSTOMERS, ORDER_REVIEWS
from doorstep.session import concurrently
from doorstep.sources.buckets import lookup_table
from doorstep.streaming.core import StreamJob

_CUSTOMER_INPUT_COLS = ("customer_id", "state")
_BASKET_INPUT_COLS = (
    "order_id",
    "category_name",
    "weight_g",
    "volume_cm3",
    "seller_state",
    "payment_type",
    "payment_value",
    "payment_installments",
)


class OrderScores(StreamJob):
    """Scores each order from its first `created` update, using a saved model.

    Features are derived by the same code that builds the training documents, so streaming and
    batch scores match for the same order. Each order's first item and payments are pre-joined,
    so a micro-batch only looks up its orders and customers.
    """

    SCHEMA = """
        order_id string, update_id bigint, promised_days int, probability double, predicted int
    """

    def __init__(
        self, updates: DataFrame, sales: RawSales, model_path: str, location: str
    ):
        super().__init__(updates.sparkSession, location)
        self.updates = updates
        customers = _nullify_columns_except(
            sales.tables(CUSTOMERS), _CUSTOMER_INPUT_COLS
        )
        baskets = _nullify_columns_except(
            join_payments(sales.first_items, sales.payments), _BASKET_INPUT_COLS
        )
        self.customers, self.baskets, self.scorer = concurrently(
            self.spark,
            [
                partial(lookup_table, customers, "customer_id"),
                partial(lookup_table, baskets, "order_id"),
                partial(Scorer.load, self.spark, model_path),
            ],
        )
        self.scores = self._lookup_table("order_scores", self.SCHEMA, ["order_id"])

    def changes(self) -> DataFrame:
        return as_orders(self.updates).filter(col("order_status") == "created")

    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        created_orders = with_customer(
            changes, self.customers.matching(changes, row_count)
        )
        scored = self.scores.matching(changes, row_count)
        to_score = (
            dedup_keep_first(created_orders, ["order_id"], ["update_id"])
            .join(
                scored.selectExpr("order_id", "update_id AS scored_from"),
                "order_id",
                "left",
            )
            .filter("scored_from IS NULL OR update_id < scored_from")
        )
        lines = to_score.join(self.baskets.matching(changes, row_count), "order_id")
        missing = (
            field for field in ORDER_REVIEWS.fields if field.name not in lines.columns
        )
        with_null_reviews = lines.withColumns(
            {f.name: lit(None).cast(f.type) for f in missing}
        )
        documents = to_order_documents(clean(with_null_reviews), keep=["update_id"])
        self.scores.merge(
            self.scorer.score(purchase_time_rows(documents, keep=["update_id"]))
        )

    def result(self) -> DataFrame:
        return self.scores.read()


def _nullify_columns_except(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Null out columns that documents require but scoring ignores, to reduce data transfer."""
    unused = (field for field in df.schema if field.name not in keep_cols)
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in unused}
    )
