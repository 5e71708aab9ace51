"""Schemas and constraints for the raw exports, the six loaded tables and the order document."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
TIME = TimestampNTZType()
RAW_DECIMAL = DecimalType(12, 2)

LINE_NO_COL = "line_no"
"""Position of a raw record in its export. The "first" record has the lowest line number."""

UNPARSED_COL = "unparsed"
"""Optional raw column: JSON holding any data that could not be parsed with the declared schema."""


@dataclass(frozen=True)
class FieldSpec:
    """Column definition for a loaded table, including its source header and constraints."""

    name: str
    type: DataType = TEXT
    header: str | None = None
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    comment: str | None = None

    @property
    def raw_name(self) -> str:
        return self.header or self.name

    @property
    def raw_type(self) -> DataType:
        return RAW_DECIMAL if isinstance(self.type, DecimalType) else self.type


@dataclass(frozen=True)
class TableSpec:
    """Table definition, including its primary key and parent tables.

    A foreign key has the same name as the parent's primary key. By default, deduplication keeps
    the first record per key before orphans are removed, so a key is dropped if its first record
    is an orphan. With `orphans_first`, orphans are removed before deduplication.
    """

    name: str
    comment: str
    fields: tuple[FieldSpec, ...]
    key: tuple[str, ...] = ()
    parents: tuple["TableSpec", ...] = ()
    orphans_first: bool = False

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_key(self) -> list[str]:
        return [field.raw_name for field in self.fields if field.name in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    f.name,
                    f.type,
                    metadata={"comment": f.comment} if f.comment else None,
                )
                for f in self.fields
            ]
        )

    @property
    def raw_schema(self) -> StructType:
        fields = [StructField(field.raw_name, field.raw_type) for field in self.fields]
        return StructType([StructField(LINE_NO_COL, LongType()), *fields])


TableSource = Callable[[TableSpec], DataFrame]
"""Callable that reads a table: raw rows from an export or loaded rows from a warehouse."""


def _id(name: str, comment: str | None = None) -> FieldSpec:
    return FieldSpec(name, required=True, max_length=50, comment=comment)


def _build_address_fields(prefix: str) -> tuple[FieldSpec, ...]:
    return (
        FieldSpec("zip_code", header=f"{prefix}_zip_code_prefix", max_length=10),
        FieldSpec("city", header=f"{prefix}_city", max_length=100),
        FieldSpec("state", header=f"{prefix}_state", max_length=2),
    )


CUSTOMERS = TableSpec(
    name="customers",
    comment="Buyer records with their delivery address, usually one per order",
    key=("customer_id",),
    fields=(
        _id("customer_id"),
        _id(
            "customer_unique_id", "The person, who may hold many values of customer_id"
        ),
        *_build_address_fields("customer"),
    ),
)

SELLERS = TableSpec(
    name="sellers",
    comment="Sellers and the address they ship from",
    key=("seller_id",),
    fields=(_id("seller_id"), *_build_address_fields("seller")),
)

PRODUCTS = TableSpec(
    name="products",
    comment="The catalogue: category, size of the listing and package measures",
    key=("product_id",),
    fields=(
        _id("product_id"),
        FieldSpec("category_name", header="product_category_name", max_length=100),
        # The export spells these two headers "lenght".
        FieldSpec("name_length", INTEGER, "product_name_lenght"),
        FieldSpec("description_length", INTEGER, "product_description_lenght"),
        FieldSpec("photos_qty", INTEGER, "product_photos_qty"),
        FieldSpec("weight_g", DecimalType(10, 2), "product_weight_g"),
        FieldSpec("length_cm", DecimalType(8, 2), "product_length_cm"),
        FieldSpec("height_cm", DecimalType(8, 2), "product_height_cm"),
        FieldSpec("width_cm", DecimalType(8, 2), "product_width_cm"),
    ),
)

ORDERS = TableSpec(
    name="orders",
    comment="Orders with their status and the times of each step to delivery",
    key=("order_id",),
    parents=(CUSTOMERS,),
    fields=(
        _id("order_id"),
        _id("customer_id"),
        FieldSpec(
            "order_status",
            max_length=30,
            comment="Usually created, approved, processing, shipped, delivered, canceled "
            "or unavailable",
        ),
        FieldSpec("purchase_timestamp", TIME, "order_purchase_timestamp"),
        FieldSpec("approved_at", TIME, "order_approved_at"),
        FieldSpec("carrier_delivery_timestamp", TIME, "order_delivered_carrier_date"),
        FieldSpec("customer_delivery_timestamp", TIME, "order_delivered_customer_date"),
        FieldSpec("estimated_delivery_date", TIME, "order_estimated_delivery_date"),
    ),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    comment="Units sold, each with its product, seller, price and freight",
    key=("order_id", "item_seq"),
    parents=(PRODUCTS, SELLERS, ORDERS),
    orphans_first=True,
    fields=(
        _id("order_id"),
        FieldSpec("item_seq", INTEGER, "order_item_id", required=True),
        _id("product_id"),
        _id("seller_id"),
        FieldSpec("shipping_limit", TIME, "shipping_limit_date"),
        FieldSpec("price", DecimalType(10, 2), required=True, minimum=0),
        FieldSpec("freight_value", DecimalType(10, 2), required=True, minimum=0),
    ),
)

ORDER_REVIEWS = TableSpec(
    name="order_reviews",
    comment="Buyers' ratings from 1 to 5 with optional comments; an order may have several",
    key=("review_id",),
    parents=(ORDERS,),
    fields=(
        _id("review_id"),
        _id("order_id"),
        FieldSpec("review_score", INTEGER, minimum=1, maximum=5),
        FieldSpec("comment_title", header="review_comment_title"),
        FieldSpec("comment_message", header="review_comment_message"),
        FieldSpec("creation_date", TIME, "review_creation_date"),
        FieldSpec("answer_timestamp", TIME, "review_answer_timestamp"),
    ),
)

TABLES = (CUSTOMERS, SELLERS, PRODUCTS, ORDERS, ORDER_ITEMS, ORDER_REVIEWS)
"""The loaded tables in dependency order, parents before children."""

PAYMENTS = TableSpec(
    name="order_payments",
    comment="Payments, any number per order; used as exported and never loaded",
    fields=(
        FieldSpec("order_id"),
        FieldSpec("payment_type"),
        FieldSpec("payment_installments", INTEGER),
        FieldSpec("payment_value", RAW_DECIMAL),
    ),
)

LOAD_STAGES = ((CUSTOMERS, SELLERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS, ORDER_REVIEWS))
"""Sequential load stages. Tables within a stage can be loaded in parallel."""

ORDER_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TIME),
        *(field for field in ORDERS.raw_schema if field.name != LINE_NO_COL),
    ]
)
"""Schema of a change feed record, which holds the full state of the order after the change."""

ZIP_POINT_SCHEMA = "zip_code_prefix string, lat double, lng double"

DOCUMENT_SCHEMA = """
    order_id string,
    status string,
    purchased_at string,
    customer struct<id: string, city: string, state: string>,
    seller struct<id: string, city: string, state: string>,
    product struct<id: string, category: string, weight_g: double, volume_cm3: double>,
    payment struct<type: string, value: double, installments: int>,
    delivery struct<promised_days: int, actual_days: int, late: boolean>,
    review struct<score: int, title: string, text: string>
"""

# Order statuses used in business logic. They are matched exactly.
DELIVERED = "delivered"
OPEN_STATUSES = ("created", "approved", "processing", "shipped")
ABANDONED_STATUSES = ("canceled", "unavailable")

# Defaults for missing values and labels for the two classes. Downstream consumers of the
# documents and reports expect these exact strings.
DEFAULT_CATEGORY = "sin_categoria"
DEFAULT_REVIEW_TITLE = "sin_reseña"
DEFAULT_PAYMENT_TYPE = "unknown"
ON_TIME_LABEL = "A tiempo"
LATE_LABEL = "Tardío"
