"""Queries that build order lines and order documents from the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.etl import full_documents, lines
from doorstep.functions.text import normalize_category
from doorstep.jobs.documents import scan_documents, export_json
from doorstep.plans import inputs
from doorstep.schema import PRODUCTS
from doorstep.session import new_scratch_path

MODEL_FIELDS = (
    "delivery.promised_days",
    "delivery.actual_days",
    "delivery.late",
    "product.category",
    "product.weight_g",
    "product.volume_cm3",
    "customer.state",
    "seller.state",
    "payment.type",
    "payment.value",
    "payment.installments",
    "review.score",
)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to its order, customer, product, seller and reviews."""
    return lines.order_lines(inputs.read_wide_sales(spark, data_dir))


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of delivered orders, filling missing weights and volumes with 0."""
    return lines.delivered_lines(inputs.read_wide_sales(spark, data_dir))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully cleaned delivered lines with payments, day counts and the late flag."""
    return lines.cleaned_lines(inputs.read_wide_sales(spark, data_dir))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per order: first payment type, maximum installments and total value."""
    return lines.aggregate_payments(inputs.sales(spark, data_dir).payments)


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw category and the normalized form used in documents."""
    products = inputs.tables(spark, data_dir)(PRODUCTS).select(
        "product_id", "category_name"
    )
    return products.withColumn("category", normalize_category(products.category_name))


def build_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, verify and read back one nested document per delivered order."""
    return inputs.create_document_table(spark, data_dir).read()


def scan_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the nested fields needed for modelling from the stored documents."""
    return scan_documents(inputs.create_document_table(spark, data_dir), MODEL_FIELDS)


def export_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as JSON Lines and return each line with fields parsed from it."""
    return export_json(
        inputs.documents(spark, data_dir), new_scratch_path(spark)
    ).selectExpr(
        "order_id",
        "document_json",
        "delivery.late",
        "payment.value AS payment_value",
        "review.text AS review_text",
    )


def full_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with all of its items, payments and reviews as arrays."""
    return full_documents.full_order_documents(inputs.read_wide_sales(spark, data_dir))


def paged_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split full documents into bounded-size pages to handle orders too large for one record."""
    return full_documents.paged_order_documents(inputs.read_wide_sales(spark, data_dir))
