"""Standard reports computed directly from the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.reports import run_reports
from doorstep.plans import inputs
from doorstep.reports import deliveries, exploration, lines, orders
from doorstep.schema import ORDERS
from doorstep.session import new_scratch_path


def late_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, delivery count and late percentage per order status."""
    return orders.late_by_status(inputs.tables(spark, data_dir)(ORDERS))


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and mean score per raw product category, lowest score first."""
    return orders.category_review_scores(inputs.sales(spark, data_dir))


def state_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer states by order count, with their mean item price."""
    return orders.state_ticket(inputs.sales(spark, data_dir))


def status_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with items and compute their item-weighted mean score per order status."""
    return orders.status_review_scores(inputs.sales(spark, data_dir))


def late_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall late rate at line level and at document level."""
    return lines.late_summary(inputs.sales(spark, data_dir))


def describe_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact line-level statistics for actual and promised days, before any clipping."""
    return lines.describe_delivery_days(inputs.sales(spark, data_dir))


def line_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned lines by payment type, by late flag and for the five most common categories."""
    return lines.line_value_counts(inputs.sales(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of on-time and late orders."""
    return exploration.class_balance(inputs.documents(spark, data_dir))


def promised_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of promised days for each class, over that class's range."""
    return exploration.promised_days_histogram(inputs.documents(spark, data_dir))


def score_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate review scores against the late flag."""
    return exploration.score_crosstab(inputs.documents(spark, data_dir))


def state_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer states by late rate."""
    return exploration.state_late_rate(inputs.documents(spark, data_dir))


def delivery_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare on-time and late orders, including their mean delivery days."""
    return deliveries.delivery_split(inputs.documents(spark, data_dir))


def top_late_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer states by late order count, with the delay in days."""
    return deliveries.top_late_states(inputs.documents(spark, data_dir))


def worst_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 categories with the lowest mean review score."""
    return deliveries.worst_categories(inputs.documents(spark, data_dir))


def problem_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten late orders with low review scores, including the fields needed for follow-up."""
    return deliveries.problem_orders(inputs.documents(spark, data_dir))


def problem_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late orders with low review scores, both excluding and including unreviewed orders."""
    return deliveries.document_totals(inputs.documents(spark, data_dir)).drop(
        "documents"
    )


def delivery_day_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders by delivery days, using weekly and then monthly ranges."""
    return deliveries.delivery_day_buckets(inputs.documents(spark, data_dir))


def delivery_day_buckets_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders by delivery days, using five-day ranges and wider ones for the tail."""
    documents = inputs.documents(spark, data_dir)
    return deliveries.delivery_day_buckets(documents, deliveries.FIVE_DAY_BOUNDS)


def late_sellers_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by late order count, among those with at least 20 orders."""
    return deliveries.late_sellers_by_count(inputs.documents(spark, data_dir))


def late_sellers_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by late rate, among those with at least 20 orders."""
    return deliveries.late_sellers_by_rate(inputs.documents(spark, data_dir))


def run_document_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents, publish the six standard reports and return all report rows."""
    return run_reports(
        inputs.create_document_table(spark, data_dir), new_scratch_path(spark)
    )
