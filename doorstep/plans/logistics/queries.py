"""Queries that analyze delivery delays by route, period, seller and buyer."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.ml import delay_effects, enrichment
from doorstep.plans import inputs
from doorstep.reports import buyers, logistics
from doorstep.schema import ORDER_ITEMS, ORDERS
from doorstep.session import new_scratch_path
from doorstep.sources.parquet import read_zip_points
from doorstep.sources.tables import publish


def calendar_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rates by purchase weekday, month of year and calendar month."""
    return logistics.calendar_late_rates(inputs.records(spark, data_dir))


def route_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays, delivery days, and handling and transit hours per state-to-state route."""
    return logistics.route_delivery_times(inputs.records(spark, data_dir))


def route_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest promised delivery time that 90% of each route's orders would meet."""
    return logistics.route_promises(inputs.records(spark, data_dir))


def late_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group late orders by whether the seller met the carrier handover deadline."""
    return logistics.late_causes(inputs.records(spark, data_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of delivery hours per customer state."""
    return logistics.approx_delivery_quantiles(inputs.records(spark, data_dir))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return logistics.daily_open_backlog(inputs.tables(spark, data_dir)(ORDERS))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, missed handovers, late deliveries and mean review score per seller."""
    return logistics.seller_scorecard(inputs.sales(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers and products with at least 1% of all items each, with approximate counts."""
    return logistics.approx_heavy_hitters(inputs.tables(spark, data_dir)(ORDER_ITEMS))


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between seller and customer zip codes for each delivered order."""
    locations = enrichment.zip_locations(read_zip_points(spark, data_dir))
    return enrichment.with_distance(inputs.records(spark, data_dir), locations).select(
        "order_id", "customer_zip", "seller_zip", "distance_km"
    )


def seller_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time seller delivery features as of each order's purchase time."""
    history = enrichment.seller_history_features(inputs.records(spark, data_dir))
    return publish(history, new_scratch_path(spark))


def seller_state_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller and customer state effects on delivery days, each adjusted for the other."""
    return delay_effects.seller_state_delay_effects(inputs.documents(spark, data_dir))


def repeat_purchase_after_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat buyers by the lateness and review score of their first delivery."""
    return buyers.repeat_purchase_after_late(inputs.sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, both overall and with a late delivery."""
    return buyers.approx_distinct_buyers(inputs.sales(spark, data_dir))
