"""Transformations for the orders change feed. All accept batch or streaming DataFrames."""

from pyspark.sql import DataFrame

from doorstep.etl.conform import rename_select
from doorstep.etl.rules import violates_rule
from doorstep.operators.dedup import deduplicate_by_max
from doorstep.operators.joins import fk_filter
from doorstep.schema import ORDERS


def filter_valid_updates(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep updates that pass the order validation rules and reference an existing customer."""
    return fk_filter(
        updates.filter(~violates_rule(ORDERS, updates)), customers, "customer_id"
    )


def as_orders(updates: DataFrame) -> DataFrame:
    """Rename update columns to match the orders table, keeping `update_id` and `changed_at`."""
    return rename_select(ORDERS, updates, keep=["update_id", "changed_at"])


def latest_orders(updates: DataFrame) -> DataFrame:
    """Return the state of each order as of its latest update."""
    return latest_version_per_order(as_orders(updates))


def latest_version_per_order(versions: DataFrame) -> DataFrame:
    """Return the latest row per order by `changed_at`, breaking ties by highest `update_id`."""
    return deduplicate_by_max(versions, ["order_id"], ["changed_at", "update_id"])
