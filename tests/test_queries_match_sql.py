"""Verify that each built-in query with a reference SQL file returns the same rows as that SQL."""

from functools import partial
from pathlib import Path

import pytest

import doorstep.plans
from doorstep.plans.catalogue import discover_queries
from doorstep.plans.sql import load_query_sql
from doorstep.session import concurrently
from tests.support import (
    NO_BROADCAST_CONF,
    NO_COALESCE_CONF,
    assert_matches_sql,
    get_physical_plan,
    recorded_plans,
    settings,
)

SQL_FILES = Path(doorstep.plans.__file__).parent.glob("*/*.sql")
QUERY_NAMES = sorted(f"{file.parent.name}/{file.stem}" for file in SQL_FILES)
AFTER_FEED_QUERIES = {"operations/refresh_documents", "operations/apply_order_feed"}
UNSCALABLE_PLAN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_sql_on_sample_messy_and_empty_data(
    spark, sample_dir, messy_dir, empty_dir, name
):
    query = discover_queries()[Path(name).name]
    sql = load_query_sql(name, after_feed=name in AFTER_FEED_QUERIES)

    def check_query(data_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, data_dir, sql)
        plans.append(get_physical_plan(result_df))

    with recorded_plans(spark) as plans:
        concurrently(
            spark,
            [partial(check_query, path) for path in (sample_dir, messy_dir, empty_dir)],
        )
    assert not [
        operator
        for operator in UNSCALABLE_PLAN_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize(
    "name",
    [
        "documents/cleaned_lines",
        "loading/load_order_items",
        "logistics/daily_open_backlog",
        "logistics/seller_customer_distance",
        "logistics/seller_history_features",
        "models/label_encode",
    ],
)
def test_matches_sql_without_broadcast_or_partition_coalescing(spark, messy_dir, name):
    with settings(spark, NO_COALESCE_CONF | NO_BROADCAST_CONF):
        result_df = discover_queries()[Path(name).name](spark, messy_dir)
        assert_matches_sql(result_df, messy_dir, load_query_sql(name))


def test_report_scans_only_required_sources_once(spark, sample_dir):
    plan = get_physical_plan(discover_queries()["top_late_states"](spark, sample_dir))
    assert plan.count("FileScan") == 5
    assert "review_id" not in plan
    assert "payment_value" not in plan


def test_reject_ledger_joins_once_per_foreign_key(spark, messy_dir):
    with settings(spark, NO_BROADCAST_CONF), recorded_plans(spark) as plans:
        discover_queries()["reject_ledger"](spark, messy_dir)
    # Five foreign key joins, plus one duplicate key join for each of the six tables.
    assert sum(plan.count("Join ") for plan in plans) == 5 + 6
