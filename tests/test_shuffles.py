"""Verify that optimizations avoid unnecessary shuffles and scans without changing results."""

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from doorstep.etl import full_documents
from doorstep.etl.conform import screen
from doorstep.etl.documents import order_documents
from doorstep.etl.lines import is_open
from doorstep.jobs import training
from doorstep.jobs.validate import validate_tables
from doorstep.ml.features import purchase_time_rows
from doorstep.ml.models import Scorer
from doorstep.operators import joins, sieves
from doorstep.plans import inputs
from doorstep.plans.documents.queries import cleaned_lines
from doorstep.schema import ORDERS, TABLES
from doorstep.sources import tables
from doorstep.sources.csv import read_csv
from tests.support import (
    NO_BROADCAST_CONF,
    SMALL_FOREST_LEARNER,
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    settings,
)


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.mark.parametrize("words", [sieves.MAX_WORDS, 1])
def test_screen_validates_all_rows_but_checkpoints_only_reject_candidates(
    spark, monkeypatch, words
):
    raw_df = spark.range(5_000).selectExpr(
        "id AS line_no",
        "string(nullif(id % 4990, 70)) AS order_id",
        "string(nullif(id, 50)) AS customer_id",
        "repeat('x', if(id = 60, 31, 1)) AS order_status",
    )
    customers_df = spark.range(1, 5_000).select(
        col("id").cast("string").alias("customer_id")
    )
    checkpointed_dfs = []
    original_checkpoint = type(raw_df).checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(raw_df), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(sieves, "MAX_WORDS", words)
    validated_df = screen(ORDERS, raw_df.to(ORDERS.raw_schema), lambda _: customers_df)
    reasons = {
        0: "missing_parent",
        50: "missing_parent",
        60: "broken_rule",
        70: "null_key",
    }
    reasons |= dict.fromkeys(range(4_990, 5_000), "repeated_key")
    expected = [(line_no, reasons.get(line_no)) for line_no in range(5_000)]
    assert_same_rows(validated_df.select("line_no", "reason"), expected)
    assert max(df.count() for df in checkpointed_dfs) < 2_500


def test_validation_joins_sellers_once_across_reports(spark, messy_dir):
    warehouse = inputs.create_warehouse_with_tables(spark, messy_dir, TABLES)
    with recorded_plans(spark) as plans:
        validate_tables(warehouse)
    plan_lines = [line for plan in plans for line in plan.splitlines()]
    assert sum("Join " in line and "seller_id" in line for line in plan_lines) == 1


def test_large_merge_skips_join_for_unaffected_rows(spark, monkeypatch, tmp_path):
    df = spark.range(1_000).selectExpr("nullif(id, 5) AS key", "id AS value")
    table = tables.StoredTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"]
    )
    table.replace(df)
    table.merge(
        df.filter("value < 10").withColumn("value", lit(-1)), delete_when="key = 0"
    )
    monkeypatch.setattr(tables, "SIEVE_FROM_BYTES", 0)
    merged_df = table.read()
    assert_same_rows(
        merged_df, df.filter("value > 0").selectExpr("key", "if(value < 10, -1, value)")
    )
    plan = get_physical_plan(table.read())
    assert plan.index("FileScan") < plan.index("Join ")


def test_large_change_set_prefilters_rows_before_join(spark, monkeypatch):
    input_counts = []
    original_fk_filter = joins.fk_filter

    def fk_filter_spy(df, changes_df, key):
        input_counts.append(df.count())
        return original_fk_filter(df, changes_df, key)

    monkeypatch.setattr(joins, "fk_filter", fk_filter_spy)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    changes_df = spark.range(0, 10_000, 50)
    assert_same_rows(
        joins.filter_by_changed_keys(spark.range(10_000), changes_df, "id", 200),
        changes_df,
    )
    assert 200 <= input_counts[0] < 600


def test_csv_row_numbering_avoids_shuffle_joins(spark, tmp_path):
    (tmp_path / "names.csv").write_text("name\nc\na\nb\n")
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("line_no bigint, name string")
    )
    join_lines = [
        line for line in get_physical_plan(df).splitlines() if "Join " in line
    ]
    assert all("BroadcastHashJoin" in line for line in join_lines)
    assert_same_rows(df.select("line_no", "name"), [(1, "c"), (2, "a"), (3, "b")])


def test_pagination_skips_ranking_for_single_page_lists(spark, messy_dir, monkeypatch):
    input_counts = []
    original_running_totals = full_documents.running_totals

    def running_totals_spy(df, *args):
        input_counts.append(df.count())
        return original_running_totals(df, *args)

    monkeypatch.setattr(full_documents, "running_totals", running_totals_spy)
    pages_df = full_documents.paged_order_documents(
        inputs.read_wide_sales(spark, messy_dir), 100_000
    )
    assert input_counts == [0, 0, 0]
    expected_df = full_documents.full_order_documents(inputs.sales(spark, messy_dir))
    assert_same_rows(pages_df.drop("page"), expected_df)


def test_cleaned_lines_joins_customers_once_and_ranks_only_duplicate_candidates(
    spark, sample_dir
):
    plan_lines = get_physical_plan(cleaned_lines(spark, sample_dir)).splitlines()
    assert sum("Join " in line and "customer_id" in line for line in plan_lines) == 1
    assert any("Filter" in line and "xxhash64(review_id" in line for line in plan_lines)


def test_reading_rejects_does_not_rescan_source(spark, tmp_path):
    spark.range(100).selectExpr(
        "id AS line_no",
        "string(nullif(id, 70)) AS order_id",
        "string(id) AS customer_id",
        "repeat('x', if(id = 60, 31, 1)) AS order_status",
    ).to(ORDERS.raw_schema).write.parquet(f"{tmp_path}/orders")
    raw_df = spark.read.parquet(f"{tmp_path}/orders")
    rejects_df = screen(ORDERS, raw_df, lambda _: raw_df.select("customer_id")).filter(
        "reason IS NOT NULL"
    )
    assert "FileScan" not in get_physical_plan(rejects_df)
    assert_same_rows(
        rejects_df.select("line_no", "reason"), [(60, "broken_rule"), (70, "null_key")]
    )


def test_score_open_orders_prefilters_sales_at_scan(
    spark, messy_dir, monkeypatch, tmp_path
):
    sales = inputs.sales(spark, messy_dir)
    model_path = f"{tmp_path}/model"
    captured_sales = []
    training.save_purchase_time_model(
        order_documents(sales), model_path, SMALL_FOREST_LEARNER
    )

    def order_documents_spy(filtered_sales, orders):
        captured_sales.append(filtered_sales)
        return order_documents(filtered_sales, orders)

    monkeypatch.setattr(training, "order_documents", order_documents_spy)
    scores_df = training.score_open_orders(sales, model_path, f"{tmp_path}/scores")
    (filtered_sales,) = captured_sales
    assert 0 < filtered_sales.first_items.count() < sales.first_items.count() / 2
    assert 0 < filtered_sales.payments.count() < sales.payments.count() / 2
    plan = get_physical_plan(filtered_sales.first_items)
    assert (
        plan.rindex("Join ") < plan.index("xxhash64(order_id") < plan.index("FileScan")
    )
    features_df = purchase_time_rows(
        order_documents(sales, sales.orders.filter(is_open()))
    )
    expected_df = (
        Scorer.load(spark, model_path)
        .score(features_df)
        .select("order_id", "probability")
    )
    assert_same_rows(scores_df.select("order_id", "probability"), expected_df)
