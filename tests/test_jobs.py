"""Tests for batch job outputs, failure recovery and idempotency."""

import os
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, mode, pmod

from doorstep.etl.conform import screen
from doorstep.etl.documents import order_documents
from doorstep.etl.sales import Sales
from doorstep.jobs import documents, incremental, load, reports, validate
from doorstep.jobs.backfill import MonthlyHistory, list_months, purchase_month
from doorstep.plans.sql import load_query_sql
from doorstep.schema import (
    CUSTOMERS,
    LINE_NO_COL,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    TABLES,
)
from doorstep.sources.csv import create_csv_source
from doorstep.sources.parquet import create_parquet_source, read_order_updates
from doorstep.sources.tables import StoredTable
from doorstep.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    fetch_sql_rows,
)

DIGEST_COLUMNS = {
    "delivery_split": ("label", "mean_days"),
    "top_late_states": ("customer_state", "mean_extra_days"),
    "worst_categories": ("category", "mean_score"),
    "problem_orders": ("order_id", "review.score"),
    "delivery_day_buckets": ("bucket", "NULL"),
    "late_sellers_by_count": ("seller_id", "late_pct"),
}


@pytest.fixture(scope="module")
def exports(spark, messy_dir):
    return create_parquet_source(spark, messy_dir)


@pytest.fixture(scope="module")
def filled_folder(spark, exports, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("filled")))
    load.load_all(warehouse, exports)
    documents.build_documents(Sales(warehouse.read, exports), warehouse.documents)
    return warehouse.location


@pytest.fixture
def warehouse(spark, filled_folder, tmp_path):
    return Warehouse(spark, str(shutil.copytree(filled_folder, tmp_path / "warehouse")))


def test_documents_from_stored_tables_match_documents_from_exports(
    warehouse, messy_dir
):
    sql = load_query_sql("documents/build_order_documents")
    assert_matches_sql(warehouse.documents.read(), messy_dir, sql)


def test_quarantine_stores_all_rejected_rows_unmodified(warehouse, exports):
    report = {row.table_name: row for row in warehouse.load_report.read().collect()}
    for spec in TABLES:
        raw = exports(spec)
        rejected = warehouse.quarantine(spec.name).read()
        assert_same_rows(
            rejected.drop("reason"), raw.join(rejected, LINE_NO_COL, "left_semi")
        )
        counts = (raw.count(), warehouse.table(spec).count(), rejected.count())
        assert report[spec.name][1:4] == counts


def test_interrupted_reload_is_not_reported_as_complete(warehouse, exports):
    assert load.loaded_orders(warehouse) > 0
    stages = load.load_in_stages(warehouse, exports)
    assert ORDERS in next(stages) + next(stages)
    assert warehouse.table(ORDERS).count() > 0
    assert load.loaded_orders(warehouse) == 0


def test_reload_overwrites_instead_of_appending(warehouse, exports):
    assert_same_rows(warehouse.load_report.read(), load.load_all(warehouse, exports))


def test_missing_export_fails_before_any_overwrite(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load.ingest_all(spark, str(tmp_path), warehouse.location)
    assert load.loaded_orders(warehouse) > 0


def test_csv_row_with_type_mismatch_is_quarantined(spark, warehouse, tmp_path):
    lines = [
        ",".join(PRODUCTS.raw_schema.names),
        "1,good,,,,,5,,,",
        "2,bad,,,,,heavy,,,",
    ]
    (tmp_path / "products.csv").write_text("\n".join(lines))
    load.load_table(
        warehouse, PRODUCTS, create_csv_source(spark, str(tmp_path))(PRODUCTS)
    )
    assert_same_rows(
        warehouse.read(PRODUCTS).select("product_id", "weight_g"), [("good", 5)]
    )
    rejected = warehouse.quarantine(PRODUCTS.name).read().select("reason", "unparsed")
    assert_same_rows(rejected, [("broken_rule", '{"product_weight_g":"heavy"}')])


def test_repeated_reset_leaves_empty_tables_with_comments(spark, warehouse):
    load.reset(warehouse)
    load.reset(warehouse)
    assert not warehouse.documents.exists()
    for spec in TABLES:
        table_dir = f"{warehouse.location}/tables/{spec.name}"
        df = StoredTable(spark, table_dir).read()
        assert (df.count(), df.schema) == (0, spec.schema)
        assert Path(table_dir, "_COMMENT").read_text() == spec.comment


def test_registered_tables_stay_in_sync_with_warehouse_at_relative_path(
    spark, warehouse
):
    warehouse = Warehouse(spark, os.path.relpath(warehouse.location))
    load.register_tables(warehouse, "shop")
    assert spark.catalog.getTable("shop.orders").description == ORDERS.comment
    assert spark.table("shop.orders").count() == warehouse.table(ORDERS).count() > 0
    assert spark.table("shop.order_items").dtypes == warehouse.read(ORDER_ITEMS).dtypes

    changes = warehouse.read(ORDERS).filter("order_status != 'delivered'")
    changes = changes.withColumn("approved_at", lit(None))
    warehouse.table(ORDERS).merge(changes, delete_when="order_status < 'p'")
    merged = warehouse.read(ORDERS)
    assert_same_rows(spark.table("shop.orders"), merged)
    load.register_tables(warehouse, "shop")
    assert_same_rows(spark.table("shop.orders"), merged)
    load.reset(Warehouse(spark, warehouse.location))
    assert spark.table("shop.orders").count() == 0


def test_stored_items_are_deduplicated_by_order_before_join(warehouse):
    plan = get_physical_plan(Sales(warehouse.read).first_items)
    assert plan.rindex("Join ") < plan.index("WindowGroupLimit")


def test_validation_detects_orphans_and_sorts_order_lines_view(spark, warehouse):
    for parent, child in ((CUSTOMERS, ORDERS), (PRODUCTS, ORDER_ITEMS)):
        key = col(parent.key[0])
        most_frequent_key = warehouse.read(child).agg(mode(key)).first()[0]
        warehouse.table(parent).replace(
            warehouse.read(parent).filter(key != most_frequent_key)
        )
    failed = validate.validate_tables(warehouse).filter("NOT passed").collect()
    assert {check.check_name for check in failed} == {"orphan_orders", "orphan_items"}

    view_path = StoredTable(
        spark, f"{warehouse.location}/validation/order_lines"
    ).compact()
    timestamps = pq.read_table(view_path)["purchase_timestamp"].to_pylist()
    assert timestamps == sorted(filter(None, timestamps)) + [None] * timestamps.count(
        None
    )


def test_standard_reports_are_published_idempotently(
    spark, warehouse, messy_dir, tmp_path
):
    digest = reports.run_reports(warehouse.documents, str(tmp_path)).collect()
    assert_same_rows(reports.run_reports(warehouse.documents, str(tmp_path)), digest)
    row_counts = Counter(row.report for row in digest)
    assert len(row_counts) == 6
    for name, row_count in row_counts.items():
        report_df = StoredTable(spark, f"{tmp_path}/{name}").read()
        assert_matches_sql(report_df, messy_dir, load_query_sql(f"reports/{name}"))
        item, metric = DIGEST_COLUMNS[name]
        digest_rows = [
            (row.position, row.item, row.metric) for row in digest if row.report == name
        ]
        assert_same_rows(
            report_df.selectExpr("position", item, f"double({metric})"), digest_rows
        )
        assert len(digest_rows) == row_count
    totals = StoredTable(spark, f"{tmp_path}/totals").read().first()
    for name in ("delivery_split", "delivery_day_buckets"):
        assert (
            sum(row.orders for row in digest if row.report == name) == totals.documents
        )


def test_apply_feed_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, exports, messy_dir
):
    updates = read_order_updates(spark, messy_dir)
    # Simulate an earlier run that was interrupted after its first step.
    incremental.upsert_orders(warehouse, updates)
    incremental.apply_feed(warehouse, exports, updates)
    expected = fetch_sql_rows(messy_dir, "FROM order_documents", after_feed=True)
    assert_same_rows(warehouse.documents.read(), expected)
    assert_same_rows(order_documents(Sales(warehouse.read, exports)), expected)
    rerun_df = incremental.upsert_orders(warehouse, updates)
    assert rerun_df.select("action").distinct().collect() == [("unchanged",)]


def test_out_of_order_feed_batches_match_single_run(
    spark, warehouse, exports, messy_dir
):
    def simulate_crash(*_):
        raise OSError("power cut")

    updates = read_order_updates(spark, messy_dir)
    first, second, third = (
        updates.filter(pmod(F.hash("update_id"), 3) == n) for n in range(3)
    )
    incremental.apply_feed(warehouse, exports, third)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(incremental, "_reload", simulate_crash)
        incremental.apply_feed(warehouse, exports, first)
    for batch in (second, first.union(third)):
        incremental.apply_feed(warehouse, exports, batch)

    stored_tables = {
        "loaded_orders": warehouse.read(ORDERS),
        "loaded_items": warehouse.read(ORDER_ITEMS),
        "loaded_reviews": warehouse.read(ORDER_REVIEWS),
        "order_documents": warehouse.documents.read(),
    }
    for name, df in stored_tables.items():
        assert_same_rows(df, fetch_sql_rows(messy_dir, f"FROM {name}", after_feed=True))
    for spec in (ORDER_ITEMS, ORDER_REVIEWS):
        rejected = warehouse.quarantine(spec.name).read()
        raw = exports(spec)
        assert_same_rows(
            rejected, screen(spec, raw, warehouse.read).filter("reason IS NOT NULL")
        )
        assert warehouse.table(spec).count() + rejected.count() == raw.count()
    invalid_updates_sql = """
        SELECT update_id FROM updates
        WHERE (customer_id IN (SELECT customer_id FROM loaded_customers)) IS NOT TRUE
           OR length(order_id) > 50 OR length(order_status) > 30"""
    quarantined = warehouse.quarantine("order_updates").read().select("update_id")
    assert_same_rows(quarantined, fetch_sql_rows(messy_dir, invalid_updates_sql))


def test_reconciliation_reports_stale_fields_without_modifying_data(
    warehouse, exports, tmp_path
):
    sales = Sales(warehouse.read, exports)
    table = warehouse.documents
    assert documents.reconcile_documents(
        sales, table, str(tmp_path / "audit")
    ).isEmpty()
    first_order_df = table.read().orderBy("order_id").limit(1)
    order_id, city = first_order_df.select("order_id", "seller.city").first()
    modified_columns = {
        "product": col("product").withField("volume_cm3", lit(2.5e17)),
        "seller": col("seller").withField("city", lit(" elsewhere")),
    }
    table.merge(first_order_df.withColumns(modified_columns))
    files_before = table.read().inputFiles()
    diffs = documents.reconcile_documents(
        sales, table, str(tmp_path / "audit")
    ).collect()
    volume_diff, seller_diff = sorted(diffs)
    assert volume_diff[:4] == (
        order_id,
        "product.volume_cm3",
        "differs",
        "250000000000000000",
    )
    assert seller_diff == (order_id, "seller.city", "differs", " elsewhere", city)
    assert sorted(table.read().inputFiles()) == sorted(files_before)


def test_backfill_resumes_and_overwrites_only_selected_months(
    spark, warehouse, tmp_path
):
    source_df = warehouse.documents.read()
    history = MonthlyHistory(spark, str(tmp_path / "history"))
    first, second, third, *rest = list_months(source_df)
    assert history.backfill(source_df, max_months=2) == [first, second]
    assert history.backfill(source_df) == [third, *rest]
    assert history.backfill(source_df) == []
    assert_same_rows(history.read(), source_df)

    files_before = history.read(first=rest[0]).inputFiles()
    corrected_df = source_df.filter((purchase_month() != second) & col("delivery.late"))
    history.backfill(corrected_df, first=second, last=third, replace=True)
    assert history.read(first=rest[0]).inputFiles() == files_before
    assert_same_rows(
        history.read(second, third), corrected_df.filter(purchase_month() == third)
    )
    run_by_month = dict(
        history.summary().select("purchase_month", "written_by").collect()
    )
    assert run_by_month == {first: 1, third: 4} | dict.fromkeys(rest, 2)
