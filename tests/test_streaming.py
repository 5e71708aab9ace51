"""Verify streaming/batch parity despite duplicates, out-of-order events, restarts and crashes."""

import os
import random
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from doorstep.etl.conform import screen
from doorstep.etl.documents import order_documents
from doorstep.etl.sales import RawSales, with_customer
from doorstep.etl.updates import as_orders
from doorstep.jobs.training import save_purchase_time_model
from doorstep.ml.features import purchase_time_rows
from doorstep.operators.frames import create_dataframe
from doorstep.plans import inputs
from doorstep.schema import (
    CUSTOMERS,
    LINE_NO_COL,
    ORDER_REVIEWS,
    ORDER_UPDATE_SCHEMA,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from doorstep.session import materialize
from doorstep.sources import buckets
from doorstep.sources.parquet import create_parquet_source, read_order_updates
from doorstep.sources.tables import StoredTable
from doorstep.streaming.alerts import ProblemAlerts, match_problem_events
from doorstep.streaming.core import review_feed, update_feed
from doorstep.streaming.orders import DailyLateCounts, OrderStates, OverdueOrders
from doorstep.streaming.reviews import ReviewLoader
from doorstep.streaming.scoring import OrderScores
from doorstep.streaming.sellers import LateSellers
from tests.support import (
    NO_COALESCE_CONF,
    SMALL_FOREST_LEARNER,
    assert_same_rows,
    recorded_plans,
    settings,
    fetch_sql_rows,
)

LATEST_UPDATE_PREDICATE = "row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1"
LATE_PREDICATE = "customer_delivery_timestamp > estimated_delivery_date"


@pytest.fixture(autouse=True)
def two_state_stores_and_several_buckets(spark, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 200)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def sales(spark, messy_dir):
    warehouse = inputs.create_warehouse_with_tables(
        spark, messy_dir, (CUSTOMERS, SELLERS, PRODUCTS, ORDERS)
    )
    return RawSales(create_parquet_source(spark, messy_dir), warehouse.read)


@contextmanager
def crash_after_merges(count):
    """Inject a failure after `count` committed merges and assert that the streaming query fails."""
    original_merge = StoredTable.merge
    merged_tables = []

    def merge_then_crash(table, *args, **kwargs):
        original_merge(table, *args, **kwargs)
        merged_tables.append(table)
        if len(merged_tables) == count:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "merge", merge_then_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


@pytest.fixture
def replay(spark, messy_dir, tmp_path):
    """Return a runner that feeds a job three out-of-order batches, crashing in each of the last two."""

    def write_batch(batch_index):
        for name in ("order_updates", "raw_order_reviews"):
            source_table = pq.read_table(f"{messy_dir}/{name}.parquet")
            (tmp_path / name).mkdir(exist_ok=True)
            batch = source_table.take(list(range(batch_index, len(source_table), 3)))
            file = tmp_path / name / f"{batch_index}.parquet"
            pq.write_table(batch, file)
            # Backdate each file a month more than the previous one to simulate late arrival.
            os.utime(file, (0, file.stat().st_mtime - batch_index * 30 * 86_400))

    def run_replay(make_job, merges_per_batch=1):
        def restart_job():
            updates = update_feed(spark, f"{tmp_path}/order_updates", files_per_batch=1)
            reviews = review_feed(
                spark, f"{tmp_path}/raw_order_reviews", files_per_batch=1
            )
            job = make_job(updates, reviews, f"{tmp_path}/job")
            job.catch_up()
            return job

        write_batch(0)
        write_batch(1)
        with crash_after_merges(merges_per_batch + 1):
            restart_job()
        write_batch(2)
        with crash_after_merges(2 * merges_per_batch):
            restart_job()
        return restart_job()

    return run_replay


def test_streaming_review_load_matches_batch(replay, sales, messy_dir):
    job = replay(
        lambda _, reviews, job_dir: ReviewLoader(
            reviews, sales.tables(ORDERS), job_dir
        ),
        3,
    )
    assert_same_rows(job.result(), fetch_sql_rows(messy_dir, "FROM loaded_reviews"))
    validated_df = screen(ORDER_REVIEWS, sales.exports(ORDER_REVIEWS), sales.tables)
    assert_same_rows(job.quarantine.read(), validated_df.filter("reason IS NOT NULL"))


def test_order_states(replay, messy_dir):
    expected_sql = f"""
        SELECT order_id, order_status, update_id, coalesce({LATE_PREDICATE}, false), count(*) OVER own,
               min(changed_at) OVER own, changed_at
        FROM updates WINDOW own AS (PARTITION BY order_id) QUALIFY {LATEST_UPDATE_PREDICATE}"""
    job = replay(lambda updates, _, job_dir: OrderStates(updates, job_dir))
    assert_same_rows(job.result(), fetch_sql_rows(messy_dir, expected_sql))


def test_daily_late_counts(replay, sales, messy_dir):
    expected_sql = f"""
        SELECT changed_at::DATE, state, count(*),
               count(customer_delivery_timestamp) FILTER (order_status = 'delivered'),
               count(*) FILTER (order_status = 'delivered' AND {LATE_PREDICATE})
        FROM updates LEFT JOIN loaded_customers USING (customer_id) GROUP BY ALL"""
    job = replay(
        lambda updates, _, job_dir: DailyLateCounts(
            updates, sales.tables(CUSTOMERS), job_dir
        )
    )
    assert_same_rows(job.result(), fetch_sql_rows(messy_dir, expected_sql))


def test_seller_totals_apply_each_update_exactly_once(replay, sales, messy_dir):
    expected_sql = (
        "SELECT seller_id, count(*), sum(late), avg(late) FROM records GROUP BY ALL"
    )
    job = replay(
        lambda updates, _, job_dir: LateSellers(updates, sales, job_dir, min_orders=1),
        2,
    )
    assert_same_rows(
        job.result(), fetch_sql_rows(messy_dir, expected_sql, after_feed=True)
    )


def test_overdue_orders(replay, messy_dir):
    expected_sql = f"""
        SELECT order_id, order_status, estimated_delivery_date,
               (epoch_us(clock) - epoch_us(estimated_delivery_date)) // 86400000000
        FROM (SELECT *, max(changed_at) OVER () AS clock FROM updates QUALIFY {LATEST_UPDATE_PREDICATE})
        WHERE order_status IN ('created', 'approved', 'processing', 'shipped')
          AND customer_delivery_timestamp IS NULL AND estimated_delivery_date < clock"""
    job = replay(lambda updates, _, job_dir: OverdueOrders(updates, job_dir))
    assert_same_rows(job.result(), fetch_sql_rows(messy_dir, expected_sql))


def test_overdue_check_uses_max_event_time_across_orders(spark, tmp_path):
    def process_update(update_id, day, order_id, status):
        timestamps = (None, None, None, None, datetime(2021, 3, 10))
        row = (update_id, datetime(2021, 3, day), order_id, "c", status, *timestamps)
        feed_dir = f"{tmp_path}/feed"
        create_dataframe(spark, [row], ORDER_UPDATE_SCHEMA).write.parquet(
            feed_dir, mode="append"
        )
        overdue_df = OverdueOrders(
            update_feed(spark, feed_dir), f"{tmp_path}/job"
        ).catch_up()
        return dict(overdue_df.select("order_id", "overdue_days").collect())

    assert process_update(1, 10, "waiting", "shipped") == {}
    assert process_update(2, 15, "other", "canceled") == {"waiting": 5}
    assert process_update(3, 11, "waiting", "canceled") == {}


def test_problem_alerts(replay, messy_dir):
    expected_sql = f"""
        SELECT order_id, review_id, min(review_score), min(update_id)
        FROM updates JOIN raw_order_reviews USING (order_id)
        WHERE order_status = 'delivered' AND {LATE_PREDICATE} AND review_id IS NOT NULL
          AND review_score IN (1, 2)
          AND abs(epoch(review_answer_timestamp) - epoch(changed_at)) <= 30 * 86400
        GROUP BY ALL"""
    assert_same_rows(
        replay(ProblemAlerts, 2).result(), fetch_sql_rows(messy_dir, expected_sql)
    )


def test_event_matching_on_hot_key_equals_brute_force(spark):
    rng = random.Random(2)

    def generate_timestamp():
        offset = timedelta(
            rng.randrange(-90, 90), microseconds=rng.choice((0, 0, 1, -1))
        )
        return datetime(1970, 1, 1) + offset

    late_updates = [
        ("hot", generate_timestamp(), update_id, None, None) for update_id in range(60)
    ]
    reviews = [
        ("hot", generate_timestamp(), None, f"r{n}", 1 + n % 2) for n in range(300)
    ]
    expected = [
        ("hot", review_id, score, min(matching_ids))
        for _, answered_at, _, review_id, score in reviews
        if (
            matching_ids := [
                n
                for _, ts, n, _, _ in late_updates
                if abs(ts - answered_at) <= timedelta(2)
            ]
        )
    ]
    with settings(spark, NO_COALESCE_CONF):
        events_df = create_dataframe(
            spark, late_updates + reviews, ProblemAlerts.SIGNALS
        )
        assert_same_rows(match_problem_events(events_df, within_days=2), expected)


def test_streamed_scores_equal_batch_scores(spark, replay, sales, messy_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    save_purchase_time_model(order_documents(sales), model_path, SMALL_FOREST_LEARNER)
    job = replay(
        lambda updates, _, job_dir: OrderScores(updates, sales, model_path, job_dir)
    )

    first_update_ids = fetch_sql_rows(
        messy_dir,
        """SELECT min(update_id) FROM updates SEMI JOIN loaded_customers USING (customer_id)
           WHERE order_status = 'created' GROUP BY order_id""",
    )
    is_first_update = col("update_id").isin(
        [update_id for (update_id,) in first_update_ids]
    )
    first_updates_df = read_order_updates(spark, messy_dir).filter(is_first_update)
    orders_df = with_customer(
        as_orders(first_updates_df.distinct()), sales.tables(CUSTOMERS)
    )
    features_df = purchase_time_rows(
        order_documents(sales, orders_df, ["update_id"]), ["update_id"]
    )
    assert job.result().count() > 100
    assert_same_rows(
        job.result(), job.scorer.score(features_df).select(*job.result().columns)
    )

    batch_df = materialize(as_orders(first_updates_df))
    with recorded_plans(spark) as plans:
        job.apply(batch_df, batch_df.count(), batch_id=9)
    assert not [
        plan for plan in plans if LINE_NO_COL in plan
    ], "A batch read an export."


def test_scorer_stores_only_values_needed_for_inference(
    spark, sales, messy_dir, tmp_path
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("doorstep.ml.models.Scorer.load", lambda *_: None)
        job = OrderScores(
            read_order_updates(spark, messy_dir), sales, "unused", str(tmp_path)
        )
    basket_counts_df = job.baskets.read().selectExpr(
        "count(order_id)", "count(product_id)"
    )
    customer_counts_df = job.customers.read().selectExpr(
        "count(customer_id)", "count(customer_unique_id)"
    )
    assert basket_counts_df.first() == (sales.first_items.count(), 0)
    assert customer_counts_df.first() == (sales.tables(CUSTOMERS).count(), 0)
