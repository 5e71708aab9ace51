"""Tests for generic operators against brute-force results, with a third of rows on one hot key."""

import random
import statistics
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, spark_partition_id

from doorstep.etl.lines import join_items_and_reviews
from doorstep.operators import joins, ordering, profiling, sampling
from doorstep.operators.dedup import dedup_keep_first, group_first, deduplicate_by_max
from doorstep.operators.frames import create_dataframe
from doorstep.operators.nested import select_nested_fields
from tests.support import (
    NO_BROADCAST_CONF,
    NO_COALESCE_CONF,
    assert_same_rows,
    get_physical_plan,
    settings,
)

LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, "", "a", "A", "b", "c", "d", "e", "f", "g"]
    values = [None, *range(-9, 10)]
    return [(rng.choice(keys), position, rng.choice(values)) for position in range(600)]


@pytest.fixture
def frame(spark, rows):
    return create_dataframe(
        spark, rows, "key string, place int, value int"
    ).repartition(5)


@pytest.fixture
def hot_children(spark):
    key = expr("if(id % 3 = 0, 0, id % 5000) AS key")
    return spark.range(0, 90_000, 1, 8).select(key, expr("md5(string(id)) AS child"))


@pytest.fixture
def grouped_parents(spark):
    duplicate_keys_df = spark.range(12_000).selectExpr("id % 6000 AS key", "id")
    return dedup_keep_first(duplicate_keys_df, ["key"], ["id"])


def test_dedup_preserves_whole_rows_including_nulls(frame, rows):
    last_by_key = {row[0]: row for row in rows}
    first_by_key = {row[0]: row for row in reversed(rows)}
    assert_same_rows(dedup_keep_first(frame, ["key"], ["place"]), first_by_key.values())
    assert_same_rows(group_first(frame, ["key"], ["place"]), first_by_key.values())
    assert_same_rows(
        deduplicate_by_max(frame, ["key"], ["place"]), last_by_key.values()
    )


@pytest.mark.parametrize("dedup", [dedup_keep_first, group_first])
def test_dedup_reduces_map_side_before_shuffle(hot_children, dedup):
    _, pre_shuffle_plan = get_physical_plan(
        dedup(hot_children, ["key"], ["child"])
    ).split("Exchange")
    assert "partial" in pre_shuffle_plan.lower()


def test_skew_safe_join_splits_hot_key_unlike_plain_join(
    spark, hot_children, grouped_parents
):
    def run_and_detect_skew(joined):
        totals = joined.agg(F.count("*"), F.max("child"), F.sum("id"))
        return totals.collect(), "skew=true" in get_physical_plan(totals)

    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        expected, skew_optimized = run_and_detect_skew(
            hot_children.join(grouped_parents, "key")
        )
        assert not skew_optimized
        assert run_and_detect_skew(
            joins.skew_safe_join(hot_children, grouped_parents, "key")
        ) == (expected, True)


def test_skew_safe_left_join_splits_hot_key(spark, hot_children, grouped_parents):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined = joins.skew_safe_left_join(grouped_parents, hot_children, "key")
        totals = joined.agg(F.count("*"), F.count("child"), F.max("child"))
        assert totals.collect()[0][:2] == (91_000, 90_000)
        assert "skew=true" in get_physical_plan(totals)


@pytest.mark.parametrize(
    "count", [joins.BROADCAST_ROW_LIMIT, joins.BROADCAST_ROW_LIMIT + 1]
)
def test_filter_by_changed_keys_broadcasts_only_within_row_limit(
    spark, frame, rows, count
):
    changes = create_dataframe(spark, zip(["a", "a", None]), "key string")
    with settings(spark, NO_BROADCAST_CONF):
        filtered_df = joins.filter_by_changed_keys(frame, changes, "key", count)
        assert_same_rows(filtered_df, [row for row in rows if row[0] == "a"])
    assert ("Broadcast" in get_physical_plan(filtered_df)) == (
        count <= joins.BROADCAST_ROW_LIMIT
    )


@pytest.mark.parametrize("grouped", [True, False])
@pytest.mark.parametrize(
    ("operator", "reduce"),
    [(ordering.running_totals, sum), (ordering.running_minima, min)],
)
def test_running_aggregates_span_range_partitions(
    frame, rows, operator, reduce, grouped
):
    values_by_key, expected = defaultdict(list), []
    for key, position, value in reversed(rows):
        values = values_by_key[key if grouped else None]
        if value is not None:
            values.append(value)
        expected.append((key, position, value, reduce(values) if values else None))
    keys = ["key"] if grouped else []
    assert_same_rows(
        operator(frame, [desc("place")], {"so_far": col("value")}, keys), expected
    )


def test_add_row_numbers_distributes_single_group_across_partitions(spark):
    single_group_df = spark.range(20_000).withColumn("key", lit("hot"))
    numbered = ordering.add_row_numbers(single_group_df, ["id"], ["key"])
    counts = numbered.groupBy(spark_partition_id()).agg(
        count_if(expr("position = id + 1"))
    )
    partition_sizes = [size for _, size in counts.collect()]
    assert sum(partition_sizes) == 20_000
    assert len(partition_sizes) >= 3


@pytest.mark.parametrize("size", [0, 1, 123, 599, 600])
def test_exact_sample_histogram_and_sort_strategies_match(frame, monkeypatch, size):
    sort_sample = frame.filter(
        sampling.build_exact_sample_filter(frame, 600, size, "place", seed=3)
    ).collect()
    monkeypatch.setattr(sampling, "SORT_LIMIT", 1)
    histogram_filter = sampling.build_exact_sample_filter(
        frame.repartition(2), 600, size, "place", seed=3
    )
    assert len(sort_sample) == size
    assert_same_rows(frame.filter(histogram_filter), sort_sample)


def test_grouped_median(frame, rows):
    groups = defaultdict(list)
    for key, _, value in rows:
        if key is not None and value is not None:
            groups[key].append(value)
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        profiling.compute_grouped_median(frame, ["key"], "value"), expected
    )


def test_weighted_statistics_match_repeated_rows(frame, rows):
    values = np.array(
        [v for _, weight, v in rows if v is not None for _ in range(weight)]
    )
    quartiles = np.percentile(values, [0, 25, 50, 75, 100])
    expected = ("value", len(values), values.mean(), values.std(ddof=1), *quartiles)
    assert_same_rows(
        profiling.describe_numeric(frame, ["value"], weight="place"), [expected]
    )


def test_stddev_of_single_value_is_null(spark):
    stats_df = profiling.describe_numeric(
        create_dataframe(spark, [(4,), (None,)], "a int"), ["a"]
    )
    assert_same_rows(stats_df, [("a", 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)])


def test_out_of_range_values_use_default_bucket(spark):
    days = create_dataframe(spark, zip([6, 7, 89, 90, -1, None]), "days int")
    buckets = profiling.count_by_bucket(days, "days", [0, 7, 14, 60, 90], "other")
    assert_same_rows(buckets, [("0", 1, 1), ("7", 1, 2), ("60", 1, 3), ("other", 3, 4)])


def test_histogram_matches_numpy_including_constant_values(spark):
    classes = {0: [5, 5, 5], 1: [1, 2, 3, 3, 8, 9]}
    df = create_dataframe(
        spark, [(c, v) for c in classes for v in classes[c]], "c int, v int"
    )
    expected = []
    for label, values in classes.items():
        counts, edges = np.histogram(values, bins=4)
        expected += [(label, i, edges[i], edges[i + 1], counts[i]) for i in range(4)]
    assert_same_rows(
        profiling.compute_class_histogram(df, "v", by="c", bins=4), expected
    )


def test_select_nested_fields_preserves_nesting_at_any_depth(spark):
    records = spark.sql(
        "SELECT 1 AS id, struct(2 AS x, struct(3 AS p, 4 AS q) AS y, 5 AS z) AS a"
    )
    assert select_nested_fields(records, ["a.y.q", "id", "a.x"]).collect() == [
        (((4,), 2), 1)
    ]
    assert select_nested_fields(records, ["a.y", "a.y.q"]).collect() == [(((3, 4),),)]


@pytest.mark.parametrize("chosen", [NO_BROADCAST_CONF, {}])
def test_skewed_order_lines_are_distributed_across_partitions(spark, chosen):
    def make_skewed_df(name, extra_rows):
        order_id_expr = "if(id < 4000, 'hot', string(id)) AS order_id"
        return spark.range(4_000 + extra_rows).selectExpr(
            order_id_expr, f"id AS {name}"
        )

    sales = SimpleNamespace(
        items=make_skewed_df("item", 100), reviews=make_skewed_df("review", 50)
    )
    with settings(spark, chosen):
        lines = join_items_and_reviews(sales.items.select("order_id").distinct(), sales)
        pair_id = expr("if(order_id = 'hot', item * 4000 + review, 0)")
        stats = (
            lines.groupBy(spark_partition_id())
            .agg(F.count("*"), F.sum(pair_id))
            .collect()
        )
    _, partition_sizes, checksums = zip(*stats, strict=True)
    assert (sum(partition_sizes), sum(checksums)) == (
        4_000**2 + 100,
        sum(range(4_000**2)),
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4
