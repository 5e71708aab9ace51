"""Tests for queries with no SQL equivalent, checked against exact values or a direct solution."""

import math
import re

import numpy as np
import pytest

from doorstep.etl.lines import CLEANED_COLUMNS
from doorstep.ml.delay_effects import seller_state_delay_effects
from doorstep.ml.logistic import FEATURES, fit_logistic_baseline
from doorstep.operators.frames import create_dataframe
from doorstep.plans.logistics import queries as logistics
from doorstep.plans.models import queries as models
from doorstep.plans.quality.queries import null_profile
from doorstep.reports.logistics import approx_heavy_hitters
from tests.support import assert_same_rows, recorded_plans, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_null_profile_counts_every_line(spark, data_dir):
    lines = fetch_sql_rows(data_dir, "FROM cleaned_lines")
    expected = [
        (name, len(lines), sum(line[index] is None for line in lines))
        for index, name in enumerate(CLEANED_COLUMNS)
        if name != "review_id"
    ]
    assert_same_rows(null_profile(spark, data_dir).drop("data_type"), expected)


def test_approx_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT category_name, count(*), count(DISTINCT customer_unique_id),
                  count(DISTINCT customer_unique_id) FILTER (late = 1)
           FROM cleaned_lines GROUP BY ROLLUP (category_name)""",
    )
    estimates = logistics.approx_distinct_buyers(spark, data_dir).collect()
    assert {category: values for category, *values in estimates} == {
        category: [
            line_count,
            *(pytest.approx(n, rel=0.05, abs=2) if n else 0 for n in buyers),
        ]
        for category, line_count, *buyers in exact
    }


def test_delivery_quantile_rank_error_is_within_one_percent(spark, data_dir):
    durations = dict(
        fetch_sql_rows(
            data_dir,
            """SELECT customer_state, list_sort(list(
                   (epoch_us(customer_delivery_timestamp) - epoch_us(purchase_timestamp)) / 3600e6))
               FROM records WHERE purchase_timestamp IS NOT NULL GROUP BY customer_state""",
        )
    )
    rows = logistics.approx_delivery_quantiles(spark, data_dir).collect()
    assert {row[0]: row.orders for row in rows} == {
        s: len(h) for s, h in durations.items()
    }
    for state, n, *estimates in rows:
        for p, estimate in zip((0.5, 0.9, 0.95), estimates, strict=True):
            low = max(math.floor((p - 0.01) * n), 1)
            high = min(math.ceil((p + 0.01) * n), n)
            assert (
                durations[state][low - 1] - 1e-9
                <= estimate
                <= durations[state][high - 1] + 1e-9
            )


def test_heavy_hitters_are_exact_within_sketch_capacity(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT kind, member, count(*), (SELECT count(*) FROM loaded_items) AS n
           FROM (SELECT unnest(['seller', 'product']) AS kind,
                        unnest([seller_id, product_id]) AS member FROM loaded_items)
           GROUP BY kind, member HAVING 100 * count(*) >= (SELECT count(*) FROM loaded_items)""",
    )
    assert_same_rows(logistics.approx_heavy_hitters(spark, data_dir), exact)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    items = spark.range(400_000).selectExpr(
        "if(id % 100 = 0, 'one percent', if(id % 250 = 1, 'too small', string(id))) AS seller_id",
        "if(id % 4 = 0, 'a quarter', string(id)) AS product_id",
    )
    assert {
        row.member: row.item_rows for row in approx_heavy_hitters(items).collect()
    } == {
        "one percent": pytest.approx(4_000, abs=200),
        "a quarter": pytest.approx(100_000, abs=200),
    }


def assert_solves_ridge_regression(effects, orders):
    levels = list(
        {level for s, t, _ in orders for level in (("seller", s), ("state", t))}
    )
    level_index = {level: index for index, level in enumerate(levels)}
    design = np.zeros((len(orders), len(levels)))
    for row, (seller, state, _) in enumerate(orders):
        design[row, [level_index["seller", seller], level_index["state", state]]] = 1
    days = np.array([order[2] for order in orders], dtype=float)
    mean = days.mean() if orders else 0.0
    coefs = np.linalg.solve(
        design.T @ design + 20 * np.eye(len(levels)), design.T @ (days - mean)
    )
    assert {(kind, level): values for kind, level, *values in effects.collect()} == {
        level: [design[:, index].sum(), pytest.approx(mean + coefs[index], abs=1e-7)]
        for level, index in level_index.items()
    }


def test_delay_effects_match_closed_form_solution(spark, data_dir):
    orders = fetch_sql_rows(
        data_dir, "SELECT seller_id, customer_state, actual_days FROM records"
    )
    assert_solves_ridge_regression(
        logistics.seller_state_delay_effects(spark, data_dir), orders
    )


def test_delay_effects_converge_when_sellers_and_states_are_confounded(spark):
    orders = (
        [("near", "AA", 2)] * 20_000 + [("far", None, 30)] * 9_000 + [("far", "AA", 9)]
    )
    documents = create_dataframe(
        spark, orders, "id string, state string, actual_days int"
    ).selectExpr(
        "struct(id) AS seller",
        "struct(state) AS customer",
        "struct(actual_days) AS delivery",
    )
    assert_solves_ridge_regression(seller_state_delay_effects(documents), orders)


def test_delay_effects_iterations_do_not_shuffle_seller_state_aggregates(
    spark, messy_dir
):
    with recorded_plans(spark) as plans:
        logistics.seller_state_delay_effects(spark, messy_dir)
    iteration_plans = [plan for plan in plans if "absorbed" in plan]
    assert len(iteration_plans) > 1
    assert not re.search(
        r"hashpartitioning\(seller.*ENSURE_REQUIREMENTS", "\n".join(iteration_plans)
    )


def odds_ratios_by_newton(rows, features):
    labels = np.array(rows, dtype=float)[:, 0]
    values = np.array(rows, dtype=float)[:, 1:]
    scale = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf)
    design = np.column_stack(
        [(values - values.mean(axis=0)) / scale, np.ones(len(labels))]
    )
    weights = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    penalty = np.diag([0.01] * len(features) + [0])
    coefs = np.zeros(len(features) + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + penalty
        gradient = design.T @ (weights * (probs - labels)) + penalty @ coefs
        coefs -= np.linalg.solve(hessian, gradient)
    return pytest.approx(
        dict(zip([*features, "intercept"], np.exp(coefs), strict=True)), rel=1e-6
    )


@pytest.mark.parametrize("data_dir", ["sample_dir", "messy_dir"], indirect=True)
def test_logistic_baseline_matches_newton_solution(spark, data_dir):
    rows = fetch_sql_rows(data_dir, f"SELECT late, {', '.join(FEATURES)} FROM features")
    odds_ratios = dict(models.logistic_baseline(spark, data_dir).collect())
    assert odds_ratios == odds_ratios_by_newton(rows, FEATURES)


def test_constant_feature_has_odds_ratio_of_one(spark):
    rows = [(int(n < 9), float(n), 0.1) for n in range(50)]
    df = create_dataframe(spark, rows, "late int, separating double, constant double")
    odds_ratios = dict(fit_logistic_baseline(df, df.columns[1:]).collect())
    assert odds_ratios == odds_ratios_by_newton(rows, df.columns[1:])
    assert odds_ratios["constant"] == 1
