"""Tests for column expressions, covering edge cases that a naive implementation would miss."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.functions import numbers, text, times
from doorstep.operators.frames import create_dataframe

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"

DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)
"""A local time skipped by the daylight saving transition in the test session's time zone."""


def evaluate(spark, function, schema, rows):
    df = create_dataframe(spark, rows, schema)
    return (
        df.select(function(*(df[name] for name in df.columns))).toArrow()[0].to_pylist()
    )


def test_elapsed_days_are_floored_24_hour_periods(spark):
    epsilon = timedelta(microseconds=1)
    day = timedelta(days=1)
    deltas = [
        0 * day,
        timedelta(hours=2),
        -epsilon,
        day - epsilon,
        day,
        -day,
        90_000 * day - epsilon,
    ]
    starts = [datetime(2021, 3, 13, 23), DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP - day]
    rows = [(start, start + delta) for start in starts for delta in deltas]
    days = evaluate(
        spark,
        times.elapsed_days,
        TIMESTAMP_PAIR_SCHEMA,
        [*rows, (None, DST_GAP_TIMESTAMP)],
    )
    assert days == [*((end - start).days for start, end in rows), None]


def test_late_flag_requires_delivery_strictly_after_non_null_estimate(spark):
    due = DST_GAP_TIMESTAMP
    rows = [
        (due, due),
        (due + timedelta(microseconds=1), due),
        (due, None),
        (None, due),
    ]
    assert evaluate(spark, times.late_flag, TIMESTAMP_PAIR_SCHEMA, rows) == [
        False,
        True,
        False,
        False,
    ]


def test_format_timestamp_ignores_session_time_zone(spark):
    rows = zip([DST_GAP_TIMESTAMP, datetime(33, 1, 2, 3, 4, 5, 999_999), None])
    formatted = evaluate(spark, times.format_timestamp, "a timestamp_ntz", rows)
    assert formatted == ["2021-03-14 02:30:00", "0033-01-02 03:04:05", None]


def test_parse_timestamp_accepts_only_valid_values_in_supported_formats(spark):
    valid = {
        "2021-03-14 02:30:00": DST_GAP_TIMESTAMP,
        "2021-03-14T02:30:00": DST_GAP_TIMESTAMP,
        "2020-02-29": datetime(2020, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "2021-1-1",
        "2021-01-01 24:00:00",
        "2021-01-01\n",
    ]
    invalid.append("202\N{ARABIC-INDIC DIGIT ONE}-01-01")
    parsed = evaluate(spark, times.parse_timestamp, "a string", zip([*valid, *invalid]))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_normalize_category_handles_spelling_variants(spark):
    spellings = {
        " Móveis Decoração ": "moveis_decoração",
        "\N{NO-BREAK SPACE}A  B\tC\n": "a__b\tc",
        "ÜÁÉÓÍ": "uaeoí",
        "e\N{COMBINING ACUTE ACCENT}": "e\N{COMBINING ACUTE ACCENT}",
        " \t": "",
        None: "sin_categoria",
    }
    normalized = evaluate(spark, text.normalize_category, "a string", zip(spellings))
    assert normalized == list(spellings.values())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZ_ÓÜíİΣß😀 \t\n\xa0", max_size=8), min_size=20, max_size=40))
def test_normalize_category_ignores_padding_and_is_idempotent(spark, names):
    once = evaluate(spark, text.normalize_category, "a string", zip(names))
    padded = [f"\N{EM SPACE} {name}\r\n" for name in names]
    assert (
        evaluate(spark, text.normalize_category, "a string", zip(padded + once))
        == once + once
    )


def test_exact_ratio_rounds_half_up(spark):
    pairs = [(n, d) for n in range(0, 2_000, 7) for d in (1, 3, 8, 200)]
    pairs.append((10**15 + 1, 8 * 10**14))
    ratios = evaluate(
        spark,
        lambda a, b: numbers.exact_ratio(a, b, 10),
        "a long, b long",
        [*pairs, (1, 0)],
    )
    expected = [
        (Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, d in pairs
    ]
    assert ratios == [*expected, None]


def test_round_metric_matches_numpy(spark):
    values = [n / d for n in range(-300, 300) for d in (8, 40, 200)]
    rounded = evaluate(
        spark, lambda a: numbers.round_metric(a, 2), "a double", zip(values)
    )
    assert rounded == np.round(values, 2).tolist()


def test_great_circle_distances(spark):
    rows = [
        (1.5, 2.5, 1.5, 2.5),
        (0.0, 0.0, 90.0, 0.0),
        (8.0, 0.0, -8.0, 180.0),
        (None, 0, 0, 0),
    ]
    km = evaluate(
        spark, numbers.great_circle_km, "a double, b double, c double, d double", rows
    )
    assert km == [
        0.0,
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
        None,
    ]


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    values = [
        0.0,
        4500.0,
        -0.5,
        1e-6,
        0.1 + 0.2,
        1e7,
        2e17,
        999_999.99**3,
        123_456_789.125,
    ]
    expected = [np.format_float_positional(value, trim="-") for value in values]
    rows = [(value,) for value in (*values, None)]
    assert evaluate(spark, numbers.plain_decimal, "x double", rows) == [*expected, None]
