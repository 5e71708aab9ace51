"""Tests that compare the evaluation metrics with brute-force reference implementations."""

import random
from fractions import Fraction

import numpy as np
import pytest

from doorstep.ml import metrics
from doorstep.operators.frames import create_dataframe
from tests.support import NO_COALESCE_CONF, assert_same_rows, settings

_rng = random.Random(5)
CASES = {
    "many ties": [
        (int(_rng.random() < 0.3), _rng.randrange(201) / 200) for _ in range(400)
    ],
    "all tied": [(0, 0.5), (1, 0.5), (0, 0.5)],
    "one class": [(0, 0.0), (0, 0.29), (0, 0.57), (0, 1.0)],
    "no rows": [],
}


@pytest.fixture(params=CASES)
def rows(request):
    return CASES[request.param]


@pytest.fixture
def scored(spark, rows):
    with settings(spark, NO_COALESCE_CONF):
        yield create_dataframe(spark, rows, "late int, probability double")


def count(rows, target_label, predicate=lambda _: True):
    return sum(
        label == target_label and predicate(probability) for label, probability in rows
    )


def safe_divide(numerator, denominator, default=0.0):
    return numerator / denominator if denominator else default


def test_confusion_matrix(scored, rows):
    label_pairs = [(label, int(probability > 0.5)) for label, probability in rows]
    expected = [(a, b, label_pairs.count((a, b))) for a in (0, 1) for b in (0, 1)]
    assert_same_rows(metrics.confusion_matrix(scored), expected)


def test_classification_report(scored, rows):
    label_pairs = [(label, int(probability > 0.5)) for label, probability in rows]
    supports = [count(rows, 0), count(rows, 1)]
    class_metrics = []
    for label in (0, 1):
        tp = label_pairs.count((label, label))
        precision = safe_divide(tp, tp + label_pairs.count((1 - label, label)))
        recall = safe_divide(tp, supports[label])
        class_metrics.append(
            [precision, recall, safe_divide(2 * precision * recall, precision + recall)]
        )
    accuracy = safe_divide(sum(a == b for a, b in label_pairs), len(rows))
    expected = [
        ("A tiempo", *class_metrics[0], supports[0]),
        ("Tardío", *class_metrics[1], supports[1]),
        ("accuracy", accuracy, accuracy, accuracy, len(rows)),
        ("macro avg", *np.mean(class_metrics, axis=0), len(rows)),
        (
            "weighted avg",
            *(np.dot(supports, class_metrics) / max(len(rows), 1)),
            len(rows),
        ),
    ]
    assert_same_rows(metrics.classification_report(scored), expected)


@pytest.mark.parametrize("drop_intermediate", [True, False])
def test_roc_curve(scored, rows, drop_intermediate):
    thresholds = sorted({probability for _, probability in rows}, reverse=True)
    points = np.array(
        [[count(rows, label, t.__le__) for label in (0, 1)] for t in thresholds]
    )
    is_corner = (
        [True, *np.diff(points, 2, axis=0).any(axis=-1), True]
        if len(thresholds) > 2
        else [True] * 2
    )
    curve = [
        (t, *points[i])
        for i, t in enumerate(thresholds)
        if is_corner[i] or not drop_intermediate
    ]
    expected = [
        (
            t,
            fp,
            tp,
            safe_divide(fp, count(rows, 0), None),
            safe_divide(tp, count(rows, 1), None),
        )
        for t, fp, tp in [(None, 0, 0), *curve]
    ]
    assert_same_rows(metrics.roc_curve(scored, drop_intermediate), expected)


def test_auc_equals_fraction_of_concordant_pairs(scored, rows):
    pair_scores = [
        (a > b) + (a == b) / 2 for x, a in rows for y, b in rows if (x, y) == (1, 0)
    ]
    expected = (
        count(rows, 1),
        count(rows, 0),
        safe_divide(sum(pair_scores), len(pair_scores), None),
    )
    assert_same_rows(metrics.roc_auc(scored), [expected])


def test_auc_per_group(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.1), (None, 1, 0.2), (None, 0, 0.8), ("b", 1, 0.5)]
    scored = create_dataframe(spark, rows, "model string, late int, probability double")
    expected = [("a", 1, 1, 1.0), (None, 1, 1, 0.0), ("b", 1, 0, None)]
    assert_same_rows(metrics.roc_auc(scored, by=["model"]), expected)


def test_threshold_sweep(scored, rows):
    percents = [
        (label, Fraction(str(probability)) * 100) for label, probability in rows
    ]
    expected = []
    for threshold in range(101):
        tp, fp = (
            count(percents, label, Fraction(threshold).__lt__) for label in (1, 0)
        )
        f1 = safe_divide(2 * tp, tp + fp + count(rows, 1))
        expected.append(
            (
                threshold,
                tp,
                fp,
                safe_divide(tp, tp + fp),
                safe_divide(tp, count(rows, 1)),
                f1,
            )
        )
    best = max(expected, key=lambda row: row[-1])
    assert_same_rows(
        metrics.threshold_sweep(scored), [(*row, row is best) for row in expected]
    )
