"""Test the block-based random forest for optimal splits, partition independence and persistence."""

from dataclasses import replace

import numpy as np
import pytest

from doorstep.ml import block_forest, models
from doorstep.ml.models import Forest, Scorer, fit
from doorstep.ml.split import count_class_sizes
from tests.support import assert_same_rows

FEATURES = ("days", "score", "noise", "constant")
FOREST_LEARNER = Forest(trees=30, depth=4, parts=1)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.range(6_000).selectExpr(
        "string(id) AS order_id",
        "pmod(hash(id, 1), 400) AS days",
        "pmod(hash(id, 2), 5) AS score",
        "hash(id, 3) AS noise",
        "0 AS constant",
        "int(pmod(hash(id, 4), 100) < 3 + 50 * int(days < 60) + 20 * int(score = 0)) AS late",
    )


def fit_in_blocks(orders, blocks_per_task):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "ROWS_PER_TASK", 1_000)
        patch.setattr(block_forest, "ROWS_PER_BLOCK", 1_000)
        patch.setattr(block_forest, "BLOCKS_PER_TASK", blocks_per_task)
        return fit(FOREST_LEARNER, orders, count_class_sizes(orders), FEATURES)


@pytest.fixture(scope="module")
def model(orders):
    return fit_in_blocks(orders, 3)


def test_large_data_uses_block_forest_and_approximates_mllib(spark, orders, model):
    mllib_model = fit(FOREST_LEARNER, orders, count_class_sizes(orders), FEATURES)
    assert model.in_blocks and not mllib_model.in_blocks
    block_probs, mllib_probs = (
        m.predict(orders).toPandas().probability for m in (model, mllib_model)
    )
    assert block_probs.between(0, 1).all()
    assert np.corrcoef(block_probs, mllib_probs)[0, 1] > 0.95
    importances = model.feature_importance(spark).orderBy("position").collect()
    assert tuple(row.feature for row in importances) == FEATURES
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert Forest().grows_in_blocks(1_000_000)
    assert not replace(Forest(), depth=20).grows_in_blocks(1_000_000)


def test_splits_maximize_gain_subject_to_min_leaf_size():
    params = block_forest.ForestParams(1, 5, 5, 42, 8, 4, (0.6, 3.0))
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 8, (300, 4))
    rows = np.column_stack([bins, rng.random(300) < bins[:, 0] / 12]).astype(np.uint8)
    sample = np.repeat(rows, params.bootstrap(0, 0, len(rows)), axis=0)

    def impurity(node_rows):
        weighted_counts = np.bincount(node_rows[:, -1], minlength=2) * params.weights
        return (
            weighted_counts.sum() - (weighted_counts**2).sum() / weighted_counts.sum()
        )

    def gain(node_rows, feature, threshold):
        children = (
            node_rows[node_rows[:, feature] <= threshold],
            node_rows[node_rows[:, feature] > threshold],
        )
        return (
            impurity(node_rows) - sum(map(impurity, children))
            if min(map(len, children)) >= 5
            else 0
        )

    tree = block_forest._make_leaves(0, 1)
    num_nodes = 1
    for level in range(params.depth):
        splits = params.best_splits(
            params.count({0: rows.ravel()}, 0, tree, level, num_nodes), 0, level
        )
        node_ids = tree.descend(sample.ravel(), np.arange(len(sample)) * 5, level)
        for node, candidates in enumerate(params.candidates(0, level, num_nodes)):
            node_rows = sample[node_ids == len(tree.left) - num_nodes + node]
            best_gain = max(
                gain(node_rows, feature, threshold)
                for feature in candidates
                for threshold in range(8)
            )
            assert len(node_rows) >= 5
            assert splits["gain"][node] == pytest.approx(best_gain, abs=1e-9)
            assert gain(
                node_rows, splits["feature"][node], splits["cut"][node]
            ) == pytest.approx(best_gain)
        tree = tree.grown(splits["feature"], splits["cut"], splits["gain"] > 0)
        num_nodes = len(splits["chance"])


@pytest.mark.parametrize("split_share", [0, 0.7, 1])
def test_top_levels_skip_per_row_lookups_and_match_naive_traversal(
    monkeypatch, split_share
):
    rng, tree, num_nodes = np.random.default_rng(2), block_forest._make_leaves(0, 1), 1
    for _ in range(8):
        split_mask = rng.random(num_nodes) < split_share
        tree = tree.grown(
            rng.integers(0, 6, num_nodes), rng.integers(60, 200, num_nodes), split_mask
        )
        num_nodes = 2 * split_mask.sum()
    descended_levels = []
    original_descend = block_forest.Tree.descend

    def spy_descend(tree, cells, starts, levels, *args):
        descended_levels.append(levels)
        return original_descend(tree, cells, starts, levels, *args)

    monkeypatch.setattr(block_forest.Tree, "descend", spy_descend)
    columns = rng.integers(0, 256, (6, 2_001), np.uint8)
    rows = np.arange(0, 2_001, 2)
    node_ids = np.zeros(len(rows), int)
    for level in range(9):
        assert np.array_equal(tree.reach(columns, rows, level), node_ids)
        node_ids = tree.left[node_ids] + (
            columns[tree.feature[node_ids], rows] > tree.cut[node_ids]
        )
    assert descended_levels == [0, 0, 0, 0, 0, 0, 1, 2, 3]


@pytest.mark.parametrize("cut", [0, 127, 254])
def test_descend_routes_all_bins_with_three_lookups_per_level(monkeypatch, cut):
    tree = block_forest._make_leaves(0, 1).grown(
        np.array([0]), np.array([cut]), np.array([True])
    )
    lookup_sizes = []
    original_pick = block_forest._pick

    def spy_pick(values, indices):
        lookup_sizes.append(len(indices))
        return original_pick(values, indices)

    monkeypatch.setattr(block_forest, "_pick", spy_pick)
    bins = np.arange(block_forest.MAX_BINS)
    assert np.array_equal(
        tree.descend(bins.astype(np.uint8), bins, 2), 1 + (bins > cut)
    )
    assert lookup_sizes == [len(bins)] * 3 * 2


def test_forest_is_independent_of_partitioning(orders, model):
    repartitioned_model = fit_in_blocks(orders.repartition(5), 1)
    assert_same_rows(repartitioned_model.predict(orders), model.predict(orders))


def test_save_and_load_preserves_predictions(spark, orders, model, tmp_path):
    Scorer(model, spark.range(1)).save(str(tmp_path))
    assert_same_rows(
        Scorer.load(spark, str(tmp_path)).model.predict(orders), model.predict(orders)
    )
