"""Tests for exact train/test splits, model quality, data leakage and model persistence."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, mode

from doorstep.jobs import training
from doorstep.ml import state_models
from doorstep.ml.enrichment import ENRICHED_FEATURES
from doorstep.ml.examples import NotEnoughData, prepare_examples, require_trainable
from doorstep.ml.features import (
    ALL_FEATURES,
    PURCHASE_TIME_FEATURES,
    flatten_features,
    purchase_time_rows,
)
from doorstep.ml.models import GBTLearner, Forest, Scorer, fit
from doorstep.ml.split import ClassSizes, stratified_split
from doorstep.plans import inputs
from doorstep.plans.models import queries
from doorstep.sources.parquet import read_zip_points
from doorstep.sources.tables import StoredTable
from tests.support import SMALL_FOREST_LEARNER, assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def collection(spark, sample_dir):
    return inputs.create_document_table(spark, sample_dir)


@pytest.fixture(scope="module")
def examples(collection):
    return prepare_examples(flatten_features(collection.read()))


def held_out_auc(scores, data_dir):
    """Assert that each document has one valid score and return the pairwise test-set AUC."""
    assert_same_rows(
        scores.select("order_id", "late"),
        fetch_sql_rows(data_dir, "SELECT order_id, late FROM records"),
    )
    scores_pdf = scores.toPandas()
    assert scores_pdf.probability.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.probability > 0.5)).all()
    test = scores_pdf[scores_pdf.split == "test"]
    diffs = np.subtract.outer(
        *(test.probability[test.late == late].to_numpy() for late in (1, 0))
    )
    return (np.sign(diffs).mean() + 1) / 2


def stored(spark, output_dir, name):
    return StoredTable(spark, f"{output_dir}/{name}").read()


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [
        ((88_644, 7_826), (17_729, 1_565)),
        ((3, 3), (1, 1)),
        ((6, 2), (1, 1)),
        ((0, 0), (0, 0)),
    ],
)
def test_held_out_sizes(sizes, held_out):
    assert ClassSizes(*sizes).held_out() == held_out


def test_training_requires_fifty_documents_and_both_classes():
    assert require_trainable(ClassSizes(49, 1)) == (39, 1)
    for sizes in ((40, 9), (500, 0)):
        with pytest.raises(NotEnoughData):
            require_trainable(ClassSizes(*sizes))


def test_stratified_split_is_independent_of_partitioning_and_uniform_across_ids(spark):
    orders = spark.range(10_001).selectExpr(
        "id", "string(id) AS order_id", "int(id < 900) AS late"
    )
    split = stratified_split(orders)
    assert_same_rows(stratified_split(orders.repartition(3).orderBy(desc("id"))), split)
    test = split.where("split = 'test'")
    assert dict(test.groupBy("late").count().collect()) == {0: 1_821, 1: 180}
    bucket_counts = (
        test.where("id < 10000").groupBy(expr("id div 1000")).count().collect()
    )
    assert all(150 < size < 250 for _, size in bucket_counts)


@pytest.mark.parametrize(("rows", "part_count"), [(1_000, 8), (1_000_000, 1)])
def test_default_forest_has_200_trees_and_distinct_seeds(spark, rows, part_count):
    estimators = Forest().estimators(len(ALL_FEATURES), rows)
    assert len(estimators) == part_count
    assert sum(estimator.getNumTrees() for estimator in estimators) == 200
    assert len({estimator.getSeed() for estimator in estimators}) == len(estimators)
    for estimator in estimators:
        assert (estimator.getMaxDepth(), estimator.getMinInstancesPerNode()) == (12, 5)
        assert estimator.getMaxBins() == 128
        assert estimator.getFeatureSubsetStrategy() == "3"


def test_late_model_meets_min_auc_and_writes_evaluation(
    spark, sample_dir, collection, tmp_path
):
    auc = held_out_auc(training.train_late_model(collection, str(tmp_path)), sample_dir)
    assert auc >= 0.8
    assert stored(spark, tmp_path, "roc_auc").first().auc == pytest.approx(auc)
    importances = (
        stored(spark, tmp_path, "feature_importance").orderBy("position").collect()
    )
    assert {row.feature for row in importances[:2]} == {"review_score", "promised_days"}
    assert sum(row.importance for row in importances) == pytest.approx(1)
    for analysis in (*training.EXPLORATION, *training.ALL_METRICS):
        assert not stored(spark, tmp_path, analysis.__name__).isEmpty()


@pytest.fixture
def fits(monkeypatch):
    """Patch ``fit`` to record the requested learner and features, then train a faster forest."""
    calls = []

    def fake_fit(learner, train, sizes, features):
        calls.append((learner, tuple(features)))
        return fit(SMALL_FOREST_LEARNER, train, sizes, features)

    for module in (training, queries):
        monkeypatch.setattr(module, "fit", fake_fit)
    return calls


@pytest.mark.parametrize(
    ("query", "learner", "features", "least_auc"),
    [
        (queries.train_late_model, Forest(), ALL_FEATURES, 0.8),
        (queries.train_purchase_time_model, Forest(), PURCHASE_TIME_FEATURES, 0.65),
        (queries.train_boosted_model, GBTLearner(), PURCHASE_TIME_FEATURES, 0.65),
        (queries.train_enriched_model, Forest(), ENRICHED_FEATURES, 0.65),
    ],
)
def test_each_query_fits_expected_model(
    spark, sample_dir, fits, query, learner, features, least_auc
):
    assert held_out_auc(query(spark, sample_dir), sample_dir) >= least_auc
    assert fits == [(learner, tuple(features))]


def test_review_score_and_promised_days_are_top_features(spark, sample_dir, fits):
    importances = (
        queries.feature_importance(spark, sample_dir).orderBy("position").collect()
    )
    assert fits == [(Forest(), ALL_FEATURES)]
    assert {row.feature for row in importances[:2]} == {"review_score", "promised_days"}


def test_open_orders_with_fewer_promised_days_score_higher(spark, sample_dir, fits):
    scores = queries.score_open_orders(spark, sample_dir)
    means = dict(
        scores.groupBy(col("promised_days") <= 14).avg("probability").collect()
    )
    assert fits == [(Forest(), PURCHASE_TIME_FEATURES)]
    assert means[True] > means[False]


def test_fit_is_independent_of_partitioning(examples):
    def fit_and_score(train_df):
        model = fit(
            SMALL_FOREST_LEARNER, train_df, examples.train_sizes, PURCHASE_TIME_FEATURES
        )
        return model.predict(examples.test).select("order_id", "probability")

    assert_same_rows(
        fit_and_score(examples.train.repartition(5)), fit_and_score(examples.train)
    )


@pytest.mark.parametrize(
    "learner", [SMALL_FOREST_LEARNER, GBTLearner()], ids=["forest", "boosting"]
)
def test_saved_model_reproduces_training_scores(
    spark, sample_dir, collection, tmp_path, learner
):
    scores = training.train_purchase_time_model(
        collection.read(), str(tmp_path), learner
    )
    assert held_out_auc(scores, sample_dir) >= 0.65
    scorer = Scorer.load(spark, f"{tmp_path}/model")
    df = purchase_time_rows(collection.read())
    columns = ("order_id", "probability")
    assert_same_rows(scorer.score(df).select(*columns), scores.select(*columns))
    unseen_df = df.withColumns(
        {"category": lit("new"), "seller_state": expr("string(NULL)")}
    )
    assert (
        scorer.score(unseen_df).where("probability BETWEEN 0 AND 1").count()
        == df.count()
    )


def test_every_open_order_with_an_item_is_scored(spark, messy_dir):
    expected = fetch_sql_rows(
        messy_dir,
        """SELECT order_id, order_status, greatest(1, floor(
               (epoch_us(estimated_delivery_date) - epoch_us(purchase_timestamp)) / 86400e6))::INT
           FROM loaded_orders SEMI JOIN loaded_items USING (order_id)
           WHERE order_status IN ('created', 'approved', 'processing', 'shipped')
             AND customer_delivery_timestamp IS NULL""",
    )
    scores = queries.score_open_orders(spark, messy_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(scores.drop("probability", "predicted"), expected)


@pytest.mark.parametrize(
    ("folder", "least_auc"), [("sample_dir", 0.65), ("messy_dir", 0.6)]
)
def test_enriched_model_scores_every_document(
    spark, request, tmp_path, folder, least_auc
):
    data_dir = request.getfixturevalue(folder)
    records = inputs.records(spark, data_dir)
    zip_points = read_zip_points(spark, data_dir)
    scores = training.train_enriched_model(
        records, zip_points, str(tmp_path), SMALL_FOREST_LEARNER
    )
    assert held_out_auc(scores, data_dir) >= least_auc
    assert stored(spark, tmp_path, "feature_importance").count() == 14


def test_only_states_with_enough_training_rows_get_dedicated_model(spark, sample_dir):
    scores = queries.train_state_models(spark, sample_dir)
    assert held_out_auc(scores, sample_dir) >= 0.65
    pdf = scores.toPandas()
    class_counts = (
        pdf[pdf.split == "train"].groupby(["customer_state", "late"]).size().unstack()
    )
    eligible_states = class_counts.index[(class_counts >= 50).all(axis=1)]
    assert 0 < len(eligible_states) < len(class_counts)
    assert (pdf.own_model == pdf.customer_state.isin(eligible_states)).all()


def test_state_model_is_independent_of_other_states(examples):
    def train_scorecards(df):
        return state_models.fit_scorecards(
            df, state_models.count_training_rows_per_model(df)
        )

    state = examples.train.agg(mode("customer_state")).first()[0]
    expected = train_scorecards(examples.train).where(col("model") == state).collect()
    single_state_df = train_scorecards(
        examples.train.where(col("customer_state") == state)
    )
    assert expected
    assert_same_rows(single_state_df.where(col("model") == state), expected)


def test_class_imbalance_handling_improves_late_order_recall(
    spark, sample_dir, examples
):
    results = queries.compare_imbalance_handling(spark, sample_dir).collect()
    baseline, undersampled, weighted = sorted(results)
    assert baseline.train_rows == weighted.train_rows == examples.train.count()
    assert undersampled.train_rows == 2 * examples.train.where("late = 1").count()
    assert {row.test_rows for row in results} == {examples.test.count()}
    assert baseline.true_positives < min(
        weighted.true_positives, undersampled.true_positives
    )
    assert min(row.auc for row in results) >= 0.65


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_backtest_trains_only_on_earlier_deliveries(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = fetch_sql_rows(
        data_dir,
        """SELECT q, count(*) FILTER (known) AS a, count(*) FILTER (known AND late = 1) AS b,
                  count(*) FILTER (own) AS c, count(*) FILTER (own AND late = 1) AS d,
                  a < 50 OR b IN (0, a) OR d IN (0, c)
           FROM (SELECT q, late, date_trunc('quarter', purchase_timestamp) = q AS own,
                        purchase_timestamp < q AND customer_delivery_timestamp < q AS known
                 FROM records, (SELECT DISTINCT date_trunc('quarter', purchase_timestamp)::DATE AS q
                                FROM records WHERE purchase_timestamp IS NOT NULL))
           GROUP BY q""",
    )
    quarters = queries.quarterly_retrain_backtest(spark, data_dir).collect()
    assert_same_rows([(*row[:-1], row.auc is None) for row in quarters], expected)
    assert np.mean([row.auc for row in quarters if row.auc is not None]) >= 0.6


@pytest.mark.parametrize(
    "query",
    [
        queries.train_late_model,
        queries.feature_importance,
        queries.train_purchase_time_model,
        queries.train_boosted_model,
        queries.train_enriched_model,
        queries.train_state_models,
        queries.compare_imbalance_handling,
        queries.quarterly_retrain_backtest,
        queries.score_open_orders,
        queries.logistic_baseline,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
