"""Tests for the two k-NN classifiers: exact search, held-out accuracy and edge cases."""

import pickle
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, coalesce, col, lit, when

from doorstep.llm import queries, toxicity
from doorstep.llm.block_max import BlockMaxIndex, SparseRows
from doorstep.llm.examples import in_fold, sample_labelled_examples
from doorstep.llm.quality import fit_quality, score_quality
from doorstep.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from doorstep.llm.word_index import WordIndex, count_words
from doorstep.operators.frames import create_dataframe
from tests.llm.corpora import (
    documents,
    insult,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    tokenize_words,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TRAIN_SIZE = 300


def spoil(source, text):
    """Return a low-quality variant of the text: all caps, menu-style or one repeated word."""
    words = text.split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return source.choice(variants)


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents and training labels. Every fifth document is low quality and the next is toxic."""
    rng = random.Random(6)
    transforms = {0: spoil, 1: insult}
    texts = (generate_text(rng, rng.randint(20, 200)) for _ in range(400))
    rows = [
        (n, transforms[n % 5](rng, t) if n % 5 < 2 else t) for n, t in enumerate(texts)
    ]
    labels = [(n, int(n % 5 != 0), int(n % 5 == 1)) for n in range(TRAIN_SIZE)]
    labels += [(None, 0, 1), (2, None, None), (777, 0, 1), labels[3]]
    return documents(spark, rows + make_edge_case_rows()), create_dataframe(
        spark, labels, LABELS_SCHEMA
    )


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(np.count_nonzero(matrix, axis=1), columns, matrix[rows, columns])


@pytest.mark.parametrize("block_rows", [1, 16, 1_000])
def test_block_max_index_finds_exact_neighbours(block_rows):
    rng = np.random.default_rng(0)
    # Small integers keep the dot products exact and produce many ties.
    vectors = rng.integers(1, 4, (380, 40)) * (rng.random((380, 40)) < 0.06)
    rows, query_rows = np.split(vectors, [300])
    indices, products = BlockMaxIndex(to_sparse_rows(rows), 40, block_rows).nearest(
        to_sparse_rows(query_rows), 20
    )
    top_k = np.argsort(-(query_rows @ rows.T), axis=1, kind="stable")[:, :20]
    assert np.array_equal(
        products, np.take_along_axis(query_rows @ rows.T, top_k, axis=1)
    )
    assert np.array_equal(indices, np.where(products > 0, top_k, -1))


def test_sorting_cost_stays_low_with_loose_bounds(monkeypatch):
    rng = np.random.default_rng(1)
    sort_sizes = []
    lexsort = np.lexsort
    # Every block has high values in all columns, but few rows do, so almost no blocks are pruned.
    rows, query_rows = np.split(rng.integers(1, 50, (12_804, 8)), [12_800])
    index = BlockMaxIndex(to_sparse_rows(rows), 8)

    def lexsort_spy(keys):
        sort_sizes.append(keys[0].size)
        return lexsort(keys)

    monkeypatch.setattr(np, "lexsort", lexsort_spy)
    indices, products = index.nearest(to_sparse_rows(query_rows), 15)
    assert np.array_equal(
        indices, np.argsort(-(query_rows @ rows.T), axis=1, kind="stable")[:, :15]
    )
    assert np.array_equal(
        products, np.take_along_axis(query_rows @ rows.T, indices, axis=1)
    )
    assert 0 < len(sort_sizes) <= 10
    assert sum(sort_sizes) < len(query_rows) * len(rows) / 10


def test_sampling_limits_deduplicates_and_averages_conflicting_labels(spark, labelled):
    assert sample_labelled_examples(*labelled, "toxic", limit=50).count() == 50
    docs = documents(
        spark, [(1, "same"), (2, "same"), (3, "b"), (3, "a"), (4, None), (5, "c")]
    )
    labels = create_dataframe(
        spark, [(n, 0, n % 2) for n in (1, 2, 3, 4, 9)], LABELS_SCHEMA
    )
    expected = [("same", 1, 0.5), ("a", 3, 1.0), ("", 4, 0.0)]
    assert_same_rows(
        sample_labelled_examples(docs, labels, "toxic", limit=50), expected
    )


def test_quality_scores_match_brute_force_and_detect_unseen_low_quality_text(labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels)
    scored = score_quality(docs, model).select("doc_id", "text", "score").toPandas()
    assert len(scored) == docs.count()
    held_out = scored[scored.doc_id.between(TRAIN_SIZE, 399)]
    assert ((held_out.score >= 0.3) == (held_out.doc_id % 5 != 0)).mean() >= 0.98
    cosines = model.embed(list(held_out.text)) @ model.vectors.T
    nearest = np.argsort(-cosines, axis=1)[:, : model.neighbours]
    weights = np.take_along_axis(cosines, nearest, axis=1)
    assert np.allclose(
        held_out.score, np.average(model.labels[nearest], axis=1, weights=weights)
    )
    assert (scored[scored.text.fillna("").str.strip() == ""].score == 0).all()


def test_detects_toxicity_with_calibrated_scores_and_evidence(labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "score", "evidence"]
    for row in scored.where(coalesce(col("doc_id") >= TRAIN_SIZE, lit(True))).collect():
        if row.doc_id in range(1, 400, 5):
            assert row.score > 0.8
            assert [(n.doc_id % 5, n.doc_id < TRAIN_SIZE) for n in row.evidence] == [
                (1, True)
            ] * 3
        else:
            assert 0 < row.score < 0.1
    clean = scored.where("score < 0.3").drop("score", "evidence")
    assert_same_rows(drop_toxic(docs, model), clean)


def fit_toxicity_on_texts(spark, toxic, clean):
    texts = [*toxic, *clean]
    labels = create_dataframe(
        spark, [(n, 1, int(n < len(toxic))) for n in range(len(texts))], LABELS_SCHEMA
    )
    return fit_toxicity(documents(spark, list(enumerate(texts))), labels)


def test_near_duplicate_toxic_texts_do_not_mask_other_toxic_words(spark):
    # The toxic words are synthetic.
    rng = random.Random(12)
    base_text = f"{generate_text(rng, 150)} zorblat zorblat"
    toxic = [
        f"{generate_text(rng, 60)} {word}"
        for word in ("zorblat", "kwyjibo")
        for _ in range(8)
    ]
    toxic += [base_text, *(replace_random_words(rng, base_text, 1) for _ in range(200))]
    model = fit_toxicity_on_texts(
        spark, toxic, [generate_text(rng, 60) for _ in range(150)]
    )
    query_texts = [
        f"{generate_text(rng, 60)} {word}"
        for word in ("kwyjibo", "zorblat", "")
        for _ in range(9)
    ]
    scores = model.verdicts(query_texts).field("score").to_numpy()
    assert list(scores >= 0.3) == [True] * 18 + [False] * 9
    assert model.labels.sum() == 17


def test_falls_back_to_all_words_when_text_has_no_significant_terms(spark):
    # The toxic words are synthetic. Each occurs in two examples, too few to be significant.
    rng = random.Random(13)
    toxic_words = [f"{n:03}x" for n in range(60)]
    toxic_texts = [" ".join((toxic_words * 2)[i : i + 12]) for i in range(0, 60, 6)]
    model = fit_toxicity_on_texts(
        spark, toxic_texts, [generate_text(rng, 60) for _ in range(40)]
    )
    assert len(model.vocabulary) == 0
    toxic, clean, empty = model.verdicts(
        [" ".join(toxic_words[3:17]), generate_text(rng, 60), ""]
    ).tolist()
    assert toxic["score"] > 0.8
    assert [neighbour["label"] for neighbour in toxic["evidence"]] == [1, 1, 1]
    assert max(clean["score"], empty["score"]) < 0.1
    assert (len(clean["evidence"]), empty["evidence"]) == (3, [])


def test_learns_toxic_word_that_only_cooccurs_with_more_frequent_ones(spark):
    # The toxic words are synthetic.
    rng = random.Random(15)
    toxic = [
        f"{generate_text(rng, 60)} zorblat grumbex {'kwyjibo' * (n < 10)}"
        for n in range(20)
    ]
    model = fit_toxicity_on_texts(
        spark, toxic, [generate_text(rng, 60) for _ in range(150)]
    )
    # Four features each: the word, its two stems and the pooled column.
    assert model.embed(["zorblat", "grumbex", "kwyjibo"]).lengths.tolist() == [4, 4, 4]
    (prediction,) = model.verdicts(
        [f"{generate_text(rng, 60)} kwyjibo kwyjibo"]
    ).tolist()
    assert prediction["score"] > 0.5


def test_word_index_finds_exact_neighbours():
    rng = random.Random(14)
    texts = [generate_text(rng, rng.randint(0, 40)) for _ in range(200)] + [
        "",
        "unseen",
    ]
    tokenized = [tokenize_words(text) for text in texts]
    vocabulary = sorted(set().union(*tokenized))
    counts = np.array(
        [[tokens.count(word) for word in vocabulary] for tokens in tokenized]
    )
    vectors = np.sqrt(counts) * (1 + np.log(151 / (1 + (counts[:150] > 0).sum(axis=0))))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    expected = vectors[150:] @ vectors[:150].T
    top_k = np.argsort(-expected, axis=1, kind="stable")[:, :15]
    indices, cosines = WordIndex(count_words(texts[:150])).nearest(
        count_words(texts[150:]), 15
    )
    assert np.allclose(cosines, np.take_along_axis(expected, top_k, axis=1))
    assert np.array_equal(indices, np.where(cosines > 0, top_k, -1))


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_scores_are_zero_without_training_examples(spark, labelled, fit, score):
    docs, labels = labelled
    model = fit(documents(spark, []), labels)
    assert score(docs, model).select("score").distinct().collect() == [(0.0,)]
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_accuracy"),
    [
        (queries.quality_scores, "quality", queries.QUALITY_TEST_FOLD, 0.97),
        (queries.toxicity_scores, "toxic", queries.TOXICITY_TEST_FOLD, 0.92),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, fold, least_accuracy
):
    scores = query(spark, sample_dir)
    labels = queries.read_table(spark, sample_dir, "labels")
    is_correct = (col("predicted") == col(label)).cast("int")
    (accuracy,) = (
        scores.where("held_out").join(labels, "doc_id").agg(avg(is_correct)).first()
    )
    assert accuracy >= least_accuracy

    flipped = when(in_fold(*fold), 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    texts = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), scores)


def test_fetching_word_counts_in_slices_builds_same_index(spark, monkeypatch):
    rng = random.Random(21)
    texts = [generate_text(rng, 60) for _ in range(120)]
    slice_sizes = []
    fetch = toxicity._fetch_means

    def fetch_means_spy(df):
        groups, means = fetch(df)
        slice_sizes.append(len(means.columns))
        return groups, means

    counts = count_words(texts)
    monkeypatch.setattr(toxicity, "SLICE_CELLS", len(counts.columns) // 4)
    monkeypatch.setattr(toxicity, "_fetch_means", fetch_means_spy)
    index = pickle.loads(
        pickle.dumps(fit_toxicity_on_texts(spark, [], texts).word_index)
    )
    assert 0 < max(slice_sizes) < len(counts.columns) / 2
    query_rows = count_words([generate_text(rng, 40) for _ in range(10)])
    assert np.array_equal(
        index.nearest(query_rows, 15), WordIndex(counts).nearest(query_rows, 15)
    )
