"""Test MinHash similarity estimates and connected components against exact results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.components import connected_components
from doorstep.llm.line_dedup import CharacterJaccard
from doorstep.llm.minhash import dart_minhash
from doorstep.llm.near_dedup import WeightedJaccard
from doorstep.llm.resemblance import may_be_similar, exact_similarities, sketches
from doorstep.llm.words import split_shapes, split_words
from doorstep.operators.frames import create_dataframe
from tests.llm.corpora import (
    character_shingles,
    components,
    jaccard,
    generate_text,
    replace_random_words,
    tokenize_words,
    word_shingles,
)
from tests.support import assert_same_rows


@settings(deadline=None)
@given(st.lists(st.text("aA1é😀 .\n\0", max_size=40), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(texts)
    expected_words = [tokenize_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected_words))
    pairs = set(zip(sum(expected_words, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_shapes_ignore_letters_but_not_case_or_punctuation():
    hello, world, upper, lower = split_shapes(
        ["Hello!!! Wörld!!", "", "HELLO!! hello"]
    ).hashes()
    assert hello == world
    assert len({hello, upper, lower}) == 3


@pytest.mark.parametrize("resemblance", [CharacterJaccard(), WeightedJaccard()])
@pytest.mark.parametrize("words", [8, 60, 600])
def test_signature_match_rate_approximates_similarity(resemblance, words):
    rng = random.Random(words)
    texts = [generate_text(rng, words) + " la" * rng.randrange(12) for _ in range(150)]
    variants = [replace_random_words(rng, text, 1 + words // 40) for text in texts]
    match_rates = (
        resemblance.signatures(texts) == resemblance.signatures(variants)
    ).mean(axis=1)
    errors = match_rates - exact_similarities(texts, variants, resemblance)
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.06


@pytest.mark.parametrize("resemblance", [CharacterJaccard(), WeightedJaccard()])
def test_signatures_are_independent_of_batching(resemblance):
    texts = ["a", "two words", generate_text(random.Random(0), 3_000), "é"]
    unbatched = np.vstack([resemblance.signatures([text]) for text in texts])
    assert np.array_equal(resemblance.signatures(texts), unbatched)


@pytest.mark.parametrize(
    ("resemblance", "shingles"),
    [(CharacterJaccard(), character_shingles), (WeightedJaccard(), word_shingles)],
)
def test_similarities_are_exact_and_sketches_have_no_false_negatives(
    spark, resemblance, shingles
):
    rng = random.Random(12)
    texts = [
        generate_text(rng, rng.randint(12, 90)) + " la" * (i % 9) for i in range(600)
    ]
    variants = [replace_random_words(rng, text, rng.randrange(8)) for text in texts]
    exact = exact_similarities(texts, variants, resemblance)
    assert np.allclose(
        exact, list(map(jaccard, map(shingles, texts), map(shingles, variants)))
    )
    pairs = pa.table(
        {"a": sketches(texts, resemblance), "b": sketches(variants, resemblance)}
    )
    df = spark.createDataFrame(pairs)
    is_candidate = df.select(may_be_similar(df.a, df.b, 0.8)).toArrow()[0].to_numpy()
    assert is_candidate[exact >= 0.8].all()
    assert is_candidate[exact < 0.7].mean() < 0.02


def test_dart_minhash_supports_fractional_weights():
    left = np.array([0.25, 3.5, 1.0])
    right = np.array([1.75, 2.0, 1.0])
    elements = np.tile(np.array([11, 22, 33], np.uint64), 2)
    left_sig, right_sig = dart_minhash(
        elements, np.append(left, right), np.array([3, 3]), size=8_000
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (left_sig == right_sig).mean() == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_with_chain_star_and_random_edges(spark, links_per_task):
    rng = random.Random(5)
    ids = rng.sample(range(-(10**15), 10**15), 240)
    edges = {
        *zip(ids[:40], ids[1:41], strict=True),
        *((ids[50], neighbor) for neighbor in ids[50:150]),
        *(tuple(rng.sample(ids[150:], 2)) for _ in range(40)),
    }
    component_by_node = components(ids, lambda a, b: (a, b) in edges or (b, a) in edges)
    expected = [
        (node, min(group))
        for node, group in component_by_node.items()
        if node != min(group)
    ]
    edges_df = create_dataframe(spark, edges, "a bigint, b bigint")
    assert_same_rows(connected_components(edges_df, links_per_task), expected)
