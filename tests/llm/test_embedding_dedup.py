"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from doorstep.llm import embedding_dedup
from doorstep.llm.embedding_dedup import GraphSearchConfig, embedding_components
from doorstep.llm.graph_index import UNVISITED, build_graph, medoid, search
from doorstep.operators.frames import create_dataframe
from tests.llm.corpora import components, lowest
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the unit vector `vector`."""
    noise = rng.normal(size=len(vector))
    return cosine * vector + math.sqrt(1 - cosine**2) * unit(
        noise - (noise @ vector) * vector
    )


@pytest.fixture(scope="module")
def rows():
    """Build random vectors, near-threshold pairs, a chain, a dense cluster and edge cases."""
    rng = np.random.default_rng(8)
    vectors = list(unit(rng.normal(size=(220, 32))))
    vectors += [
        make_vector_at_cosine(rng, vectors[i], (0.9299, 0.9301, 0.97)[i % 3])
        for i in range(30)
    ]
    for _ in range(10):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.95))
    vectors += [make_vector_at_cosine(rng, vectors[40], 0.99) for _ in range(130)] + [
        vectors[41] * 3
    ] * 9
    rows = [(i, np.float32(vector).tolist(), 1) for i, vector in enumerate(vectors)]
    duplicate = rows[42][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        *([x, *duplicate[1:]] for x in (None, math.nan, math.inf)),
    ]
    rows += [(500 + i, vector, 1) for i, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (600, duplicate, 2),
        (601, duplicate, None),
        (602, duplicate, None),
        (603, duplicate[:8], 1),
    ]
    return [
        *rows,
        (None, duplicate, 1),
        rows[43],
        (604, [1e-40, 0.0], 1),
        (605, [3e38, 1e37], 1),
    ]


def brute_force_dedup(rows):
    def is_linked(left, right):
        (_, a, label), (_, b, other_label) = rows[left], rows[right]
        if label is None or label != other_label or not a or not b or len(a) != len(b):
            return False
        return left != right and unit_vectors[left] @ unit_vectors[right] >= 0.93

    with np.errstate(invalid="ignore"):
        unit_vectors = [unit(np.array(vector or [], float)) for _, vector, _ in rows]
    indices = range(len(rows))
    for i, component in components(indices, is_linked).items():
        vec_id = rows[i][0]
        min_id = lowest(rows[member][0] for member in component)
        yield vec_id, int(
            sum(is_linked(i, j) for j in indices)
        ), min_id, vec_id == min_id


def create_embeddings_df(spark, rows):
    return create_dataframe(spark, [(*row, "extra") for row in rows], SCHEMA)


@pytest.mark.parametrize(
    "settings", [GraphSearchConfig(), GraphSearchConfig(shard_size=64, overlap=2)]
)
def test_links_and_components_match_brute_force(spark, rows, settings):
    result_df = embedding_components(create_embeddings_df(spark, rows), settings)
    assert_same_rows(result_df, [(*row, 1.0) for row in brute_force_dedup(rows)])


def test_low_recall_retries_with_wider_beam_then_raises(spark, rows, monkeypatch):
    beam_widths = []
    original_search = embedding_dedup._search

    def empty_search(index, settings):
        beam_widths.append(settings.beam)
        return original_search(index, settings).limit(0)

    monkeypatch.setattr(embedding_dedup, "_search", empty_search)
    with pytest.raises(RuntimeError, match="recall of only 0.000"):
        embedding_components(
            create_embeddings_df(spark, rows), GraphSearchConfig(beam=3)
        )
    assert beam_widths == [3, 6, 12]


@pytest.mark.parametrize(("dense", "audit_size"), [(0, 5), (130, 1_000)])
def test_recall_audit_detects_missed_pair_in_sparse_or_skewed_data(
    spark, monkeypatch, dense, audit_size
):
    rng = np.random.default_rng(10)
    original_search = embedding_dedup._search
    vectors = list(unit(rng.normal(size=(300, 32))))
    vectors += [make_vector_at_cosine(rng, vectors[i], 0.99) for i in [0] + [1] * dense]
    rows = [(i, np.float32(vector).tolist(), 1) for i, vector in enumerate(vectors)]
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda *args: original_search(*args).filter("links > 1"),
    )
    with pytest.raises(RuntimeError, match="recall of only 0.000"):
        embedding_components(
            create_embeddings_df(spark, rows), GraphSearchConfig(audit_size=audit_size)
        )


def test_recall_is_null_without_links(spark):
    result_df = embedding_components(
        create_embeddings_df(spark, [(1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)])
    )
    assert_same_rows(result_df, [(1, 0, 1, True, None), (2, 0, 2, True, None)])
    assert result_df.dtypes[-1] == ("recall", "double")


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(create_embeddings_df(spark, [])).collect() == []


def test_greedy_search_from_medoid_finds_near_duplicates_without_visiting_most_points():
    rng = np.random.default_rng(9)
    points = unit(rng.normal(size=(2_000, 24))).astype(np.float32)
    queries = np.float32(
        [make_vector_at_cosine(rng, point, 0.94) for point in points[:300]]
    )
    edges = build_graph(points, degree=16, beam=12, alpha=1.2)
    cosines = search(
        points, edges, queries, np.full((300, 1), medoid(points)), 12, in_range=0.93
    )
    assert (cosines.diagonal() >= 0.93).mean() >= 0.98
    assert (cosines > UNVISITED).mean() < 0.5
