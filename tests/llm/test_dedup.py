"""Test line and document deduplication against a brute-force pairwise comparison."""

import random

import pytest

from doorstep.llm import linking
from doorstep.llm.line_dedup import dedup_lines
from doorstep.llm.near_dedup import (
    WeightedJaccard,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from doorstep.llm.resemblance import exact_similarities
from tests.llm.corpora import (
    character_shingles,
    components,
    documents,
    jaccard,
    lowest,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    word_shingles,
)
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def many_parts_and_slices(monkeypatch):
    monkeypatch.setattr(linking, "ENTRIES_PER_PART", 1_000)
    monkeypatch.setattr(linking, "MEMBERS_PER_SLICE", 8)


def generate_near_duplicates(rng, num_words):
    """Generate many variants around the similarity threshold, an edit chain and unrelated texts."""
    base = generate_text(rng, num_words)
    chain = [generate_text(rng, num_words)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    variants = [
        replace_random_words(rng, base, rng.choice((0, 1, 1, 2, 3, 4, 6)))
        for _ in range(80)
    ]
    texts = [*variants, *chain, *(generate_text(rng, num_words) for _ in range(40))]
    rng.shuffle(texts)
    return texts


def test_keeps_one_line_per_component(spark):
    rng = random.Random(2)
    line_pool = [
        *generate_near_duplicates(rng, 40),
        "ok",
        "ok",
        "  ok\r",
        "OK",
        "",
        "",
    ] + ["Share this page"] * 60
    rng.shuffle(line_pool)
    rows = [(i, "\n".join(line_pool[i::30])) for i in range(30)]
    rows += [(None, "ok"), (30, rows[0][1]), *make_edge_case_rows()]

    def is_similar(left, right):
        return jaccard(character_shingles(left), character_shingles(right)) >= 0.8

    lines = {line.strip() for _, text in rows for line in (text or "").split("\n")} - {
        ""
    }
    component_by_line = components(lines, is_similar)
    seen = set()
    expected_by_row = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or component_by_line[line.strip()] not in seen:
                retained_lines.append(line)
            seen.add(component_by_line.get(line.strip()))
        num_removed = (text or "").count("\n") + 1 - len(retained_lines)
        expected_by_row[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            num_removed,
        )

    input_df = documents(spark, rows)
    result_df = dedup_lines(input_df)
    assert result_df.columns == [*input_df.columns, "removed_lines"]
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines"),
        map(expected_by_row.get, rows),
    )


@pytest.fixture(scope="module")
def corpus_and_classes():
    texts = generate_near_duplicates(random.Random(3), 150)
    texts += [texts[0].replace("a", "A").replace(" ", ",\n")]
    texts += ["Tiny text", "tiny, TEXT!", "?!", "!?"]
    rows = [*enumerate(texts), (None, texts[1]), *make_edge_case_rows()]

    def is_similar(left, right):
        return jaccard(word_shingles(left), word_shingles(right)) >= 0.8

    component_by_text = components({text or "" for _, text in rows}, is_similar)
    clusters = (component_by_text[text or ""] for _, text in rows)
    return rows, [
        [doc_id for doc_id, text in rows if (text or "") in cluster]
        for cluster in clusters
    ]


def test_duplicate_clusters_match_brute_force(spark, corpus_and_classes):
    rows, clusters = corpus_and_classes
    expected = [
        (doc_id, lowest(ids), len(ids), doc_id == lowest(ids))
        for (doc_id, _), ids in zip(rows, clusters, strict=True)
    ]
    assert 30 < max(map(len, clusters)) < 80
    assert_same_rows(find_duplicate_clusters(documents(spark, rows)), expected)


def test_keeps_exactly_one_row_per_cluster(spark, corpus_and_classes):
    rows, clusters = corpus_and_classes
    expected = {
        row for row, ids in zip(rows, clusters, strict=True) if row[0] == lowest(ids)
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )


def test_weighted_jaccard_limits_weight_of_repeated_shingles():
    assert (
        exact_similarities(
            ["a b c d e f g h"], ["a b c d e f g h i"], WeightedJaccard()
        )
        == 4 / 5
    )
    repetitive_texts = (
        [generate_text(random.Random(seed), 30) + " la" * 5_000] for seed in range(2)
    )
    assert exact_similarities(*repetitive_texts, WeightedJaccard()) < 0.2
