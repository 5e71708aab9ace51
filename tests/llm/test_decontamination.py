"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pytest

from doorstep.llm import corpus, queries
from doorstep.llm.decontamination import measure_contamination, decontaminate
from doorstep.llm.words import WORD_CHARACTER
from doorstep.operators.frames import create_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows, get_physical_plan, recorded_plans

RNG = random.Random(1)
LONG = generate_text(RNG, 40)
EXACT = generate_text(RNG, 13)
SHORT = "Qed Élan 42"
BENCHMARK_ITEMS = [
    *[(10, LONG)] * 2,
    (9, f"{generate_text(RNG, 5)} {LONG}"),
    (2, EXACT),
    (3, SHORT),
    (4, "solo"),
    (5, "echo " * 20),
    (None, "nameless item"),
    (6, None),
    (7, "..."),
]
TEXTS = [
    LONG,
    f"{generate_text(RNG, 247)}, {EXACT}",
    f"{EXACT}\n{generate_text(RNG, 248)}",
    replace_random_words(RNG, LONG, 1),
    EXACT.rpartition(" ")[0],
    "QED_Élan-42! But not qed élan 42, nor qed Élan",
    "soloist, SOLO and a nameless item",
    "echo " * 500,
    " ".join(reversed(LONG.split())),
]
ROWS = [*enumerate(TEXTS), (0, LONG), (None, EXACT), *make_edge_case_rows()]


def words(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(doc_id, text):
    doc_words = words(text)
    hits = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        ngram_size = min(len(item := words(item)), 13)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                hits.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        doc_id,
        len(doc_words),
        len(hits),
        sorted_ids,
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, -1])
def test_matches_brute_force_without_python_udfs(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    with recorded_plans(spark) as plans:
        result_df = measure_contamination(documents(spark, ROWS), benchmark).drop(
            "spans"
        )
    assert_same_rows(result_df, [brute_force_contamination(*row) for row in ROWS])
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(result_df)])
    )


def test_drops_only_contaminated_documents(spark, benchmark):
    clean_rows = [row for row in ROWS if not brute_force_contamination(*row)[-1]]
    assert {1, 2} & {doc_id for doc_id, _ in clean_rows} == {2}
    assert_same_rows(
        decontaminate(documents(spark, ROWS), benchmark), documents(spark, clean_rows)
    )


def test_handles_empty_tables(spark, benchmark):
    assert measure_contamination(documents(spark, []), benchmark).collect() == []
    result_df = measure_contamination(
        documents(spark, [(1, "two words")]), benchmark.limit(0)
    )
    assert result_df.collect() == [(1, 2, 0, [], [], False)]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.execute(queries.sql("benchmark_contamination")).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_splits_on_all_separators_without_slow_regex_ranges(spark, benchmark):
    code_points = [*range(0x120), 0x2028, 0xFFFD, 0x1F600]
    rows = [(code_point, f"a{chr(code_point)}solo") for code_point in code_points]
    result_df = measure_contamination(documents(spark, rows), benchmark).drop("spans")
    assert_same_rows(result_df, [brute_force_contamination(*row) for row in rows])
    assert "-" not in WORD_CHARACTER
