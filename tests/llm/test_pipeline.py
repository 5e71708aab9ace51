"""Test that each corpus pipeline stage removes exactly the documents it targets."""

import random

import corpus_pipeline
from doorstep.operators.frames import create_dataframe
from tests.llm.corpora import documents, insult, make_edge_case_rows, generate_text


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_dataframe(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"].dtypes


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    texts = [f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}" for _ in range(200)]
    toxic_ids = set(range(0, 200, 5))
    texts = [
        insult(rng, text) if i in toxic_ids else text for i, text in enumerate(texts)
    ]
    question = generate_text(rng, 30)
    words = texts[2].split()
    rewrapped = "\n".join(" ".join(words[i : i + 20]) for i in range(0, len(words), 20))
    injected_rows = [
        (200, texts[1]),
        (201, f"{texts[1]}\nA line of its own"),
        (202, rewrapped),
        (203, f"{generate_text(rng, 100)} {question}"),
    ]
    rows = [*enumerate(texts), *injected_rows]
    labels = [(i, int(i in toxic_ids)) for i in range(150)]
    input_dtypes = write_tables(
        spark, tmp_path, rows + make_edge_case_rows(), labels, [(1, question)]
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    remaining_ids = set(range(204))
    removals = [toxic_ids, {200}, {202}, {203}]
    for (name, _), removed_ids in zip(corpus_pipeline.STAGES, removals, strict=False):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        remaining_ids -= removed_ids
        assert stage_df.dtypes == input_dtypes
        assert {
            row.doc_id for row in stage_df.filter("doc_id < 204").collect()
        } == remaining_ids, name
    assert stage_df.filter("doc_id = 201").select("text", "n_chars").first() == (
        "A line of its own",
        17,
    )
    # Three edge-case rows are dropped: two empty texts and the duplicate row.
    assert (
        packed_df.filter("start = 0").count()
        == stage_df.count()
        == len(remaining_ids) + len(make_edge_case_rows()) - 3
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (packed_df.collect(), packed_df.columns[-2:]) == (
        [],
        ["sequence_id", "offset"],
    )
