"""Test shard balance (bytes, tokens and rows), duplicate co-location and slot contiguity."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq

from doorstep.llm import queries
from doorstep.llm.sharding import (
    ShardingConfig,
    assign_shards,
    measure,
    place,
    write_shards,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def relative_range(totals):
    return (totals.max() - totals.min()) / totals.mean()


def assert_contiguous_slots(sharded_pdf):
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_assigns_item_to_shard_with_most_capacity_in_its_dimension():
    capacity = np.array([[9.0, 1, 1], [1, 9, 1], [1, 1, 9]])
    assert place(
        np.eye(3)[::-1], capacity, ShardingConfig(weights=(1, 1, 1))
    ).tolist() == [2, 1, 0]


def test_shards_stay_balanced_under_duplicate_skew(spark):
    rng = random.Random(10)
    texts = [
        generate_text(rng, int(rng.lognormvariate(3, 1)) + 1) for _ in range(2_000)
    ]
    texts += [texts[0]] * 60 + ["hot " * 30] * 1_000
    input_df = measure(documents(spark, enumerate(texts)))
    sharded_pdf = (
        assign_shards(input_df, ShardingConfig(shards=8, groups_per_lot=1_000))
        .toArrow()
        .to_pandas()
    )
    assert list(sharded_pdf.columns) == [*input_df.columns, "shard", "slot"]
    assert sorted(sharded_pdf.doc_id) == list(range(len(texts)))
    assert_contiguous_slots(sharded_pdf)
    by_shard = sharded_pdf.groupby("shard")
    assert relative_range(by_shard["size"].sum()) < 0.02
    assert (
        max(relative_range(by_shard.tokens.sum()), relative_range(by_shard.size()))
        < 0.06
    )
    assert (sharded_pdf.groupby("text").shard.nunique().drop("hot " * 30) == 1).all()


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, make_edge_case_rows()),
        str(tmp_path / "out"),
        ShardingConfig(shards=3),
    )
    output_table = pq.read_table(tmp_path / "out")
    assert_same_rows(
        output_table.select(["doc_id", "text"]).to_pylist(), make_edge_case_rows()
    )
    for _, slots in output_table.to_pandas().groupby("shard", observed=True).slot:
        assert list(slots) == list(range(len(slots)))
    assert assign_shards(measure(documents(spark, []))).collect() == []


def test_sample_shards_are_balanced(spark, sample_dir):
    sharded_pdf = queries.balanced_shards(spark, sample_dir).toPandas()
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_same_rows(
        sharded_pdf[["doc_id", "size", "text_crc32"]].to_numpy().tolist(), expected
    )
    assert set(sharded_pdf.shard) == set(range(16))
    assert relative_range(sharded_pdf.groupby("shard")["size"].sum()) < 0.03
    assert_contiguous_slots(sharded_pdf)
