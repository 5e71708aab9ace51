"""Test that sequence packing stores each token exactly once, unchanged and with little padding."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm import queries
from doorstep.llm.packing import (
    PackingConfig,
    assemble_sequences,
    split_into_segments,
    first_fit,
    pack,
)
from doorstep.llm.tokenization import Encoder, tokenize
from doorstep.operators.frames import create_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *"aZéÿßİΣ'.,!7 \n\t\x1c\xa0́😀",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the tokenizer files.")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_preserves_token_ids(name, by_word):
    encoder = Encoder(tokenizer_path(name), 1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert encoder.by_word == by_word

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text()
    )
    def assert_matches_tokenizer(text):
        assert unpack_token_ids(
            encoder.encode([text])[0].as_py()
        ) == expected_token_ids(tokenizer, text)

    assert_matches_tokenizer()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20), strict=True)) == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(7)
    config = PackingConfig(capacity=256, pieces_per_group=200)
    rows = [
        (i, generate_text(rng, rng.randint(1, 150))) for i in range(300)
    ] + make_edge_case_rows()
    segments_df = split_into_segments(
        tokenize(documents(spark, rows), tokenizer_path(), 1), config
    )
    packed_df = pack(segments_df, config)
    assert_same_rows(pack(segments_df.repartition(5), config), packed_df)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 7, config).collect()
    }
    for sequence in sequences.values():
        num_tokens = sum(sequence.lengths)
        assert unpack_token_ids(sequence.ids)[num_tokens:] == [7] * (256 - num_tokens)

    def read_segment(segment):
        ids = unpack_token_ids(sequences[segment.sequence_id].ids)[segment.offset :][
            : segment.length
        ]
        return segment.doc_id, segment.start, segment.doc_tokens, ids

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in (
            (doc_id, expected_token_ids(tokenizer, text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 256)
    ]
    assert_same_rows(map(read_segment, packed_df.collect()), expected)


def test_duplicate_rows_do_not_skew_packing_groups(spark):
    segments_df = create_dataframe(
        spark, [(1, 4)] * 400, "doc_id bigint, length bigint"
    )
    packed_df = pack(segments_df, PackingConfig(capacity=4_000, pieces_per_group=100))
    sizes = [size for _, size in packed_df.groupBy("sequence_id").count().collect()]
    assert (len(sizes), sum(sizes)) == (4, 400)
    assert max(sizes) < 150


def test_packs_all_sample_tokens_with_little_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids = {doc_id: expected_token_ids(tokenizer, text) for doc_id, text in rows}
    seq_lengths = defaultdict(int)
    for segment in (
        queries.packed_sequences(spark, sample_dir).orderBy("offset").collect()
    ):
        expected_ids = np.array(
            ids[segment.doc_id][segment.start :][: segment.length], "<u4"
        )
        assert (segment.ids_crc32, segment.offset) == (
            zlib.crc32(expected_ids),
            seq_lengths[segment.sequence_id],
        )
        seq_lengths[segment.sequence_id] += segment.length
    assert max(seq_lengths.values()) <= 2048
    assert (
        sum(seq_lengths.values())
        == sum(map(len, ids.values()))
        > 0.995 * 2048 * len(seq_lengths)
    )
