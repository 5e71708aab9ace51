"""Round-trip tests for rendering and parsing every chat layout. All chats are synthetic."""

import hashlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct

from doorstep.llm import chat
from doorstep.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    FixedRoleTurn,
    normalize_turns,
    summarize_layouts,
)
from doorstep.operators.frames import create_dataframe
from tests.support import assert_same_rows, get_physical_plan

ASKED = ("user", "Q")
ANSWERED = ("assistant", "A")
SYSTEM = ("system", "S")
RECORDS = [
    (
        {"prompt": "Q", "response": "A", "meta": {"tags": [{"a": {"b": 1}}]}},
        [ASKED, ANSWERED],
    ),
    ({"completion": "A", "prompt": "Q", "system": "S"}, [SYSTEM, ASKED, ANSWERED]),
    ({"question": "Q", "answer": 42, "system": None}, [ASKED, ("assistant", "42")]),
    ({"instruction": "Q", "input": "x", "output": "A"}, [("user", "Q\n\nx"), ANSWERED]),
    ({"instruction": "Q", "output": None}, [ASKED, ("assistant", "")]),
    (
        {"messages": [{"role": "user", "content": "Q"}, {"role": "tool"}]},
        [ASKED, ("tool", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        [ASKED, ANSWERED],
    ),
    ({"author": {"role": "user"}, "content": {"text": "Q"}}, [ASKED]),
    ({"role": None, "content": "Q"}, [("", "Q")]),
]


def records(spark, rows):
    df = create_dataframe(spark, rows, "conv_id bigint, turn bigint, record string")
    return df.withColumns(
        dict.fromkeys(["layout", "paths", "text", "part"], lit("extra"))
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_each_layout_from_its_fields(spark):
    df = records(
        spark, [(n, 0, json.dumps(record)) for n, (record, _) in enumerate(RECORDS)]
    )
    expected = [
        (n, 0, step, *turn)
        for n, (_, turns) in enumerate(RECORDS)
        for step, turn in enumerate(turns)
    ]
    assert_same_rows(
        normalize_turns(df.union(records(spark, [(99, 0, None)]))), expected
    )


def test_unknown_layouts_are_reported_rejected_skipped_or_declared(spark):
    df = records(spark, [(1, 0, '{"ask": {"it": "Q"}}'), (2, 0, "{cut off")])
    assert_same_rows(
        summarize_layouts(df), [(["ask.it"], None, 1, 1), ([""], None, 1, 2)]
    )
    with pytest.raises(Exception, match="No chat layout has the fields"):
        normalize_turns(df).collect()
    custom_layouts = [Layout("ask", [FixedRoleTurn("user", ["ask.it"])])]
    assert normalize_turns(df, custom_layouts, skip_unknown=True).collect() == [
        (1, 0, 0, *ASKED)
    ]
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(df, [*LAYOUTS, Layout("twin", LAYOUTS[0].parts)])


def test_renders_chat_template_with_loss_mask(spark):
    df = records(
        spark, [(1, 0, json.dumps({"prompt": "😀", "response": "a<|im_end|>"}))]
    )
    (formatted,) = chat.format_chats(df).collect()
    assert formatted.text == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    )
    (span,) = formatted.loss_spans
    assert formatted.text[span.start : span.end] == "a<\\|im_end|>"
    assert formatted.text.encode()[span.byte_start : span.byte_end] == b"a<\\|im_end|>"


def test_adversarial_and_edge_case_turns_round_trip_without_python_udfs(spark):
    rng = random.Random(4)
    tokens = [
        "<",
        "|",
        "\\",
        "\n",
        "é😀",
        "$1",
        chat.TURN_START,
        chat.TURN_END,
        "assistant",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "odd\n<|role|> +%", None]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(tokens, k=rng.randrange(9))),
        )
        for conv_id, length in [
            (1, 300),
            (2, 1),
            (None, 3),
            *((n, 5) for n in range(3, 30)),
        ]
        for turn in [*range(-2, length), None]
    ]
    rows += [(50, 0, "user", None), *[(50, 1, "assistant", "long " * 100_000)] * 2]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (role or "", text or "") for key, _, role, text in rows if key == conv_id
        ]
        plain = "".join(f"{role}\n{text}\n" for role, text in turns)
        target = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256_hex(plain), len(target), sha256_hex(target))
        )

    rng.shuffle(rows)
    df = create_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    df = df.withColumn("record", struct("role", "text"))
    formatted = chat.format_chats(df, turns_per_part=16)
    digests = chat.chat_digests(formatted)
    assert_same_rows(digests.drop("formatted_chars"), expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(digests))
    assert formatted.agg(F.max(size(chat.parse_turns(col("text"))))).first() == (16,)


def test_empty_input_returns_no_conversations(spark):
    assert chat.chat_digests(chat.format_chats(records(spark, []))).collect() == []
