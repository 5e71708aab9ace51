"""Rendering canonical turns as training text with a loss mask, and reading such text back.

A turn is `<|im_start|>role`, a line break, its text, `<|im_end|>` and a line break. Inside texts,
`<|` gains a backslash between its two characters, and so does any `<\\|` that was there already. No
text can therefore forge a marker, the change can be undone, and all else stays as it was. Roles are
percent-encoded. Only built-in functions are used.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from doorstep.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render records of any known layout; see `canonical_turns` and `render`."""
    return render(normalize_turns(records, layouts), trained_roles, turns_per_part)


def render(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """One row per part of a conversation: `conv_id`, `part`, `text` and `loss_spans`.

    A part holds the records whose `turn` lies in one range of `turns_per_part` numbers, so an
    endless conversation is spread over rows and tasks. The parts in order, a null part last, are
    the whole conversation. `loss_spans` cover the texts of `trained_roles` within the part, as
    `start` and `end` in code points and `byte_start` and `byte_end` in UTF-8.

    Records without a `turn` come last, and ties are ordered by role and text. Repeated turns are
    all kept. Records without a `conv_id` form one conversation.
    """
    head = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    rendered = turns.select(
        "conv_id",
        "turn",
        "step",
        "role",
        floor(col("turn") / turns_per_part).alias("part"),
        escape(col("text")).alias("body"),
    ).withColumn("segment", concat(head, "body", lit(TURN_END)))
    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "step", "role", "body")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = rendered.withColumns(
        {
            "end": F.sum(length("segment")).over(so_far) - len(TURN_END),
            "byte_end": F.sum(octet_length("segment")).over(so_far) - len(TURN_END),
        }
    )
    span = struct(
        (col("end") - length("body")).alias("start"),
        "end",
        (col("byte_end") - octet_length("body")).alias("byte_start"),
        "byte_end",
    )
    is_trained = col("role").isin(*trained_roles)
    return placed.groupBy("conv_id", "part").agg(
        _concat_in_order(col("segment"), col("end")).alias("text"),
        sort_array(collect_list(when(is_trained, span))).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Make a text safe to stand between markers."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(text: Column) -> Column:
    """The `role` and original `text` of each turn in a rendered text."""

    def turn(segment: Column) -> Column:
        head_and_body = split(substr(segment, lit(len(TURN_START) + 1)), "\n", 2)
        role = url_decode(head_and_body[0])
        body = unescape(head_and_body[1])
        return struct(role.alias("role"), body.alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """The original text under each span of the loss mask."""

    def cut(encoded: Column) -> Column:
        def under(span: Column) -> Column:
            start, end = span["byte_start"], span["byte_end"]
            return unescape(substring(encoded, start + 1, end - start).cast("string"))

        return transform(loss_spans, under)

    # Binding the bytes to a variable encodes the text once rather than once per span.
    return transform(array(text.cast("binary")), cut)[0]


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its rendered parts read back as.

    They prove that rendering lost nothing and that the mask covers the right text. A digest cannot
    be computed in pieces, so unlike `render` this needs each conversation to fit in one row.
    """
    plain = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    trained = extract_loss_span_texts(col("text"), col("loss_spans"))
    order = struct(col("part").isNull(), "part")
    return (
        formatted.withColumn("turns", parse_turns(col("text")))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            _concat_in_order(array_join(plain, ""), order).alias("plain"),
            _concat_in_order(array_join(trained, ""), order).alias("trained"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2("plain", 256).alias("turns_sha256"),
            length("trained").cast("long").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _concat_in_order(text: Column, order: Column) -> Column:
    pieces = collect_list(struct(order.alias("order"), text.alias("text")))
    return array_join(sort_array(pieces)["text"], "")
