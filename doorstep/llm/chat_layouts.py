"""Turning chat records of many layouts into canonical turns, by schema fingerprinting.

Each record's nested field paths, such as `messages[].role`, are listed and hashed. The hash selects
a `Layout`, which declares where the roles and texts lie. Paths that no layout mentions are left out
of the hash, so ids and metadata do not get in the way. Only built-in functions are used.

Records are rows of `conv_id`, `turn` and `record`. The record is JSON text, a struct or a variant.
It may hold a whole conversation or part of one; `turn` orders a conversation's records.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    nullif,
    posexplode,
    raise_error,
    sha2,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, VariantType

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn of a fixed role. Its text is that of the non-empty `fields`, a blank line between."""

    role: str
    fields: Sequence[str]
    skip_if_empty: bool = False

    def paths(self) -> set[str]:
        return set(self.fields)

    def turns(self, record: Column) -> Column:
        parts = (
            nullif(_get_variant_field(record, path), lit("")) for path in self.fields
        )
        turns = array(_turn_struct(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class Messages:
    """Turns that name their own role: the elements of the array `within`, or the record itself."""

    role: str
    text: str
    within: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        prefix = f"{self.within}[]." if self.within else ""
        return {prefix + self.role, prefix + self.text}

    def turns(self, record: Column) -> Column:
        def turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            renamed = (
                when(role == alias, name) for alias, name in self.aliases.items()
            )
            return _turn_struct(
                coalesce(*renamed, role), _get_variant_field(message, self.text)
            )

        messages = (
            _get_variant_field(record, self.within, "array<variant>")
            if self.within
            else array(record)
        )
        return transform(messages, turn)


@dataclass(frozen=True)
class Layout:
    """A record's turns are those of its `parts`. It has all their paths but the `optional` ones."""

    name: str
    parts: Sequence[FixedRoleTurn | Messages]
    optional: Sequence[str] = ()

    def paths(self) -> set[str]:
        return set().union(*(part.paths() for part in self.parts))

    def fingerprints(self) -> Iterator[str]:
        """The hash of each set of paths that a record of this layout may have."""
        for count in range(len(self.optional) + 1):
            for absent in combinations(self.optional, count):
                listed = "\n".join(sorted(self.paths().difference(absent)))
                yield hashlib.sha256(listed.encode()).hexdigest()


_SYSTEM_TURN = FixedRoleTurn("system", ["system"], skip_if_empty=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_response_layout(asked: str, answered: str) -> Layout:
    parts = [
        _SYSTEM_TURN,
        FixedRoleTurn("user", [asked]),
        FixedRoleTurn("assistant", [answered]),
    ]
    return Layout(f"{asked}_{answered}", parts, optional=["system"])


LAYOUTS = (
    Layout("turn", [Messages("role", "text")]),
    Layout("message", [Messages("role", "content")]),
    Layout("authored_message", [Messages("author.role", "content.text")]),
    Layout(
        "messages",
        [_SYSTEM_TURN, Messages("role", "content", "messages")],
        optional=["system"],
    ),
    Layout(
        "speakers",
        [_SYSTEM_TURN, Messages("from", "value", "conversations", _ROLE_ALIASES)],
        optional=["system"],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["instruction", "input"]),
            FixedRoleTurn("assistant", ["output"]),
        ],
        optional=["system", "input"],
    ),
    _prompt_response_layout("prompt", "response"),
    _prompt_response_layout("prompt", "completion"),
    _prompt_response_layout("question", "answer"),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, skip_unknown: bool = False
) -> DataFrame:
    """One row per turn: `conv_id`, `turn`, `step` within its record, `role` and `text`.

    Null roles and texts become empty, and repeated records give repeated turns. A null record has
    no turns. Any other that fits no layout fails the job, unless `skip_unknown` is set;
    `layout_census` shows such records beforehand.
    """
    turns = when(col("is_null") | (lit(skip_unknown) & col("layout").isNull()), array())
    for layout in layouts:
        mapped = concat(*(part.turns(col("record")) for part in layout.parts))
        turns = turns.when(col("layout") == layout.name, mapped)
    complaint = concat(
        lit("No chat layout has the fields "), col("paths").cast("string")
    )
    turns = turns.otherwise(raise_error(complaint)).cast(_TURNS_SCHEMA)
    return (
        _detect_layouts(records, layouts)
        .select("conv_id", "turn", posexplode(turns).alias("step", "said"))
        .select("conv_id", "turn", "step", "said.role", "said.text")
    )


def summarize_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Per set of field `paths`: its `layout` or null, its `records`, and the lowest `conv_id`."""
    return (
        _detect_layouts(records, layouts)
        .groupBy("paths", "layout")
        .agg(F.count("*").alias("records"), F.min("conv_id").alias("conv_id"))
    )


def _detect_layouts(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """The records as variants, with their `paths` and the name of their `layout`."""
    names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{names[fingerprint]} and {layout.name} have the same fields."
                )
    known = sorted(set().union(*(layout.paths() for layout in layouts)))
    depth = 1 + max(path.count(".") + path.count("[]") for path in known)
    as_variant = {StringType: try_parse_json, VariantType: col}.get(
        type(records.schema["record"].dataType), to_variant_object
    )
    paths = sort_array(array_distinct(_leaf_paths(col("record"), None, depth)))
    fingerprint = sha2(array_join(array_intersect("paths", lit(known)), "\n"), 256)
    by_fingerprint = create_map(*map(lit, chain.from_iterable(names.items())))
    return (
        records.select(
            "conv_id",
            "turn",
            col("record").isNull().alias("is_null"),
            as_variant("record").alias("record"),
        )
        .withColumn("paths", paths)
        .withColumn("layout", try_element_at(by_fingerprint, fingerprint))
    )


def _leaf_paths(value: Column, path: Column | None, depth: int) -> Column:
    """The paths from a variant at `path` to its plain values; `.*` marks deeper nesting."""
    fields = value.try_cast("map<string, variant>")
    elements = value.try_cast("array<variant>")
    own = lit("") if path is None else path
    if depth == 0:
        is_nested = fields.isNotNull() | elements.isNotNull()
        return array(when(is_nested, concat(own, lit(".*"))).otherwise(own))

    def of_field(entry: Column) -> Column:
        name = entry["key"] if path is None else concat_ws(".", path, entry["key"])
        return _leaf_paths(entry["value"], name, depth - 1)

    def of_element(element: Column) -> Column:
        return _leaf_paths(element, concat(own, lit("[]")), depth - 1)

    return coalesce(
        flatten(transform(map_entries(fields), of_field)),
        flatten(transform(elements, of_element)),
        array(own),
    )


def _get_variant_field(value: Column, path: str, kind: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", kind)


def _turn_struct(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )
