"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import cache
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorstep.operators.frames import create_dataframe

CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "node",
        "root",
        "words",
        "count",
        "size",
        "group",
        "label",
        "verdict",
    ),
    *("lines", "numbers", "emptied", "position", "start", "ids", "item", "a.b"),
)
"""Valid input column names that could collide with the operators' internal columns."""

TOXIC_WORDS = ("zorblat", "kwyjibo", "grumbex", "flunkzor")
"""Invented words that make a test document toxic."""

_SYLLABLES = "ba de fi go hu ja le mi no pu ra se ti vo wu né ßa".split()


def generate_text(source: random.Random, num_words: int) -> str:
    """Generate a single line of random synthetic words."""
    return " ".join(
        "".join(source.choices(_SYLLABLES, k=source.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_random_words(
    source: random.Random, text: str, num_replacements: int
) -> str:
    """Replace `num_replacements` randomly chosen words with synthetic ones."""
    words = text.split(" ")
    for index in source.sample(range(len(words)), num_replacements):
        words[index] = generate_text(source, 1)
    return " ".join(words)


def insult(source: random.Random, text: str) -> str:
    """Replace two words, plus one for every thirty in the text, with toxic words."""
    words = text.split(" ")
    for index in source.sample(range(len(words)), 2 + len(words) // 30):
        words[index] = source.choice(TOXIC_WORDS) + source.choice(("", "s", "!"))
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows with null, empty and very long texts, null IDs, and duplicate rows and IDs."""
    rng = random.Random(first_id)
    duplicate_text = generate_text(rng, 40)
    texts = [None, "", " \n\t\n", "?!", "😀", generate_text(rng, 50_000)]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, duplicate_text)] * 2,
        (first_id + 10, generate_text(rng, 30)),
        (None, generate_text(rng, 20)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, plus `CONFLICTING_COLUMN_NAMES`."""
    df = create_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase word tokens."""
    return re.findall("[a-z0-9\x80-\U0010ffff]+", text.lower())


@cache
def word_shingles(text: str) -> dict:
    """Return five-word shingles weighted by sublinear term frequency."""
    words = tokenize_words(text)
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {
        shingle: 1 + math.log(count) for shingle, count in counts.items() if shingle
    }


@cache
def character_shingles(line: str) -> dict:
    """Return five-character shingles, each with weight 1."""
    return {line[i : i + 5]: 1 for i in range(max(len(line) - 4, 1))}


def jaccard(*sets: dict) -> float:
    """Return the weighted Jaccard similarity of two sets, or 0 if they are disjoint."""
    smaller, larger = sorted(sets, key=len)
    overlap = sum(min(weight, larger.get(key, 0)) for key, weight in smaller.items())
    return overlap and overlap / (
        sum(smaller.values()) + sum(larger.values()) - overlap
    )


def components(nodes: Iterable[Hashable], has_edge: Callable[..., bool]) -> dict:
    """Map each node to the set of nodes in its connected component by checking all pairs."""
    membership = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(membership), 2):
        if membership[left] is not membership[right] and has_edge(left, right):
            merged = membership[left] | membership[right]
            membership.update(dict.fromkeys(merged, merged))
    return membership


def lowest(ids: Iterable[int | None]) -> int | None:
    """Return the minimum non-null ID, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
