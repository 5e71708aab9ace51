"""Finding benchmark passages in documents by a prefix-filtered set join.

A *window* is a run of consecutive words of a benchmark item; a shorter item is one window. Seen as
a set of shingles, a window is contained in a document only if all of its shingles are, so its
necessary prefix in any order of shingles is the first one. Ordering them by their frequency in the
corpus makes that the most selective. Documents are joined on this prefix alone, length and position
bounds discard places where the window cannot fit, and the rest are compared word by word.

Only built-in functions are used. While the benchmark fits a broadcast, no text is shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null and
empty texts have none, so such documents are clean and such items match nothing. Repeated items
count once. An item without an id causes hits but is not listed.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from doorstep.llm import corpus
from doorstep.llm.words import WORD_CHARACTER
from doorstep.operators.joins import skew_safe_join
from doorstep.session import materialize

_WORD = f"{WORD_CHARACTER}+"


@dataclass(frozen=True)
class OverlapConfig:
    """A document is contaminated if at least `percent` of its words lie in benchmark windows."""

    window_words: int = 13
    percent: int = 5
    shingle_words: int = 3


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Per input row: `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated`.

    `benchmark` has `item_id` and `text`. `spans` are the occurrences of windows as word positions
    from 0, and `n_hit` counts the words inside any of them. `item_ids` are strings, sorted.
    Repeated rows each get the same result.
    """
    n_words = regexp_count(corpus.text_or_empty(), lit(_WORD)).cast("long")
    counted = documents.select(corpus.document_key(), n_words.alias("n_words"))
    hits = _aggregate_matches(documents, benchmark, overlap).drop("n_words")
    return skew_safe_join(counted, hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    contaminated = (
        _aggregate_matches(documents, benchmark, overlap)
        .filter("contaminated")
        .select("key")
    )
    return corpus.exclude_by_key(documents, materialize(contaminated))


def _aggregate_matches(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """One row for each document in which a window occurs."""
    covered = transform("spans", lambda span: sequence(span["start"], span["end"] - 1))
    span = struct("start", (col("start") + F.size("window")).alias("end"))
    return (
        _find_window_matches(documents, benchmark, overlap)
        .groupBy("key", "n_words")
        .agg(
            sort_array(collect_set(span)).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", F.size(array_distinct(flatten(covered))).cast("long"))
        .withColumn(
            "contaminated", 100 * col("n_hit") >= overlap.percent * col("n_words")
        )
    )


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Each place where a window stands in a document."""
    windows = materialize(_build_benchmark_windows(benchmark, overlap))
    row_bytes = corpus.KEY_BYTES + aggregate(
        concat("window", "item_ids"),
        lit(0),
        lambda held, x: held + octet_length(x) + 16,
    )
    size, widths = windows.agg(F.sum(row_bytes), collect_set("width")).first()
    size, widths = size or 0, widths or [overlap.shingle_words]

    texts = documents.select(
        corpus.document_key(), _words(corpus.text_or_empty()).alias("words")
    )
    shingles = texts.select(
        "*",
        F.size("words").alias("n_words"),
        posexplode_outer("words").alias("position", "word"),
    ).withColumn(
        "shingle",
        explode(array(*(_shingle_hash("words", "position", n) for n in widths))),
    )
    prefixes = _select_rarest_shingles(windows, shingles, size, widths)

    start = col("position") - col("offset")
    fits = (start >= 0) & (start + F.size("window") <= col("n_words"))
    if size <= corpus.BROADCAST_BYTES:
        candidates = shingles.join(broadcast(prefixes), "shingle").filter(fits)
    else:
        # A shuffle would copy a document's words for each of its shingles, so they join later.
        candidates = skew_safe_join(shingles.drop("words"), prefixes, "shingle").filter(
            fits
        )
        candidates = skew_safe_join(candidates, texts, "key")
    found = array_join(F.slice("words", start + 1, F.size("window")), " ")
    same_words = when(fits, _lower_ascii(found) == array_join("window", " "))
    return candidates.filter(same_words).select(
        "key", "n_words", start.alias("start"), "window", "item_ids"
    )


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """The distinct windows, the items that hold each, and the width of its shingles."""
    last_start = greatest(F.size("words") - overlap.window_words + 1, lit(1))
    return (
        benchmark.select(
            "item_id", _words(_lower_ascii(corpus.text_or_empty())).alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(F.slice("words", col("start"), overlap.window_words).alias("window"))
        .agg(sort_array(collect_set(col("item_id").cast("string"))).alias("item_ids"))
        .withColumn("width", least(F.size("window"), lit(overlap.shingle_words)))
    )


def _select_rarest_shingles(
    windows: DataFrame, shingles: DataFrame, size: int, widths: list[int]
) -> DataFrame:
    """Each window with its rarest `shingle` in the whole corpus, and that shingle's `offset`."""
    own_width = (
        when(col("width") == n, _shingle_hash("window", "offset", n)) for n in widths
    )
    members = windows.withColumn(
        "offset", explode(sequence(lit(0), F.size("window") - col("width")))
    ).withColumn("shingle", coalesce(*own_width))
    wanted = members.select("shingle").distinct()
    frequencies = (
        corpus.join_by_size(
            shingles.select("shingle"), wanted, "shingle", size, "left_semi"
        )
        .groupBy("shingle")
        .count()
    )
    rarity = struct(coalesce("count", lit(0)).alias("frequency"), "shingle", "offset")
    return materialize(
        skew_safe_join(members, frequencies, "shingle", "left")
        .groupBy("window", "item_ids")
        .agg(F.min(rarity).alias("rarest"))
        .select("window", "item_ids", "rarest.shingle", "rarest.offset")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _shingle_hash(words: str, position: str, width: int) -> Column:
    # `lower` folds more than A-Z, which only adds candidates, and is far faster than `translate`.
    return xxhash64(*(lower(get(words, col(position) + step)) for step in range(width)))
