"""Remove exact and near-duplicate lines across a corpus.

Each line gets a MinHash signature of its character shingles. Lines that share an LSH band are
verified by exact Jaccard similarity and grouped into connected components. Only the first
occurrence in each component is kept, ordered by `doc_id` and then by line number.

Comparisons ignore leading and trailing whitespace, and blank lines are always kept. Rows with the
same id and text are treated as one document and get the same result. Identical lines are detected
by a 64-bit hash, so among 10^11 distinct lines about one in 10^8 is a false duplicate.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from doorstep.llm import corpus
from doorstep.llm.arrays import hash_shingles
from doorstep.llm.components import with_roots
from doorstep.llm.linking import cluster_similar_texts
from doorstep.llm.minhash import densification_order, one_permutation_minhash
from doorstep.operators.joins import skew_safe_join
from doorstep.session import materialize

_BLANKS = " \t\r"


@dataclass(frozen=True)
class CharacterJaccard:
    """Jaccard similarity of character shingles. A line shorter than a shingle is one shingle.

    With the default bands, a pair at the threshold becomes a candidate with probability ~0.997.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 24
    rows_per_band: int = 7

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return hash_shingles(
            code_points, np.fromiter(map(len, texts), np.int64), self.shingle_chars
        )

    def weights(self, frequencies: np.ndarray) -> np.ndarray:
        return np.ones(len(frequencies))

    def signatures(self, texts: list[str]) -> np.ndarray:
        return one_permutation_minhash(*self.shingles(texts), self._lenders)

    @cached_property
    def _lenders(self) -> np.ndarray:
        return densification_order(self.bands * self.rows_per_band)


def dedup_lines(
    documents: DataFrame,
    resemblance: CharacterJaccard = CharacterJaccard(),
    drop_emptied: bool = False,
    count_as: str | None = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from `text` and record the number removed in the `count_as` column.

    If no lines are removed from a document, its text is unchanged, even if null. With
    `drop_emptied`, documents that lose all their non-blank lines are dropped.
    """
    removals = materialize(_find_lines_to_remove(documents, resemblance))
    num_bytes = (
        removals.agg(F.sum(corpus.KEY_BYTES + 4 * size("numbers"))).first()[0] or 0
    )
    joined = corpus.join_by_size(
        corpus.to_keyed_rows(documents), removals, "key", num_bytes, "left"
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "numbers")
    deduped_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    text = when(isnull("numbers"), col("row.text")).otherwise(deduped_text)
    row = col("row").withField("text", text)
    if count_as:
        row = row.withField(count_as, coalesce(array_size("numbers"), lit(0)))
    has_removals = isnotnull("numbers")
    # `inline` blocks predicate pushdown. A pushed-down text filter would rerun the split per line.
    deduped = joined.withColumn(
        "lines", when(has_removals, split("row.text", "\n"))
    ).select(inline(array(struct(row.alias("row"), has_removals.alias("is_cut")))))
    if drop_emptied:
        deduped = deduped.filter(
            ~col("is_cut") | col("row.text").rlike(f"[^{_BLANKS}\n]")
        )
    return deduped.select("row.*")


def _find_lines_to_remove(
    documents: DataFrame, resemblance: CharacterJaccard
) -> DataFrame:
    """Return the `key` of each affected document and the line `numbers` to remove from it."""
    lines = (
        documents.select(corpus.document_key(), "text")
        .select("key", posexplode(split("text", "\n")).alias("number", "text"))
        .withColumn("text", _trim_line(col("text")))
        .filter("text != ''")
        .withColumn("node", xxhash64("text"))
    )
    positions = materialize(
        lines.select("node", struct("key", "number").alias("place"))
    )
    forest = cluster_similar_texts(
        lines.select("node", "text"), positions.count(), resemblance
    )
    # Most lines have no duplicates, so filter them out before finding first occurrences.
    exact_dups = positions.groupBy("node").count().filter("count > 1").select("node")
    all_dups = exact_dups.union(
        forest.select(explode(array("node", "root")))
    ).distinct()
    all_dups = materialize(with_roots(all_dups, forest))
    positions = corpus.join_by_size(
        positions, all_dups, "node", all_dups.count() * corpus.KEY_BYTES
    )
    first_positions = positions.groupBy("root").agg(F.min("place").alias("first"))
    return (
        skew_safe_join(positions, first_positions, "root")
        .filter("place != first")
        .groupBy(col("place.key").alias("key"))
        .agg(collect_set("place.number").alias("numbers"))
    )


def _trim_line(line: Column) -> Column:
    # `btrim` scans the whole line, so only apply it to the few lines that need trimming.
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _BLANKS)
    )
    return when(needs_trim, btrim(line, lit(_BLANKS))).otherwise(line)
