"""Cluster exact and near-duplicate documents using weighted MinHash.

Each document is represented as a weighted set of word shingles. Documents whose DartMinHash
signatures share an LSH band are candidate pairs. Candidates are verified by exact weighted Jaccard
similarity, and each connected component of verified pairs is a cluster.

Words are lowercased, and ASCII punctuation is treated as a separator. A text with fewer words than
a shingle is one shingle. Texts without words match only exact duplicates, and null is treated as
empty. Identical texts are detected by a 64-bit hash, so among 10^10 texts about one in 10^9 is a
false duplicate.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from doorstep.llm import corpus
from doorstep.llm.arrays import (
    draw,
    hash_shingles,
    parent_indices,
    run_start_mask,
    run_lengths,
)
from doorstep.llm.components import with_roots
from doorstep.llm.linking import cluster_similar_texts
from doorstep.llm.minhash import dart_minhash
from doorstep.llm.words import WORD_CHARACTER, split_words
from doorstep.operators.joins import skew_safe_join
from doorstep.session import materialize


@dataclass(frozen=True)
class WeightedJaccard:
    """Weighted Jaccard similarity of word shingles, with weight 1 + ln n for n occurrences.

    Without repeated shingles this equals the unweighted Jaccard similarity. Sublinear weighting
    lets repeated text count for more without dominating the score. With the default bands, a pair
    at the threshold becomes a candidate with probability 0.999.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    rows_per_band: int = 8

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return hash_shingles(words.hashes(), words.counts, self.shingle_words)

    def weights(self, frequencies: np.ndarray) -> np.ndarray:
        return 1 + np.log(frequencies)

    def signatures(self, texts: list[str]) -> np.ndarray:
        shingles, counts = self.shingles(texts)
        text_ids = parent_indices(counts)
        order = np.argsort(draw(shingles, text_ids))
        is_run_start = run_start_mask(shingles[order], text_ids[order])
        frequencies = np.zeros(len(shingles))
        frequencies[order[is_run_start]] = run_lengths(is_run_start)
        is_first = frequencies > 0
        set_sizes = np.bincount(text_ids[is_first], minlength=len(texts))
        num_bins = self.bands * self.rows_per_band
        return dart_minhash(
            shingles[is_first], self.weights(frequencies[is_first]), set_sizes, num_bins
        )


def find_duplicate_clusters(
    documents: DataFrame, resemblance: WeightedJaccard = WeightedJaccard()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for each input row.

    `class_id` is the lowest `doc_id` in the cluster. Duplicate rows each count towards the cluster
    size and get the same result.
    """
    return _assign_clusters(documents, resemblance).select(
        "key.doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: WeightedJaccard = WeightedJaccard()
) -> DataFrame:
    """Keep each cluster's lowest-id row unchanged, choosing arbitrarily among its duplicates."""
    duplicate_keys = materialize(
        _assign_clusters(documents, resemblance)
        .filter("class_size > 1")
        .groupBy("key", (col("key") == col("first")).alias("kept"))
        .count()
        .filter("NOT kept OR count > 1")
    )
    unique_rows = corpus.exclude_by_key(documents, duplicate_keys)
    tied_keys = duplicate_keys.filter("kept").select("key")
    if tied_keys.isEmpty():
        return unique_rows
    tied_rows = skew_safe_join(
        corpus.to_keyed_rows(documents), tied_keys, "key", "left_semi"
    )
    return unique_rows.union(tied_rows.dropDuplicates(["key"]).select("row.*"))


def _assign_clusters(documents: DataFrame, resemblance: WeightedJaccard) -> DataFrame:
    """Return each row's `key` with its cluster's minimum key (`first`) and size (`class_size`)."""
    node = col("key.text_hash")
    texts = documents.select(corpus.document_key(), "text").withColumn("node", node)
    rows = materialize(texts.select("key", "node"))
    texts_with_words = texts.filter(col("text").rlike(WORD_CHARACTER)).select(
        "node", "text"
    )
    rows = with_roots(
        rows, cluster_similar_texts(texts_with_words, rows.count(), resemblance)
    )
    agg_exprs = F.min("key").alias("first"), count("*").alias("class_size")
    return skew_safe_join(rows, rows.groupBy("root").agg(*agg_exprs), "root")
