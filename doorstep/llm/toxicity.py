"""Toxicity scoring with a k-nearest-neighbours classifier over TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours found over all words would only share its
topic. The vocabulary is therefore learned: words and stems that are significantly overrepresented
in toxic examples. An extra feature pools all terms, so a long text with one offensive word is far
from a consistently abusive one. The nearest-neighbour search is exact and uses a broadcast
block-max index. Votes are weighted by similarity and calibrated to a probability by a logistic
regression fitted on the examples' leave-one-out votes. The nearest examples are returned as
evidence. Documents are not shuffled.

A text with no vocabulary terms falls back to a search of all examples using all of its words.
Near-duplicate examples with the same label are treated as one throughout, using their mean counts
and lowest id, so a frequently duplicated text cannot outweigh the others.

A text that shares no word with any example, such as a null or empty one, has no neighbours and is
scored as if all its neighbours were non-toxic. With no examples, every score is 0. Ties between
examples are broken deterministically, so identical texts get identical scores.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from doorstep.llm import corpus
from doorstep.llm.arrays import draw, parent_indices, run_start_mask, start_offsets
from doorstep.llm.block_max import BlockMaxIndex, SparseRows
from doorstep.llm.examples import sample_labelled_examples
from doorstep.llm.near_dedup import find_duplicate_clusters
from doorstep.llm.tasks import (
    iter_chunk_slices,
    sanitize_utf8,
    limit_arrow_batch_size,
    map_texts,
)
from doorstep.llm.word_index import WordIndex, count_words
from doorstep.llm.words import split_words
from doorstep.session import materialize, temporary_folder

STEM_BYTES = (3, 5)
"""Byte lengths of the word prefixes used as extra terms, so unseen inflections still match."""

NUM_EVIDENCE_EXAMPLES = 3
"""Number of neighbours reported with each score."""

POOLED_IDF = 0.22
"""Weight of the pooled feature (a text's total term count), chosen by cross-validation."""

SLICE_CELLS = 750_000
"""Approximate number of word counts the driver collects at a time while building the index."""

_SPARSE_ROW_SCHEMA = "array<struct<column: bigint, value: float>>"
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: bigint, label: double, cosine: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: sorted term hashes, their IDF, two example indexes and the calibration.

    `word_index` has a row for every example. `index` has a row for each example in `indexed`.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    indexed: np.ndarray
    word_index: WordIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    intercept: float = -math.inf
    slope: float = 0.0

    def embed(self, texts: list[str]) -> SparseRows:
        """Return L2-normalized TF-IDF vectors."""
        return _tf_idf(_pooled_counts(texts, self.vocabulary), self.idf)

    def nearest(self, texts: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's `k` nearest examples and their cosine similarities.

        Texts with no vocabulary terms fall back to the word index.
        """
        vectors = self.embed(texts)
        rows, cosines = self.index.nearest(vectors, k)
        rows = np.append(self.indexed, -1)[rows]
        if len(oov_indices := np.flatnonzero(vectors.lengths == 0)):
            word_counts = count_words([texts[i] for i in oov_indices])
            rows[oov_indices], cosines[oov_indices] = self.word_index.nearest(
                word_counts, k
            )
        return rows, cosines

    def votes(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of toxic neighbours.

        One non-toxic pseudo-vote is added to reduce the influence of distant neighbours.
        """
        weights = cosines**2
        return (weights * np.append(self.labels, 0)[rows]).sum(axis=1) / (
            weights.sum(axis=1) + 1
        )

    def verdicts(self, texts: list[str]) -> pa.Array:
        """Return each text's prediction as a struct of `score` and `evidence`."""
        rows, cosines = self.nearest(texts, self.neighbours)
        scores = _sigmoid(self.intercept + self.slope * self.votes(rows, cosines))
        is_evidence = (rows >= 0) & (np.arange(self.neighbours) < NUM_EVIDENCE_EXAMPLES)
        fields = [
            self.doc_ids[rows[is_evidence]],
            self.labels[rows[is_evidence]],
            cosines[is_evidence],
        ]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "label", "cosine"])
        prediction = [scores, _to_list_array(is_evidence.sum(axis=1), evidence)]
        return pa.StructArray.from_arrays(prediction, ["score", "evidence"])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents whose `toxic` value in `labels` is 0 or 1."""
    examples = _group_near_copies(
        sample_labelled_examples(documents, labels, "toxic", max_examples)
    )
    representatives = examples.filter("doc_id = group")
    table = (
        representatives.select(col("doc_id").cast("long"), "label")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, train_labels = (column.to_numpy() for column in table.columns)
    vocabulary = _significant_terms(examples)
    counts = _group_means(examples, lambda texts: _pooled_counts(texts, vocabulary))
    doc_freq = np.bincount(counts.columns, minlength=len(vocabulary) + 1)[:-1]
    idf = np.append(1 + np.log((1 + len(table)) / (1 + doc_freq)), POOLED_IDF)
    vectors = _tf_idf(counts, idf)

    # Sort rows by their highest-weighted term to tighten the block-max bounds.
    row_indices = parent_indices(vectors.lengths)
    is_pooled = vectors.columns == len(vocabulary)
    top_entries = np.lexsort((-vectors.values, is_pooled, row_indices))[
        run_start_mask(row_indices)
    ]
    indexed = row_indices[
        top_entries[np.argsort(vectors.columns[top_entries], kind="stable")]
    ]
    index = BlockMaxIndex(vectors.take(indexed), len(idf))
    word_index = _build_word_index(examples, doc_ids)
    model = ToxicityModel(
        vocabulary, idf, index, indexed, word_index, doc_ids, train_labels, neighbours
    )
    if not train_labels.any():
        return model
    intercept, slope = _calibrate(
        _leave_one_out_votes(model, representatives), train_labels
    )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability of being toxic) and `evidence` (the nearest examples)."""
    prediction = map_texts(documents.sparkSession, model.verdicts, _PREDICTION_SCHEMA)
    row = col("row")
    for name in ("score", "evidence"):
        row = row.withField(name, col("verdict")[name])
    scored = documents.select(struct("*").alias("row"), prediction.alias("verdict"))
    return scored.select(row.alias("row")).select("row.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    prediction = map_texts(documents.sparkSession, model.verdicts, _PREDICTION_SCHEMA)
    return documents.filter(prediction["score"] < threshold)


def _group_near_copies(examples: DataFrame) -> DataFrame:
    """Add `group` (the lowest id among same-label near duplicates) and `share` (1 / group size)."""
    size_bytes = examples.count() * corpus.KEY_BYTES
    labels = examples.select("doc_id", "label")
    members = corpus.join_by_size(
        find_duplicate_clusters(examples), labels, "doc_id", size_bytes
    )
    members = materialize(
        members.select("doc_id", struct("class_id", "label").alias("kind"))
    )
    groups = members.groupBy("kind").agg(
        F.min("doc_id").alias("group"), (1 / count("*")).alias("share")
    )
    members = materialize(
        corpus.join_by_size(members, groups, "kind", size_bytes).drop("kind")
    )
    return corpus.join_by_size(examples, members, "doc_id", size_bytes)


def _build_word_index(examples: DataFrame, group_ids: np.ndarray) -> WordIndex:
    """Index the mean word counts of each group. `group_ids` must be sorted.

    The counts are several times larger than the index, so they are staged in a temporary directory.
    Spark computes document frequencies from there, and the driver collects the counts in slices.
    """
    spark = examples.sparkSession
    with temporary_folder(spark) as staging_dir:
        vectorized = _vectorize_examples(examples, count_words)
        vectorized.write.parquet(staging_dir)
        staged = spark.read.schema(vectorized.schema).parquet(staging_dir)
        words = staged.select("group", "share", explode("cells.column").alias("word"))
        group_words = words.filter("share = 1").union(
            words.filter("share < 1").distinct()
        )
        doc_freq = group_words.groupBy("word").count().toArrow().sort_by("word")
        num_slices = math.ceil(
            (staged.agg(F.sum(size("cells"))).first()[0] or 1) / SLICE_CELLS
        )
        slice_id = pmod(xxhash64("group"), lit(num_slices))
        fetched = (
            _fetch_means(staged.filter(slice_id == i)) for i in range(num_slices)
        )
        slices = ((group_ids.searchsorted(ids), means) for ids, means in fetched)
        return WordIndex.from_slices(
            len(group_ids), *map(np.array, doc_freq.columns), slices
        )


def _group_means(
    examples: DataFrame, vectorize: Callable[[list[str]], SparseRows]
) -> SparseRows:
    """Vectorize the examples and return each group's mean vector, ordered by group id."""
    return _fetch_means(_vectorize_examples(examples, vectorize))[1]


def _vectorize_examples(
    examples: DataFrame, vectorize: Callable[[list[str]], SparseRows]
) -> DataFrame:
    """Return each example's `group`, `share` and `cells`, its sparse vector from `vectorize`."""

    def vectorize_to_arrow(texts: list[str]) -> pa.Array:
        lengths, columns, values = vectorize(texts)
        cells = pa.StructArray.from_arrays(
            [columns, np.float32(values)], ["column", "value"]
        )
        return _to_list_array(lengths, cells)

    vector = map_texts(
        examples.sparkSession, vectorize_to_arrow, _SPARSE_ROW_SCHEMA
    ).alias("cells")
    return examples.select(col("group").cast("long"), "share", vector)


def _fetch_means(computed: DataFrame) -> tuple[list[int], SparseRows]:
    """Collect `computed` and return its sorted group ids and the mean of each group's `cells`."""
    rows_by_group = defaultdict(list)
    for batch in computed.select("group", "cells").toArrow().to_batches():
        for group, cells in zip(
            batch["group"].to_pylist(), batch["cells"], strict=True
        ):
            rows_by_group[group].append(
                [field.to_numpy() for field in cells.values.flatten()]
            )
    means = [_mean_row(rows_by_group[group]) for group in sorted(rows_by_group)]
    lengths = np.array([len(columns) for columns, _ in means], np.int64)
    empty_row = np.zeros(0, np.int64), np.zeros(0, np.float32)
    cells = map(np.concatenate, zip(empty_row, *means, strict=True))
    return sorted(rows_by_group), SparseRows(lengths, *cells)


def _mean_row(rows: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Average sparse rows given as [columns, values]. A single row keeps its original order."""
    if len(rows) == 1:
        return rows[0]
    columns, values = map(np.concatenate, zip(*rows, strict=True))
    columns, inverse = np.unique(columns, return_inverse=True)
    return [columns, np.float32(np.bincount(inverse, values) / len(rows))]


def _hash_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, and of its stems if it is long enough."""
    words = split_words(texts)
    text_indices = parent_indices(words.counts)
    hashed_terms = [(text_indices, words.hashes())]
    for length in STEM_BYTES:
        has_stem = words.lengths >= length
        stems = words.stems(length).hashes()[has_stem]
        hashed_terms.append((text_indices[has_stem], stems + np.uint64(length)))
    return tuple(map(np.concatenate, zip(*hashed_terms, strict=True)))


def _count_terms(
    texts: list[str], vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's term frequencies over the sorted `vocabulary` and its total term count."""
    text_indices, terms = _hash_terms(texts)
    # Prefilter on the leading hash bits to reject most terms before the slower binary search.
    prefix_filter = np.zeros(1 << 18, bool)
    prefix_filter[vocabulary >> 46] = True
    candidates = np.flatnonzero(prefix_filter[(terms >> 46).view(np.int64)])
    columns = np.searchsorted(vocabulary[:-1], terms[candidates])
    width = max(len(vocabulary), 1)
    cells = (text_indices[candidates] * width + columns)[
        vocabulary[columns] == terms[candidates]
    ]
    cells, counts = np.unique(cells, return_counts=True)
    term_freq = SparseRows(
        np.bincount(cells // width, minlength=len(texts)), cells % width, counts
    )
    return term_freq, np.bincount(text_indices, minlength=len(texts))


def _pooled_counts(texts: list[str], vocabulary: np.ndarray) -> SparseRows:
    """Count vocabulary terms, adding the total term count as a feature for texts with a match."""
    (lengths, columns, counts), totals = _count_terms(texts, vocabulary)
    ends = np.cumsum(lengths)[lengths > 0]
    pooled = np.insert(columns, ends, len(vocabulary)), np.insert(
        counts, ends, totals[lengths > 0]
    )
    return SparseRows(lengths + (lengths > 0), *pooled)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    row_indices = parent_indices(counts.lengths)
    weights = np.sqrt(counts.values) * idf[counts.columns]
    return counts._replace(
        values=weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    )


def _significant_terms(examples: DataFrame) -> np.ndarray:
    """Select terms that are overrepresented in toxic examples, using a likelihood-ratio test.

    The cutoff is set so that fewer than one term is expected to pass by chance.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            labels = batch["label"].to_numpy()
            weights = batch["share"].to_numpy()
            for chunk in iter_chunk_slices(texts, chars=500_000):
                text_indices, terms = _hash_terms(texts[chunk])
                _, first_indices = np.unique(
                    draw(terms, text_indices), return_index=True
                )
                terms, inverse = np.unique(
                    terms[first_indices].view(np.int64), return_inverse=True
                )
                doc_freq = np.bincount(
                    inverse, weights[chunk][text_indices[first_indices]]
                ).astype(float)
                toxic_freq = np.bincount(
                    inverse, (weights * labels)[chunk][text_indices[first_indices]]
                ).astype(float)
                yield pa.record_batch(
                    {"term": terms, "holders": doc_freq, "toxic": toxic_freq}
                )

    def rounded_sum(weights: Column | str) -> Column:
        # Round so that a group's weights sum to 1 regardless of summation order.
        return F.round(F.sum(weights), 8)

    limit_arrow_batch_size(examples.sparkSession)
    term_stats = materialize(
        examples.select(sanitize_utf8("text").alias("text"), "label", "share")
        .mapInArrow(count_doc_freqs, "term bigint, holders double, toxic double")
        .groupBy("term")
        .agg(
            rounded_sum("holders").alias("holders"), rounded_sum("toxic").alias("toxic")
        )
        .filter("holders > 1")
    )
    toxic_rate = (rounded_sum(col("share") * col("label")) + 0.5) / (
        rounded_sum("share") + 1
    )
    base_rate = examples.agg(toxic_rate).first()[0] or 0.5
    toxic_freq = col("toxic")
    doc_freq = col("holders")
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / (doc_freq * rate))).otherwise(0)
        for observed, rate in (
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        )
    )
    significant = (
        term_stats.filter(toxic_freq > doc_freq * base_rate)
        .filter(log_likelihood_ratio > math.log(term_stats.count() + 1))
        .select("term")
        .toArrow()
    )
    return np.sort(significant["term"].to_numpy().view(np.uint64))


def _leave_one_out_votes(
    model: ToxicityModel, representatives: DataFrame
) -> np.ndarray:
    """Compute the vote for each group's representative, excluding its own group as a neighbour."""
    k = model.neighbours + 1

    def find_neighbours(texts: list[str]) -> SparseRows:
        rows, cosines = model.nearest(texts, k)
        return SparseRows(np.full(len(texts), k), rows.ravel(), cosines.ravel())

    rows, cosines = (
        cells.reshape(-1, k)
        for cells in _group_means(representatives, find_neighbours)[1:]
    )
    is_other_group = rows != np.arange(len(rows))[:, None]
    vote_mask = is_other_group & (is_other_group.cumsum(axis=1) <= model.neighbours)
    return model.votes(rows, cosines * vote_mask)


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on Laplace-smoothed labels and return the intercept and slope."""
    num_toxic = labels.sum()
    num_clean = (1 - labels).sum()
    targets = labels * (num_toxic + 1) / (num_toxic + 2) + (1 - labels) / (
        num_clean + 2
    )
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(30):
        fitted = _sigmoid(features @ coefficients)
        hessian = (features.T * fitted * (1 - fitted)) @ features + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - fitted))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        start_offsets(np.append(lengths, 0)).astype(np.int32), values
    )
