"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32

from doorstep.llm import corpus
from doorstep.operators.dedup import dedup_keep_first
from doorstep.operators.joins import fk_filter
from doorstep.operators.sampling import build_exact_sample_filter
from doorstep.session import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, by CRC-32 of its text. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int, seed: int = 0
) -> DataFrame:
    """Sample up to `limit` distinct texts by id, each with its lowest `doc_id` and its `label`.

    `labels` has `doc_id` and the 0/1 column `label_col`. Rows with a null in either, or with no
    matching document, are ignored. Conflicting labels are averaged. If an id has several texts, the
    first in sort order is kept.
    """
    valid_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
    )
    valid_labels = materialize(
        fk_filter(valid_labels, documents.select("doc_id").distinct(), "doc_id")
    )
    count = valid_labels.count()
    sampled_labels = valid_labels.filter(
        build_exact_sample_filter(valid_labels, count, limit, "doc_id", seed)
    )
    texts = documents.select("doc_id", corpus.text_or_empty().alias("text"))
    texts = corpus.join_by_size(
        texts, sampled_labels, "doc_id", min(count, limit) * corpus.KEY_BYTES
    )
    return materialize(
        dedup_keep_first(texts, ["doc_id"], ["text"])
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), avg("label").alias("label"))
    )
