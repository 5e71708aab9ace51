"""Queries that run each corpus operator on Parquet tables and return auditable results."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from doorstep.llm import (
    corpus,
    decontamination,
    packing,
    pii,
    quality,
    sharding,
    toxicity,
)
from doorstep.llm.embedding_dedup import embedding_components
from doorstep.llm.examples import in_fold
from doorstep.llm.line_dedup import dedup_lines
from doorstep.llm.near_dedup import find_duplicate_clusters
from doorstep.llm.tokenization import tokenize

DECISION_THRESHOLD = 0.3
"""Minimum score at which a document is predicted to have label 1."""

QUALITY_TEST_FOLD = (0, 5)
TOXICITY_TEST_FOLD = (2, 4)
"""Each classifier's held-out fold, as (fold index, number of folds)."""

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

_BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sql(name: str) -> str:
    """Load a query's reference DuckDB SQL, which expects views named after the tables."""
    return (files(__package__) / f"{name}.sql").read_text("utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and contaminated word counts and a digest of matched items."""
    contamination = decontamination.measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items_digest = sha2(array_join("item_ids", ","), 256)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        items_digest.alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards and to a slot within that shard.

    Shards are balanced by bytes. Assignments are not stable when a shard is added, so
    `grown_shard` is null.
    """
    measured = sharding.measure(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "tokens",
        "group",
        crc32(corpus.text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(measured).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the four base kinds, and all scored spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*_BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to same-label near duplicates and its connected component."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_TEST_FOLD)
    model = quality.fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(documents, model).select(
        *_prediction_columns(held_out)
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a model on `documents` using the labels in `data_dir`, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(
        documents, labels.filter(~in_fold(*TOXICITY_TEST_FOLD))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its nearest labelled examples."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, data_dir))
    return scored.select(*_prediction_columns(in_fold(*TOXICITY_TEST_FOLD)), "evidence")


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document segment, with a checksum instead of token ids.

    `tokenizer_dir` defaults to the environment variable `TOKENIZER_DIR`.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    segments = packing.split_into_segments(tokenize(documents, path, END_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        segments.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of 2,048 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
