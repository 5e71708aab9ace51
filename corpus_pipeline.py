"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory, which contains
`documents`, `labels` and `benchmark` as Parquet. Every stage except the last preserves its input
columns. Null and empty texts are treated as clean and as duplicates of each other, so one of them
reaches the packing stage, as does one copy of any duplicate row. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from doorstep.llm.decontamination import decontaminate
from doorstep.llm.line_dedup import dedup_lines
from doorstep.llm.near_dedup import drop_near_duplicates
from doorstep.llm.queries import (
    DECISION_THRESHOLD,
    packing_plan,
    read_table,
    toxicity_model,
)
from doorstep.llm.toxicity import drop_toxic
from doorstep.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled subset."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir), DECISION_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents emptied as a result, and update `n_chars`."""
    deduped_df = dedup_lines(docs, drop_emptied=True, count_as=None)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final output.

    Each stage's output is written as Parquet under the stage name and read back, so losing an
    executor recomputes at most part of one stage. Outputs go to `output_dir`, which defaults to a
    new path in the shared scratch directory.
    """
    base_path = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_path}/{name}")
        docs = spark.read.parquet(f"{base_path}/{name}")
    return docs
