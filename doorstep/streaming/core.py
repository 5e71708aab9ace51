"""Shared streaming file sources and a base class for jobs that maintain a table.

No job sets a watermark, because changes may arrive weeks late and must still be processed. Spark
replays an interrupted batch from its checkpoint, and every job's writes are idempotent, so a
restart neither loses nor duplicates data.

A stream-static join would shuffle the whole table for every batch and could not split a hot key.
Instead, a job copies the static data it needs into hash buckets when it is created and buckets its
own lookup tables the same way, so each batch reads only the buckets for its keys. Later changes to
the static tables are picked up only when the job restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from doorstep.schema import ORDER_REVIEWS, ORDER_UPDATE_SCHEMA
from doorstep.session import default_settings, temporary_folder
from doorstep.sources.buckets import BucketedTable
from doorstep.sources.tables import StoredTable

MAX_FILES_PER_TRIGGER = 1_000
"""Limits the micro-batch size so that a backlog is processed incrementally."""

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
"""Keys never expire, so state is kept on disk unless the session configures another state store."""


def update_feed(
    spark: SparkSession, folder: str, files_per_batch: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream order updates from the Parquet files that land in `folder`."""
    return _read_file_stream(spark, folder, ORDER_UPDATE_SCHEMA, files_per_batch)


def review_feed(
    spark: SparkSession, folder: str, files_per_batch: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream raw reviews from the Parquet files that land in `folder`."""
    return _read_file_stream(spark, folder, ORDER_REVIEWS.raw_schema, files_per_batch)


def _read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    # By default, Spark ignores files with a timestamp more than a week older than the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables and a checkpoint under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the stream of new or changed rows."""

    @abstractmethod
    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored result."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or else as `availableNow`."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_STORE_CONF):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> StoredTable:
        table = StoredTable(self.spark, f"{self.location}/{name}", schema, key)
        table.create_if_absent()
        return table

    def _lookup_table(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> StoredTable:
        table = BucketedTable(self.spark, f"{self.location}/{name}", schema, key)
        table.create_if_absent()
        return table

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch as Parquet so it can be reread without touching the state store. Read it
        # with the job's own session, because a stateful stream disables adaptive query execution.
        with temporary_folder(self.spark) as staging_path:
            batch_df.write.parquet(staging_path)
            changes = self.spark.read.schema(batch_df.schema).parquet(staging_path)
            if row_count := changes.count():
                self.apply(changes, row_count, batch_id)
