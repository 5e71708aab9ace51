"""Persistent counters with exactly-once updates per micro-batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct
from pyspark.sql.types import StructType

from doorstep.operators.joins import filter_by_changed_keys
from doorstep.sources.buckets import BucketedTable


class StoredTotals:
    """Running totals per key. Each row stores its last batch ID, making replays idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, counters: list[str]
    ):
        self.keys = StructType.fromDDL(key_schema).names
        self.counters = counters
        schema = ", ".join(
            [key_schema, *(f"{name} bigint" for name in (*counters, "batch_id"))]
        )
        self.table = BucketedTable(spark, path, schema, self.keys)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def start_from(self, df: DataFrame) -> None:
        """Overwrite the totals with the per-key sums of `df`."""
        self.table.replace(self._sums(df).withColumn("batch_id", lit(None)))

    def add(self, deltas: DataFrame, row_count: int, batch_id: int) -> None:
        """Add `deltas`, which may be negative, to the totals for their keys."""
        # Wrap the join key in a struct so that null keys match.
        join_key = struct(*self.keys)
        deltas = deltas.select(*self.keys, *self.counters).withColumn("_key", join_key)
        candidates = self.table.matching(deltas, row_count).withColumn("_key", join_key)
        existing = filter_by_changed_keys(candidates, deltas, "_key", row_count)
        totals = self._sums(
            deltas.unionByName(existing, allowMissingColumns=True),
            bool_or(col("batch_id").eqNullSafe(batch_id)).alias("_moved"),
        )
        self.table.merge(
            totals.filter("NOT _moved").withColumn("batch_id", lit(batch_id))
        )

    def _sums(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.counters)
        return df.groupBy(*self.keys).agg(*sums, *extra_aggs)
