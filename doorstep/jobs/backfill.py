"""Document history, partitioned by purchase month and backfilled in batches of months."""

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, substring_index

from doorstep.operators.frames import create_dataframe
from doorstep.schema import DOCUMENT_SCHEMA
from doorstep.sources.tables import StoredTable
from doorstep.sources.versions import VersionedFolder

UNKNOWN_MONTH = "unknown"
"""Partition value for documents without a purchase timestamp. Sorts after every real month."""

MONTHS_PER_WRITE = 12
"""Batch size in months, which limits the work lost if a backfill is interrupted."""

_MANIFEST_SCHEMA = "purchase_month string, folder string, written_by int"


def purchase_month() -> Column:
    """Return a document's purchase month as `yyyy-MM`."""
    return coalesce(substring_index("purchased_at", "-", 2), lit(UNKNOWN_MONTH))


def list_months(documents: DataFrame) -> list[str]:
    """Return the distinct purchase months in ascending order."""
    return sorted(
        month for (month,) in documents.select(purchase_month()).distinct().collect()
    )


class MonthlyHistory:
    """Documents partitioned by month, with a manifest table that tracks committed partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.finished = StoredTable(
            spark, f"{path}/finished", _MANIFEST_SCHEMA, ["purchase_month"]
        )
        self._writes = VersionedFolder(spark, f"{path}/documents")
        self._attempts = VersionedFolder(spark, f"{path}/attempts")

    def read(self, first: str = "", last: str = UNKNOWN_MONTH) -> DataFrame:
        """Read the committed months from `first` to `last`, pruning all other partitions."""
        manifest = self._finished_months().filter(
            col("purchase_month").between(first, last)
        )
        paths = [f"{self._writes.path}/{entry.folder}" for entry in manifest.collect()]
        if not paths:
            return create_dataframe(self.spark, [], DOCUMENT_SCHEMA)
        return self.spark.read.schema(DOCUMENT_SCHEMA).parquet(*paths)

    def backfill(
        self,
        documents: DataFrame,
        first: str = "",
        last: str = UNKNOWN_MONTH,
        replace: bool = False,
        max_months: int | None = None,
    ) -> list[str]:
        """Backfill the partitions from `first` to `last` and return the months written.

        Committed months are skipped unless `replace` is set, so rerunning resumes a backfill that
        was interrupted or reached `max_months`. The manifest records the attempt number that wrote
        each month. `documents` is scanned repeatedly, so persist it first.
        """
        with self._attempts.publishing("attempt") as attempt:
            source_months = set(list_months(documents))
        committed_months = {
            entry.purchase_month for entry in self._finished_months().collect()
        }
        candidates = (
            source_months | committed_months
            if replace
            else source_months - committed_months
        )
        pending_months = sorted(
            month for month in candidates if first <= month <= last
        )[:max_months]
        for months in batched(pending_months, MONTHS_PER_WRITE):
            folder = self._write(documents, months)
            entries = [
                (
                    m,
                    f"{folder}/purchase_month={m}" if m in source_months else None,
                    attempt.number,
                )
                for m in months
            ]
            manifest_updates = create_dataframe(self.spark, entries, _MANIFEST_SCHEMA)
            self.finished.merge(manifest_updates, delete_when="folder IS NULL")
        return pending_months

    def summary(self) -> DataFrame:
        """Return total and late order counts per stored month, with the attempt that wrote it."""
        counts = (
            self.read()
            .groupBy(purchase_month().alias("purchase_month"))
            .agg(
                count("*").alias("orders"),
                count_if("delivery.late").alias("late_orders"),
            )
        )
        return counts.join(self._finished_months().drop("folder"), "purchase_month")

    def _write(self, documents: DataFrame, months: tuple[str, ...]) -> str:
        """Write the given month partitions to a new folder and return its name."""
        with_month = documents.withColumn("purchase_month", purchase_month())
        # Rebalance so a small partition gets one file and a large one is split across many tasks.
        batch = with_month.filter(with_month.purchase_month.isin(*months)).hint(
            "rebalance", "purchase_month"
        )
        with self._writes.publishing("months") as version:
            batch.write.parquet(version.path, partitionBy="purchase_month")
        return version.path.removeprefix(f"{self._writes.path}/")

    def _finished_months(self) -> DataFrame:
        if self.finished.exists():
            return self.finished.read()
        return create_dataframe(self.spark, [], _MANIFEST_SCHEMA)
