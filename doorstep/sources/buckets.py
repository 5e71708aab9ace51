"""Hash-bucketed stored tables that support key lookups without a full scan."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from doorstep.session import materialize, new_scratch_path
from doorstep.sources.tables import StoredTable

ROWS_PER_BUCKET = 250_000

_BUCKETS = "bucket_count"
_BUCKET = "bucket_number"


class BucketedTable(StoredTable):
    """A table whose snapshots are partitioned by the hash of the first key column.

    The bucket count scales with the table size, so `matching` reads at most one bucket of bounded
    size per requested key, plus any uncompacted merges.
    """

    def _write_snapshot(self, rows: DataFrame, path: str) -> None:
        rows = materialize(rows)
        num_buckets = math.ceil(rows.count() / ROWS_PER_BUCKET)
        if num_buckets <= 1:
            rows.write.parquet(path)
            return
        bucketed_df = rows.withColumns(
            {_BUCKETS: lit(num_buckets), _BUCKET: self._bucket(num_buckets)}
        )
        bucketed_df.repartition(_BUCKET).write.partitionBy(_BUCKETS, _BUCKET).parquet(
            path
        )

    def _narrow(
        self, rows: DataFrame, changes: DataFrame, change_count: int
    ) -> DataFrame:
        if _BUCKET in rows.columns:
            num_buckets = int(
                self.folder.partition_value(self._require_live()[-1], _BUCKETS)
            )
            required_buckets = (
                changes.select(self._bucket(num_buckets)).distinct().collect()
            )
            rows = rows.filter(
                col(_BUCKET).isin([bucket for (bucket,) in required_buckets])
            )
        return super()._narrow(rows, changes, change_count)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key[0]), lit(num_buckets))


def lookup_table(rows: DataFrame, key: str) -> BucketedTable:
    """Copy static rows to a bucketed table in the scratch folder for repeated lookups by `key`."""
    spark = rows.sparkSession
    table = BucketedTable(
        spark, new_scratch_path(spark), rows.schema.toNullable(), [key]
    )
    table.replace(rows)
    return table
