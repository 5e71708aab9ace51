"""Parquet tables with atomic replace, merge, truncate and drop operations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import StructType

from doorstep.operators.dedup import deduplicate_by_max
from doorstep.operators.frames import create_dataframe
from doorstep.operators.joins import filter_by_changed_keys
from doorstep.operators.sieves import build_membership_filter
from doorstep.session import concurrently, new_scratch_path
from doorstep.sources.versions import Version, VersionedFolder

COMPACT_AFTER = 64
"""Number of deltas that may accumulate before they are compacted into a new snapshot."""

SIEVE_FROM_BYTES = 1 << 20
"""Total delta size from which unaffected rows bypass the join, as a broadcast may not fit."""

RETENTION_SETTING = "spark.doorstep.retentionSeconds"
RETENTION_SECONDS = "900"
"""How long a superseded version is retained for in-flight readers."""

CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"
"""Snapshots are mostly IDs, which Snappy cannot compress. A session codec takes precedence."""

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_DROPPED = "dropped"


class StoredTable:
    """A merge-on-read table: the latest snapshot with subsequent deltas applied by key.

    A merge writes a delta of only the changed rows, so its cost scales with the change rather than
    the table. Each write also deletes superseded versions written by this process once their
    retention period has expired, which keeps the history bounded for long-running jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return bool(self._live())

    def count(self) -> int:
        """Return the current row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the result."""
        return self._read(lambda rows: rows, whole=True)

    def matching(self, changes: DataFrame, change_count: int) -> DataFrame:
        """Return the rows that match `changes` on the first key column.

        `change_count` is an upper bound on the number of changes. Files are filtered as they are
        scanned, so only matching rows are shuffled.
        """
        return self._read(lambda rows: self._narrow(rows, changes, change_count))

    def replace(
        self, rows: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with `rows`. `audit` gets the written data and may raise to abort."""
        if self.schema:
            rows = rows.to(self.schema)
        with self.folder.publishing(_SNAPSHOT) as version:
            self._write_snapshot(rows, version.path)
            if audit:
                audit(self.spark.read.schema(rows.schema).parquet(version.path))
        self._after_write()

    def merge(self, changes: DataFrame, delete_when: str = "false") -> None:
        """Upsert `changes` by key, deleting keys for which the SQL condition `delete_when` is true.

        Changes that share a key must be exact duplicates. The merge is idempotent.
        """
        if not (self.key and self.schema):
            raise ValueError(
                f"Merging into {self.folder.path} needs the table's schema and key."
            )
        self.create_if_absent()
        is_deleted = expr(f"({delete_when}) IS TRUE")
        columns = (
            (col(f.name) if f.name in self.key else when(~is_deleted, col(f.name)))
            .cast(f.dataType)
            .alias(f.name)
            for f in self.schema
        )
        with self.folder.publishing(_CHANGES) as version:
            version_col = lit(version.number).alias(
                "_version", metadata={"key": self.key}
            )
            changes.select(
                *columns, version_col, is_deleted.alias("_deleted")
            ).write.parquet(version.path)
        self._after_write()
        if len(self._live()) > COMPACT_AFTER:
            self.compact()

    def compact(self) -> str:
        """Compact any deltas into one snapshot and return its folder, which is plain Parquet."""
        if len(self._require_live()) > 1:
            self.replace(self.read())
        return self.folder.latest().path

    def create_if_absent(self) -> None:
        if not self.exists():
            self.truncate()

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        self.replace(
            create_dataframe(self.spark, [], self.schema or self.read().schema)
        )

    def drop(self) -> None:
        """Mark the table as dropped. Its remaining folders are then listed by `superseded`."""
        if self.exists():
            with self.folder.publishing(_DROPPED):
                pass
            self._after_write()

    def superseded(self) -> list[str]:
        """List the folders that no new reader will open, for cleanup by a retention policy."""
        base = next(self._bases(), None)
        return [
            v.path for v in self.folder.started() if base and v.number < base.number
        ]

    def _bases(self) -> Iterator[Version]:
        """Return snapshot and drop versions, newest first. Each supersedes all earlier versions."""
        return (
            version for version in self.folder.published() if version.kind != _CHANGES
        )

    def _read(
        self, filter_rows: Callable[[DataFrame], DataFrame], whole: bool = False
    ) -> DataFrame:
        *deltas, snapshot = self._require_live()
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        rows = filter_rows(reader.parquet(snapshot.path))
        if self.schema:
            rows = rows.select(*self.schema.names)
        if not deltas:
            return rows
        delta_paths = [delta.path for delta in deltas]
        key = (
            self.key
            or self.spark.read.parquet(delta_paths[0])
            .schema["_version"]
            .metadata["key"]
        )
        schema = (
            StructType([*rows.schema])
            .add("_version", "integer")
            .add("_deleted", "boolean")
        )
        changes = filter_rows(self.spark.read.schema(schema).parquet(*delta_paths))
        # Wrap the key in a struct to make the join null-safe.
        changed_keys = changes.select(struct(*key).alias("_key")).distinct()
        is_changed = struct(*key) == col("_key")
        if whole and sum(map(self.folder.size, deltas)) >= SIEVE_FROM_BYTES:
            maybe_changed = build_membership_filter(changes, key, changes.count())
            false_positives_df = rows.filter(maybe_changed).join(
                changed_keys, is_changed, "left_anti"
            )
            unchanged_df = rows.filter(~maybe_changed).union(false_positives_df)
        else:
            unchanged_df = rows.join(changed_keys, is_changed, "left_anti")
        upserts_df = deduplicate_by_max(changes, key, ["_version"]).filter(
            "NOT _deleted"
        )
        return unchanged_df.unionByName(upserts_df.select(*rows.columns))

    def _narrow(
        self, rows: DataFrame, changes: DataFrame, change_count: int
    ) -> DataFrame:
        lookup_key = struct(self.key[0]).alias("_sought")
        matched_df = filter_by_changed_keys(
            rows.select("*", lookup_key),
            changes.select(lookup_key),
            "_sought",
            change_count,
        )
        return matched_df.select(*rows.columns)

    def _write_snapshot(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, compression=self.spark.conf.get(CODEC_SETTING, CODEC))

    def _after_write(self) -> None:
        retention = float(self.spark.conf.get(RETENTION_SETTING, RETENTION_SECONDS))
        if cutoff := next(
            (v for v in self._bases() if self.folder.age(v) >= retention), None
        ):
            self.folder.remove_own(before=cutoff)

    def _live(self) -> list[Version]:
        """Return the live deltas, newest first, followed by their base snapshot."""
        live_versions = []
        for version in self.folder.published():
            if version.kind == _DROPPED:
                break
            live_versions.append(version)
            if version.kind == _SNAPSHOT:
                return live_versions
        return []

    def _require_live(self) -> list[Version]:
        if live_versions := self._live():
            return live_versions
        raise FileNotFoundError(f"There is no table at {self.folder.path}.")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path`, replacing any previous output, and read them back."""
    table = StoredTable(rows.sparkSession, path, rows.schema.toNullable())
    table.replace(rows)
    return table.read()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the scratch folder so that Spark plans joins with their actual size."""
    return publish(rows, new_scratch_path(rows.sparkSession))


def publish_all(
    spark: SparkSession, outputs: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and publish `outputs` concurrently, each under its name in `folder`."""

    def publish_output(name: str) -> DataFrame:
        return publish(outputs[name](), f"{folder}/{name}")

    published_dfs = concurrently(
        spark, (partial(publish_output, name) for name in outputs)
    )
    return dict(zip(outputs, published_dfs, strict=True))
