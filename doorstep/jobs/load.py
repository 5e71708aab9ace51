"""Jobs that create, load and truncate the six warehouse tables."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doorstep.etl.conform import rename_select, screen
from doorstep.etl.order_csv import OK, parse_order_csv
from doorstep.operators.frames import union_all
from doorstep.operators.profiling import profile_columns
from doorstep.schema import (
    LINE_NO_COL,
    LOAD_STAGES,
    ORDERS,
    TABLES,
    TEXT,
    TableSource,
    TableSpec,
)
from doorstep.session import concurrently, materialize
from doorstep.sources.csv import DEFAULT_PATTERN, create_csv_source
from doorstep.sources.versions import VersionedFolder
from doorstep.sources.warehouse import Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing tables as empty tables with their schemas and comments."""

    def create_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        table.create_if_absent()
        table.folder.add_note("_COMMENT", spec.comment)

    concurrently(warehouse.spark, (partial(create_table, spec) for spec in TABLES))


def register_tables(warehouse: Warehouse, namespace: str) -> None:
    """Create any missing tables and register all six in the catalog as `<namespace>.<table>`.

    Catalog entries reflect every later load, merge and reset. Re-registering changes no data.
    """
    warehouse.spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [
            namespace,
            VersionedFolder(warehouse.spark, f"{warehouse.location}/namespace").path,
        ],
    )
    create_tables(warehouse)
    for spec in TABLES:
        warehouse.table(spec).expose_as(f"{namespace}.{spec.name}", spec.comment)


def describe_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Profile the registered tables through the catalog, returning types and counts per column."""
    return union_all(
        profile_columns(spark.table(f"{namespace}.{spec.name}")).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in TABLES
    )


def publish_tables(
    warehouse: Warehouse, exports: TableSource, namespace: str
) -> DataFrame:
    """Register the tables under `namespace`, load them, and profile them through the catalog."""
    register_tables(warehouse, namespace)
    load_all(warehouse, exports)
    return describe_tables(warehouse.spark, namespace)


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    raw: DataFrame,
    parents: TableSource | None = None,
) -> None:
    """Overwrite one table and its quarantine. `parents` defaults to the stored tables."""
    validated = screen(spec, raw, parents or warehouse.read)
    accepted = rename_select(spec, validated.filter("reason IS NULL"))
    rejected = validated.filter("reason IS NOT NULL")
    writes = (
        partial(warehouse.table(spec).replace, accepted),
        partial(warehouse.quarantine(spec.name).replace, rejected),
    )
    concurrently(warehouse.spark, writes)


def load_in_stages(
    warehouse: Warehouse, exports: TableSource
) -> Iterator[tuple[TableSpec, ...]]:
    """Overwrite all six tables, yielding each stage's table specs once the stage is written.

    The load report acts as a success marker. It is dropped first and written last, so the mix of
    old and new tables left by an interrupted load is never mistaken for a completed load.
    """

    def load(spec: TableSpec) -> None:
        load_table(warehouse, spec, exports(spec))

    # Open every export first to fail fast on a missing file or column before modifying any data.
    concurrently(warehouse.spark, (partial(exports, spec) for spec in TABLES))
    warehouse.load_report.drop()
    create_tables(warehouse)
    for stage in LOAD_STAGES:
        concurrently(warehouse.spark, (partial(load, spec) for spec in stage))
        yield stage
    warehouse.load_report.replace(_count_stored_rows(warehouse))


def load_all(warehouse: Warehouse, exports: TableSource) -> DataFrame:
    """Overwrite all six tables and report the rows read, loaded and dropped for each export."""
    for _ in load_in_stages(warehouse, exports):
        pass
    return warehouse.load_report.read()


def ingest_all(
    spark: SparkSession, csv_folder: str, location: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Load a folder of CSV exports into the warehouse at `location` and return the load report."""
    return load_all(
        Warehouse(spark, location), create_csv_source(spark, csv_folder, pattern)
    )


def loaded_orders(warehouse: Warehouse) -> int:
    """Return the number of stored orders, or 0 if they are not from a completed load."""
    return warehouse.table(ORDERS).count() if warehouse.load_report.exists() else 0


def reset(warehouse: Warehouse) -> list[str]:
    """Truncate the six tables, preserving their schemas, and drop all derived tables.

    Returns the folders that still contain superseded data. Folders written by an earlier run are
    left for their owner to delete.
    """
    tables = [warehouse.table(spec) for spec in TABLES]
    quarantines = map(
        warehouse.quarantine, ["order_updates", *(spec.name for spec in TABLES)]
    )
    derived = [
        warehouse.load_report,
        warehouse.documents,
        warehouse.latest_updates,
        *quarantines,
    ]
    for table in derived:
        table.drop()
    concurrently(warehouse.spark, (table.truncate for table in tables))
    return [folder for table in (*tables, *derived) for folder in table.superseded()]


def _count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Compute load counts from storage, since every input row is in a table or its quarantine."""

    def count_rows(spec: TableSpec) -> DataFrame:
        length_sql = " + ".join(
            f"ifnull(length({f.name}), 0L)" for f in spec.fields if f.type == TEXT
        )
        accepted = warehouse.read(spec).selectExpr(
            "true AS loaded", f"{length_sql} AS chars"
        )
        rejected = (
            warehouse.quarantine(spec.name)
            .read()
            .selectExpr("false AS loaded", "0L AS chars")
        )
        return accepted.unionByName(rejected).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS rows_read",
            "count_if(loaded) AS rows_loaded",
            "count_if(NOT loaded) AS rows_dropped",
            "ifnull(sum(chars), 0) AS text_chars",
        )

    return union_all(
        concurrently(warehouse.spark, (partial(count_rows, spec) for spec in TABLES))
    )


def parse_order_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse raw order CSV lines and quarantine invalid ones with their original text."""
    parsed = materialize(parse_order_csv(lines))
    rejected = parsed.filter(col("verdict") != OK).select(
        LINE_NO_COL, "verdict", "csv_text"
    )
    warehouse.quarantine("order_csv_lines").replace(rejected)
    return parsed.drop("csv_text")
