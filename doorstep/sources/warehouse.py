"""Storage layout for the loaded tables, their quarantined rows and the order documents."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.schema import DOCUMENT_SCHEMA, ORDERS, TIME, TableSpec
from doorstep.sources.catalog import CatalogTable
from doorstep.sources.tables import StoredTable

LOAD_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_loaded bigint, rows_dropped bigint, "
    "text_chars bigint"
)


def get_document_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the order document table at `path`."""
    return StoredTable(spark, path, DOCUMENT_SCHEMA, key=["order_id"])


class Warehouse:
    """Provides access to the tables under one storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, spec: TableSpec) -> CatalogTable:
        return CatalogTable(
            self.spark, f"{self.location}/tables/{spec.name}", spec.schema, spec.key
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a loaded table. This method serves as the warehouse's `TableSource`."""
        return self.table(spec).read()

    def quarantine(self, name: str) -> StoredTable:
        """Return the table of rows rejected from the named input, with their original values."""
        return StoredTable(self.spark, f"{self.location}/quarantine/{name}")

    def revise_quarantine(self, name: str, checked_df: DataFrame, key: str) -> None:
        """Upsert rows with a rejection `reason` into quarantine, and delete the others from it."""
        path = self.quarantine(name).folder.path
        schema = checked_df.schema.toNullable()
        StoredTable(self.spark, path, schema, [key]).merge(
            checked_df, delete_when="reason IS NULL"
        )

    @property
    def latest_updates(self) -> StoredTable:
        """The latest valid update seen for each order in the change feed."""
        schema = ORDERS.schema.add("update_id", "long").add("changed_at", TIME)
        return StoredTable(
            self.spark, f"{self.location}/latest_updates", schema, ORDERS.key
        )

    @property
    def load_report(self) -> StoredTable:
        """Row counts for the last load. Exists only while all six tables come from that load."""
        return StoredTable(
            self.spark, f"{self.location}/load_report", LOAD_REPORT_SCHEMA
        )

    @property
    def documents(self) -> StoredTable:
        return get_document_table(self.spark, f"{self.location}/order_documents")
