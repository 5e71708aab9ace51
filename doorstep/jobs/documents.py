"""Jobs that build, audit, read and export the document collection."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if

from doorstep.etl.documents import order_documents
from doorstep.etl.sales import Sales
from doorstep.operators.nested import select_nested_fields
from doorstep.quality.reconciliation import diff_documents
from doorstep.schema import DOCUMENT_SCHEMA
from doorstep.sources.json_lines import read_json_lines, write_json_lines
from doorstep.sources.tables import StoredTable, publish

logger = logging.getLogger(__name__)


class VerificationError(RuntimeError):
    """Raised when the written data does not match the computed data."""


def build_documents(sales: Sales, collection: StoredTable) -> DataFrame:
    """Overwrite the collection with documents built from `sales` and return the stored result.

    Uses write-audit-publish: the new files are published only if their total and late document
    counts match the metrics observed during the write.
    """
    count_exprs = [
        count("*").alias("documents"),
        count_if("delivery.late").alias("late"),
    ]
    observation = Observation()

    def verify_counts(written: DataFrame) -> None:
        actual = written.agg(*count_exprs).first().asDict()
        # Spark optimizes away an empty plan along with its observed metrics, so default to 0.
        expected = dict.fromkeys(actual, 0) | observation.get
        if actual != expected:
            raise VerificationError(f"Built {expected} but stored {actual}.")
        logger.info("Stored %(documents)d documents, %(late)d of them late.", actual)

    collection.replace(
        order_documents(sales).observe(observation, *count_exprs), audit=verify_counts
    )
    return collection.read()


def reconcile_documents(
    sales: Sales, collection: StoredTable, output: str
) -> DataFrame:
    """Publish a diff of the collection and documents rebuilt from `sales`, modifying neither."""
    return publish(diff_documents(collection.read(), order_documents(sales)), output)


def scan_documents(collection: StoredTable, field_paths: Iterable[str]) -> DataFrame:
    """Read only the given dotted field paths from the stored documents, preserving nesting."""
    return select_nested_fields(collection.read(), field_paths)


def export_json(documents: DataFrame, path: str) -> DataFrame:
    """Write the documents as JSON Lines, then read back each line with its parsed fields."""
    write_json_lines(documents, path)
    return read_json_lines(documents.sparkSession, path, DOCUMENT_SCHEMA)
