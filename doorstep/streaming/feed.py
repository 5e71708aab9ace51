"""Apply the change feed to a warehouse as new files arrive."""

from pyspark.sql import DataFrame

from doorstep.jobs.incremental import apply_feed
from doorstep.quality.integrity import count_table_rows
from doorstep.schema import TableSource
from doorstep.sources.warehouse import Warehouse
from doorstep.streaming.core import StreamJob


class WarehouseFeed(StreamJob):
    """Processes each change feed file once per full load.

    A new load overwrites the applied changes, so the feed is then replayed from the beginning.
    """

    def __init__(self, updates: DataFrame, warehouse: Warehouse, exports: TableSource):
        if not warehouse.load_report.exists():
            raise FileNotFoundError(
                f"There is no finished load at {warehouse.location}."
            )
        load_version = warehouse.load_report.folder.latest().number
        super().__init__(
            warehouse.spark,
            f"{warehouse.location}/streams/feed-after-load-{load_version}",
        )
        self.updates = updates
        self.warehouse = warehouse
        self.exports = exports

    def changes(self) -> DataFrame:
        return self.updates

    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        apply_feed(self.warehouse, self.exports, changes)

    def result(self) -> DataFrame:
        return count_table_rows(self.warehouse.read)
