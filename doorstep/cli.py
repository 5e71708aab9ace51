"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from doorstep.etl.sales import RawSales, Sales
from doorstep.jobs import documents, end_to_end, load, reports, training, validate
from doorstep.jobs.backfill import UNKNOWN_MONTH, MonthlyHistory
from doorstep.ml.examples import NotEnoughData
from doorstep.ml.metrics import classification_report
from doorstep.ml.models import Forest
from doorstep.ml.split import TEST
from doorstep.plans.catalogue import discover_queries
from doorstep.schema import CUSTOMERS, ORDERS, TableSource
from doorstep.session import build_session
from doorstep.sources.csv import DEFAULT_PATTERN, create_csv_source
from doorstep.sources.tables import publish
from doorstep.sources.warehouse import Warehouse
from doorstep.streaming.alerts import ProblemAlerts
from doorstep.streaming.core import review_feed, update_feed
from doorstep.streaming.feed import WarehouseFeed
from doorstep.streaming.orders import DailyLateCounts, OrderStates, OverdueOrders
from doorstep.streaming.reviews import ReviewLoader
from doorstep.streaming.scoring import OrderScores
from doorstep.streaming.sellers import LateSellers

STREAMS = {
    "reviews": (ReviewLoader, ("review_feed", "orders")),
    "order-states": (OrderStates, ("update_feed",)),
    "daily-counts": (DailyLateCounts, ("update_feed", "customers")),
    "late-sellers": (LateSellers, ("update_feed", "raw_sales")),
    "overdue": (OverdueOrders, ("update_feed",)),
    "alerts": (ProblemAlerts, ("update_feed", "review_feed")),
    "scores": (OrderScores, ("update_feed", "raw_sales", "model_path")),
}
"""Maps each stream name to its job class and the `Inputs` attributes passed to it."""


class CommandFailed(Exception):
    """Raised when a command must exit with a non-zero status."""


class Inputs:
    """Data sources and paths, resolved lazily from the command-line options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def option(self, name: str) -> str:
        if value := getattr(self.options, name):
            return value
        raise CommandFailed(f"This command needs --{name}.")

    def path(self, name: str) -> str:
        return f"{self.warehouse.location}/{name}"

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.option("warehouse"))

    @cached_property
    def exports(self) -> TableSource:
        return create_csv_source(self.spark, self.option("csv"), self.options.pattern)

    @property
    def sales(self) -> Sales:
        return Sales(self.warehouse.read, self.exports)

    @property
    def raw_sales(self) -> RawSales:
        return RawSales(self.exports, self.warehouse.read)

    @property
    def customers(self) -> DataFrame:
        return self.warehouse.read(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.warehouse.read(ORDERS)

    @property
    def model_path(self) -> str:
        return self.path("purchase_time_model/model")

    @property
    def update_feed(self) -> DataFrame:
        return update_feed(self.spark, self.option("updates"))

    @property
    def review_feed(self) -> DataFrame:
        return review_feed(self.spark, self.option("reviews"))


def run(inputs: Inputs) -> None:
    """Load the tables if needed, then build the documents, the reports and the model."""
    learner = Forest(trees=inputs.options.trees)
    summary = end_to_end.run_all_stages(inputs.warehouse, inputs.exports, learner)
    _show(summary)
    if not summary.filter(summary.status == end_to_end.FAILED).isEmpty():
        raise CommandFailed("A stage found too little data.")


def ingest(inputs: Inputs) -> None:
    """Overwrite the six tables with the CSV exports."""
    _show(load.load_all(inputs.warehouse, inputs.exports))


def check(inputs: Inputs) -> None:
    """Validate the stored tables and write the master view."""
    checks = validate.validate_tables(inputs.warehouse)
    _show(checks)
    if not checks.filter("NOT passed").isEmpty():
        raise CommandFailed("The tables hold orphans.")


def build(inputs: Inputs) -> None:
    """Rebuild the order documents from the stored tables and the payments export."""
    documents.build_documents(inputs.sales, inputs.warehouse.documents)


def report(inputs: Inputs) -> None:
    """Publish the six standard reports from the stored documents."""
    _show(reports.run_reports(inputs.warehouse.documents, inputs.path("reports")))


def analyze(inputs: Inputs) -> None:
    """Explore the stored documents, then train and evaluate a random forest on all ten features."""
    learner = Forest(trees=inputs.options.trees)
    output_path = inputs.path("late_model")
    _show_test_report(
        training.train_late_model(inputs.warehouse.documents, output_path, learner)
    )


def train(inputs: Inputs) -> None:
    """Train, evaluate and save the purchase-time model on the stored documents."""
    scores = training.train_purchase_time_model(
        inputs.warehouse.documents.read(),
        inputs.path("purchase_time_model"),
        Forest(trees=inputs.options.trees),
    )
    _show_test_report(scores)


def score(inputs: Inputs) -> None:
    """Score the open orders with the saved model, and show those most likely to be late."""
    scores = training.score_open_orders(
        inputs.sales, inputs.model_path, inputs.path("open_orders")
    )
    _show(scores.orderBy(scores.probability.desc()))


def drift(inputs: Inputs) -> None:
    """Publish each month's data drift against all earlier orders, and show the largest values."""
    distances = training.monitor_drift(inputs.warehouse.documents, inputs.path("drift"))
    _show(distances.orderBy(distances.distance.desc()))


def update(inputs: Inputs) -> None:
    """Apply new change feed files to the stored tables and documents."""
    _show(
        WarehouseFeed(inputs.update_feed, inputs.warehouse, inputs.exports).catch_up()
    )


def reconcile(inputs: Inputs) -> None:
    """Publish discrepancies between the stored documents and the stored tables."""
    collection = inputs.warehouse.documents
    output_path = inputs.path("reconciliation")
    findings = documents.reconcile_documents(inputs.sales, collection, output_path)
    _show(findings.groupBy("finding", "field").count())
    if not findings.isEmpty():
        raise CommandFailed("The documents are out of date.")


def register(inputs: Inputs) -> None:
    """Register the six tables in the SQL catalog under a namespace, and describe them."""
    load.register_tables(inputs.warehouse, inputs.options.namespace)
    _show(load.describe_tables(inputs.spark, inputs.options.namespace))


def backfill(inputs: Inputs) -> None:
    """Backfill the incomplete monthly partitions of the document history."""
    options = inputs.options
    history = MonthlyHistory(inputs.spark, inputs.path("history"))
    stored_docs = inputs.warehouse.documents.read()
    print(
        "Finished",
        *history.backfill(stored_docs, options.first, options.last, options.replace),
    )
    _show(history.summary().orderBy("purchase_month"))


def export(inputs: Inputs) -> None:
    """Export the stored documents as JSON Lines."""
    exported = documents.export_json(
        inputs.warehouse.documents.read(), inputs.option("output")
    )
    print(f"Exported {exported.count()} documents.")


def reset(inputs: Inputs) -> None:
    """Truncate the six tables, drop the documents, and list the directories safe to delete."""
    print(*load.reset(inputs.warehouse), sep="\n")


def stream(inputs: Inputs) -> None:
    """Run a streaming job until all available input is processed, or indefinitely with --every."""
    name = inputs.options.name
    job_class, attrs = STREAMS[name]
    job = job_class(
        *(getattr(inputs, attr) for attr in attrs), inputs.path(f"streams/{name}")
    )
    job.start(inputs.options.every).awaitTermination()
    _show(job.result())


def query(inputs: Inputs) -> None:
    """Run a predefined query on a directory of raw Parquet exports."""
    result = discover_queries()[inputs.options.name](
        inputs.spark, inputs.options.data_dir
    )
    _show(publish(result, inputs.options.output) if inputs.options.output else result)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, using each function's name and docstring as its subcommand and help."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", help="where tables, documents, reports and models are kept"
    )
    common.add_argument("--csv", help="the folder of CSV exports")
    common.add_argument(
        "--pattern", default=DEFAULT_PATTERN, help="an export's file name or glob"
    )
    common.add_argument(
        "--updates", help="the folder in which order updates land as Parquet"
    )
    common.add_argument(
        "--reviews", help="the folder in which raw reviews land as Parquet"
    )
    common.add_argument(
        "--output", help="where to publish an export or a query's result"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")

    parser = argparse.ArgumentParser(
        prog="doorstep", description="Order and delivery analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    stages = (run, ingest, check, build, report, analyze)
    maintenance = (register, update, reconcile, backfill, export, reset)
    for command in (*stages, train, score, drift, *maintenance, stream, query):
        help_text = inspect.getdoc(command)
        parsers[command] = subparsers.add_parser(
            command.__name__, parents=[common], help=help_text
        )
        parsers[command].set_defaults(command=command)
    for command in (run, analyze, train):
        parsers[command].add_argument("--trees", type=int, default=Forest.trees)
    parsers[register].add_argument("namespace")
    parsers[backfill].add_argument("--first", default="", metavar="YYYY-MM")
    parsers[backfill].add_argument("--last", default=UNKNOWN_MONTH, metavar="YYYY-MM")
    parsers[backfill].add_argument(
        "--replace", action="store_true", help="redo finished months"
    )
    parsers[stream].add_argument("name", choices=STREAMS)
    parsers[stream].add_argument(
        "--every", metavar="INTERVAL", help='for example "1 minute"'
    )
    parsers[query].add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    parsers[query].add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(
        options.master, dict(c.split("=", 1) for c in options.conf)
    )
    try:
        options.command(Inputs(spark, options))
    except (CommandFailed, NotEnoughData, FileNotFoundError) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _show_test_report(scores: DataFrame) -> None:
    _show(classification_report(scores.filter(scores.split == TEST)))


def _show(df: DataFrame) -> None:
    df.show(60, truncate=48)
