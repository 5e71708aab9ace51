"""Test helpers for comparing results, querying the exports with DuckDB and inspecting plans."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.ml.models import Forest
from doorstep.plans.sql import build_standalone_sql
from tests.datasets import SCHEMAS

SMALL_FOREST_LEARNER = Forest(trees=21, depth=6, parts=2)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
"""Disables AQE coalescing so small test data spans many partitions, as large data would."""

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
"""Disables automatic broadcast so small test data uses shuffle joins, as large data would."""


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each exported table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def fetch_sql_rows(data_dir: str, query: str, after_feed: bool = False) -> list[tuple]:
    """Run a query against the relations defined in `relations.sql` and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.execute(build_standalone_sql(query, after_feed)).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match DuckDB's result for a standalone SQL statement."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(result_df, expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, ignoring order and float rounding errors."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final plan executed by AQE."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or checkpointed within the block.

    These steps truncate lineage, so they do not appear in the final result's plan.
    """
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        yield plans


def _sort_rows(rows: DataFrame | Iterable) -> list:
    collected_rows = rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows
    return sorted(map(_normalize_value, collected_rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value) -> tuple:
    if value is None:
        return ()
    if isinstance(value, tuple):
        return (tuple(map(_sort_key, value)),)
    return (float(f"{value:.9g}") if isinstance(value, float) else value,)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
