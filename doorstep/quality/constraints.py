"""Validate the raw exports against the constraints a relational database would enforce.

Violations use raw table and column names so they can be sent to the source data owner.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from doorstep.etl import rules
from doorstep.operators.frames import union_all
from doorstep.operators.joins import find_orphans, filter_by_changed_keys
from doorstep.schema import LINE_NO_COL, TABLES, FieldSpec, TableSource, TableSpec
from doorstep.session import concurrently, materialize


def check_primary_keys(exports: TableSource) -> DataFrame:
    """Find null or duplicate primary keys. `versions` > 1 indicates conflicting duplicates.

    Invalid keys are identified first so that full rows are shuffled only for those keys.
    """

    def find_key_violations(spec: TableSpec) -> DataFrame:
        id_col, *seq_cols = spec.raw_key
        # Wrap the key in a struct to make the join null-safe.
        raw_df = exports(spec).withColumn("key", struct(*spec.raw_key))
        key_counts = raw_df.groupBy(
            "key", rules.has_key(spec).alias("complete")
        ).count()
        invalid_keys = materialize(key_counts.filter("count > 1 OR NOT complete"))
        return (
            filter_by_changed_keys(raw_df, invalid_keys, "key", invalid_keys.count())
            .groupBy(*(field.raw_name for field in spec.fields))
            .agg(count("*").alias("copies"), F.min(LINE_NO_COL).alias(LINE_NO_COL))
            .groupBy(*spec.raw_key)
            .agg(
                F.sum("copies").alias("row_count"),
                F.min(LINE_NO_COL).alias("first_line_no"),
                count("*").alias("versions"),
            )
            .selectExpr(
                f"'{spec.raw_name}' AS table_name",
                f"{id_col} AS key_id",
                f"int({seq_cols[0] if seq_cols else 'NULL'}) AS item_seq",
                "row_count",
                "first_line_no",
                "versions",
            )
        )

    spark = exports(TABLES[0]).sparkSession
    return union_all(
        concurrently(spark, (partial(find_key_violations, spec) for spec in TABLES))
    )


def check_foreign_keys(exports: TableSource) -> DataFrame:
    """Find foreign keys in the raw rows that are null or missing from the raw parent table."""

    def find_unmatched_keys(child: TableSpec, parent: TableSpec) -> DataFrame:
        (key,) = parent.raw_key
        return find_orphans(
            exports(child), exports(parent).select(key).distinct(), key
        ).selectExpr(
            f"'{child.raw_name}' AS table_name",
            LINE_NO_COL,
            f"'{key}' AS column_name",
            f"{key} AS missing_id",
        )

    return union_all(
        find_unmatched_keys(child, parent)
        for child in TABLES
        for parent in child.parents
    )


def check_required_columns(exports: TableSource) -> DataFrame:
    """Count nulls in each required column, using a single pass per table."""

    def count_nulls(spec: TableSpec) -> DataFrame:
        count_exprs = [
            f"struct('{field.raw_name}' AS column_name, count(*) AS row_count, "
            f"count_if({rules.missing(field)}) AS null_count)"
            for field in spec.fields
            if field.required
        ]
        return (
            exports(spec)
            .selectExpr(f"array({', '.join(count_exprs)}) AS counts")
            .selectExpr(f"'{spec.raw_name}' AS table_name", "inline(counts)")
        )

    return union_all(map(count_nulls, TABLES)).withColumn(
        "passed", col("null_count") == 0
    )


def check_value_ranges(exports: TableSource) -> DataFrame:
    """Report each out-of-range numeric value as `bad_value`. Nulls always pass."""

    def build_checks(spec: TableSpec) -> list[tuple[FieldSpec, str, str]]:
        return [
            (field, predicate, f"CAST({field.raw_name} AS decimal(12,2)) AS bad_value")
            for field in spec.fields
            if (predicate := rules.out_of_range(field))
        ]

    bounded_specs = [spec for spec in TABLES if build_checks(spec)]
    return union_all(
        _find_violations(spec, exports(spec), build_checks(spec))
        for spec in bounded_specs
    )


def check_declared_types(exports: TableSource) -> DataFrame:
    """Find values that overflow their declared type; `fault` is `too_long` or `too_large`."""
    rules_by_fault = {"too_long": rules.too_long, "too_large": rules.too_large}

    def build_checks(spec: TableSpec) -> list[tuple[FieldSpec, str, str]]:
        return [
            (field, predicate, f"'{fault}' AS fault")
            for field in spec.fields
            for fault, rule in rules_by_fault.items()
            if (predicate := rule(field))
        ]

    return union_all(
        _find_violations(spec, exports(spec), build_checks(spec)) for spec in TABLES
    )


def _find_violations(
    spec: TableSpec, raw_df: DataFrame, checks: Iterable[tuple[FieldSpec, str, str]]
) -> DataFrame:
    """Return one row for each check that a raw row fails.

    Each check is a tuple of (field, SQL predicate matching violations, detail expression).
    """
    predicates, violation_exprs = [], []
    for field, predicate, detail_expr in checks:
        predicates.append(predicate)
        violation_struct = f"struct('{field.raw_name}' AS column_name, {detail_expr})"
        violation_exprs.append(f"if({predicate}, {violation_struct}, NULL)")
    return raw_df.filter(" OR ".join(predicates)).selectExpr(
        f"'{spec.raw_name}' AS table_name",
        LINE_NO_COL,
        f"inline(array_compact(array({', '.join(violation_exprs)})))",
    )
