"""Projection of nested records by dotted path."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def select_nested_fields(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Select the given paths, preserving nesting, so Parquet scans read only those leaf columns."""
    return df.select(*_fields([path.split(".") for path in paths], parent=None))


def _fields(paths: list[list[str]], parent: Column | None) -> list[Column]:
    subpaths_by_field: dict[str, list[list[str]]] = {}
    for name, *subpath in paths:
        subpaths_by_field.setdefault(name, []).append(subpath)
    fields = []
    for name, subpaths in subpaths_by_field.items():
        field = col(name) if parent is None else parent[name]
        is_fully_selected = [] in subpaths
        fields.append(
            (field if is_fully_selected else struct(*_fields(subpaths, field))).alias(
                name
            )
        )
    return fields
