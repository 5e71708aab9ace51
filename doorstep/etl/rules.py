"""Validation rules as SQL predicates on raw columns. Each predicate is true for a violation.

The loader and the data quality checks share these rules so that they validate consistently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from doorstep.schema import UNPARSED_COL, FieldSpec, TableSpec


def missing(field: FieldSpec) -> str | None:
    """Return a predicate matching nulls in a required field."""
    return f"{field.raw_name} IS NULL" if field.required else None


def too_long(field: FieldSpec) -> str | None:
    """Return a predicate matching strings longer than `max_length` code points."""
    return (
        f"length({field.raw_name}) > {field.max_length}" if field.max_length else None
    )


def too_large(field: FieldSpec) -> str | None:
    """Return a predicate matching values whose integer part overflows the field's decimal type."""
    if not isinstance(field.type, DecimalType):
        return None
    return f"abs({field.raw_name}) >= {10 ** (field.type.precision - field.type.scale)}"


def out_of_range(field: FieldSpec) -> str | None:
    """Return a predicate matching values below the field's minimum or above its maximum."""
    bounds = (("<", field.minimum), (">", field.maximum))
    conditions = [
        f"{field.raw_name} {op} {bound}" for op, bound in bounds if bound is not None
    ]
    return " OR ".join(conditions) or None


def violates_rule(spec: TableSpec, raw: DataFrame) -> Column:
    """Return whether a raw row violates any rule; never null.

    Foreign key columns are skipped because they only need to match a parent row.
    """
    rules = (missing, too_long, too_large, out_of_range)
    foreign_keys = [parent.key[0] for parent in spec.parents]
    fields = [field for field in spec.fields if field.name not in foreign_keys]
    violations = [
        violation for field in fields for rule in rules if (violation := rule(field))
    ]
    if UNPARSED_COL in raw.columns:
        violations.append(f"{UNPARSED_COL} IS NOT NULL")
    return expr(f"({' OR '.join(violations)}) IS TRUE")


def has_key(spec: TableSpec) -> Column:
    """Return whether every key column of a raw row is non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in spec.raw_key))
