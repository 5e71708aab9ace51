"""Deduplication to one row per key, chosen by sort order.

The `order_by` columns must be non-null, and rows that tie on them must be exact duplicates. Every
function here deduplicates map-side, so even the hottest key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def dedup_keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key using a window. Batch only; faster than aggregating wide rows.

    Spark plans the rank filter as a `WindowGroupLimit` on both sides of the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {_join_quoted_names(keys)} ORDER BY {_join_quoted_names(order_by)})"
    return (
        rows.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")
    )


def group_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key, using an aggregation.

    This also works on streams. Catalyst knows the result is unique per key, so it eliminates a left
    join to it when none of its columns are used.
    """
    return _pick("min_by", rows, keys, order_by)


def deduplicate_by_max(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` per key, using an aggregation."""
    return _pick("max_by", rows, keys, order_by)


def _pick(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sort_key = (
        f"struct({_join_quoted_names(order_by)})"
        if len(order_by) > 1
        else _join_quoted_names(order_by)
    )
    # One aggregate per column, rather than one over a struct, lets Catalyst prune unused columns.
    agg_exprs = [
        expr(f"{agg_func}(`{name}`, {sort_key}) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def _join_quoted_names(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
