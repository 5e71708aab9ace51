"""Validate, deduplicate and cast raw exports to produce the loaded tables.

A row is loaded if it is the first record for its key, its parents are loaded, and it passes all
validation rules. If that first record is rejected, a later duplicate never replaces it.

`conform` returns only the accepted rows and is the cheaper way to query raw data. `screen` returns
every raw row with its rejection reason, if any, for loads that must also report rejects.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from doorstep.etl.rules import violates_rule, has_key
from doorstep.operators.dedup import dedup_keep_first
from doorstep.operators.frames import union_all
from doorstep.operators.joins import fk_filter, skew_safe_join
from doorstep.operators.sieves import (
    BloomFilter,
    find_frequent_hashes,
    build_frequent_key_filter,
)
from doorstep.schema import LINE_NO_COL, LOAD_STAGES, TableSource, TableSpec
from doorstep.session import concurrently, materialize
from doorstep.sources.json_lines import document_json

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
MISSING_PARENT = "missing_parent"
BROKEN_RULE = "broken_rule"

DuplicateKeyFilter = Callable[[TableSpec], Column]
"""Returns a predicate matching every duplicate key in an export. False positives are allowed."""


def rename_select(
    spec: TableSpec, raw: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast raw columns to the table schema, then append the `keep` columns."""
    casts = [
        f"try_cast({f.raw_name} AS {f.type.simpleString()}) AS {f.name}"
        for f in spec.fields
    ]
    return raw.selectExpr(*casts, *keep)


def build_duplicate_key_filter(exports: TableSource) -> DuplicateKeyFilter:
    """Build a filter for possible duplicate keys, at the cost of one extra key scan per export."""
    return cache(lambda spec: build_frequent_key_filter(exports(spec), spec.raw_key))


def first_valid_rows(
    spec: TableSpec,
    raw: DataFrame,
    keep: Sequence[str] = (),
    repeats: DuplicateKeyFilter | None = None,
) -> DataFrame:
    """Return the first record per key, if it is valid, cast to the table schema.

    Foreign keys are not checked. If `repeats` is given, only the rows it matches are shuffled.
    """
    flagged = raw.filter(has_key(spec)).withColumn("_broken", violates_rule(spec, raw))
    duplicate_candidates = flagged.filter(repeats(spec)) if repeats else flagged
    deduped = dedup_keep_first(duplicate_candidates, spec.raw_key, [LINE_NO_COL])
    if repeats:
        deduped = flagged.filter(~repeats(spec)).unionByName(deduped)
    return rename_select(spec, deduped.filter("NOT _broken"), keep)


def conform(
    spec: TableSpec,
    raw: DataFrame,
    loaded: TableSource,
    repeats: DuplicateKeyFilter | None = None,
) -> DataFrame:
    """Return a table's accepted rows, checking foreign keys against its `loaded` parents."""

    def drop_orphans(df: DataFrame) -> DataFrame:
        for parent in spec.parents:
            df = fk_filter(df, loaded(parent), parent.key[0])
        return df

    if spec.orphans_first:
        return first_valid_rows(spec, drop_orphans(raw), repeats=repeats)
    return drop_orphans(first_valid_rows(spec, raw, repeats=repeats)).select(
        *spec.columns
    )


def conformed(
    exports: TableSource, repeats: DuplicateKeyFilter | None = None
) -> TableSource:
    """Return the conformed tables as lazy views over the exports."""

    @cache
    def load_table(spec: TableSpec) -> DataFrame:
        return conform(spec, exports(spec), load_table, repeats)

    return load_table


def add_rejection_reason(
    spec: TableSpec, raw: DataFrame, loaded: TableSource
) -> DataFrame:
    """Add `reason` for orphans and rule violations, else null. Duplicates are not checked."""
    df = raw.withColumn("_orphan", lit(False))
    for parent in spec.parents:
        parent_keys = loaded(parent).select(*parent.key, lit(True).alias("_known"))
        df = skew_safe_join(df, parent_keys, parent.key, "left")
        df = df.withColumn("_orphan", expr("_orphan OR _known IS NULL")).drop("_known")
    reason = when(col("_orphan"), MISSING_PARENT).when(
        violates_rule(spec, raw), BROKEN_RULE
    )
    return df.select(*raw.columns, reason.alias("reason"))


def screen(spec: TableSpec, raw: DataFrame, loaded: TableSource) -> DataFrame:
    """Add a rejection `reason` to every raw row, or null if the row is accepted.

    Possible orphans and duplicates are identified from the keys alone. Only those candidates and
    invalid rows are shuffled, validated and materialized, so listing rejects needs no extra scan.
    All other rows are read directly from `raw`, which must be deterministic.
    """
    key_hash = xxhash64(*spec.raw_key)
    suspects = find_frequent_hashes(raw, key_hash, more_than=1)
    if spec.parents:
        suspects = suspects.unionByName(
            _find_missing_parent_keys(spec, raw, loaded), allowMissingColumns=True
        )
    suspects = materialize(suspects)
    bloom_filter = BloomFilter(suspects, suspects.count())
    is_suspect = (
        ~has_key(spec) | violates_rule(spec, raw) | bloom_filter.may_hold(key_hash)
    )
    for index, parent in enumerate(spec.parents):
        is_suspect |= bloom_filter.may_hold(xxhash64(lit(index), *parent.key))
    valid_df = raw.filter(~is_suspect).withColumn("reason", lit(None).cast("string"))
    return valid_df.unionByName(_validate_rows(spec, raw.filter(is_suspect), suspects))


def _find_missing_parent_keys(
    spec: TableSpec, raw: DataFrame, loaded: TableSource
) -> DataFrame:
    """Return the `parent` index, `key` and `hash` of each unmatched or null foreign key."""

    def tag_key(index: int, is_loaded: bool) -> Column:
        key = col(spec.parents[index].key[0])
        in_parent = lit(is_loaded) & key.isNotNull()
        return struct(
            lit(index).alias("parent"), key.alias("key"), in_parent.alias("known")
        )

    fks = raw.select(
        inline(array(*(tag_key(i, False) for i in range(len(spec.parents)))))
    )
    pks = (
        loaded(p).select(inline(array(tag_key(i, True))))
        for i, p in enumerate(spec.parents)
    )
    keys = (
        union_all([fks, *pks])
        .groupBy("parent", "key")
        .agg(bool_or("known").alias("known"))
    )
    return keys.filter("NOT known").select(
        "parent", "key", expr("xxhash64(parent, key) AS hash")
    )


def _validate_rows(
    spec: TableSpec, raw: DataFrame, missing_keys: DataFrame
) -> DataFrame:
    """Add `reason` and materialize. `raw` must include every record of each duplicate key."""
    df = raw.withColumn("_orphan", lit(False))
    for index, parent in enumerate(spec.parents):
        (key,) = parent.key
        missing = missing_keys.filter(f"parent = {index}").selectExpr(
            f"key AS {key}", "1 AS _absent"
        )
        is_orphan = expr(f"_orphan OR {key} IS NULL OR _absent IS NOT NULL")
        df = (
            skew_safe_join(df, missing, key, "left")
            .withColumn("_orphan", is_orphan)
            .drop("_absent")
        )
    df = materialize(df)
    is_dedup_eligible = has_key(spec) & ~(col("_orphan") & lit(spec.orphans_first))
    duplicate_keys = (
        df.filter(is_dedup_eligible)
        .groupBy(*spec.raw_key)
        .agg(F.min(LINE_NO_COL).alias("_first"), count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    reason = (
        when(~has_key(spec), NULL_KEY)
        .when(is_dedup_eligible & (col(LINE_NO_COL) > col("_first")), REPEATED_KEY)
        .when(col("_orphan"), MISSING_PARENT)
        .when(violates_rule(spec, raw), BROKEN_RULE)
    )
    joined = skew_safe_join(df, duplicate_keys, spec.raw_key, "left")
    return materialize(joined.select(*raw.columns, reason.alias("reason")))


def reject_ledger(exports: TableSource) -> DataFrame:
    """Return every rejected raw row with its `reason` and the `original` record as JSON.

    Each table is validated once, in dependency order, and child tables reuse its accepted keys.
    """
    validated: dict[TableSpec, DataFrame] = {}

    def get_accepted(spec: TableSpec) -> DataFrame:
        return validated[spec].filter("reason IS NULL")

    def get_rejected(spec: TableSpec) -> DataFrame:
        original = document_json(struct(*exports(spec).columns)).alias("original")
        df = validated[spec].filter("reason IS NOT NULL")
        return df.select(
            lit(spec.raw_name).alias("table_name"), LINE_NO_COL, "reason", original
        )

    for stage in LOAD_STAGES:
        tasks = (partial(screen, spec, exports(spec), get_accepted) for spec in stage)
        results = concurrently(exports(stage[0]).sparkSession, tasks)
        validated.update(zip(stage, results, strict=True))
    return union_all(map(get_rejected, validated))
