"""Splittable reader for CSV files with line breaks in quoted fields.

Spark's built-in reader uses one task per multiline file, because a task starting mid-file cannot
find record boundaries. However, a line starts inside a quoted field if and only if an odd number of
preceding lines toggle the quote state by opening or closing one. A first pass counts the toggles
per file split, so a second pass knows the state at the start of each split and can reassemble the
multiline records.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring,
    trim,
    when,
)

from doorstep.operators.frames import create_dataframe
from doorstep.operators.joins import broadcast_if_small
from doorstep.session import materialize

RAGGED_RECORD_COL = "_ragged_record"
"""Column holding the raw text of a record with too few or too many fields."""

FIRST_LINE_COL = "_first_line"
"""Column holding a record's starting line number, counted across all files in file name order."""

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,\\n]*+)'
_OPENS_FIELD_PATTERN = f'\\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\\z'
_CLOSES_FIELD_PATTERN = f'\\A{_QUOTED_TEXT_PATTERN}"(?:,|\\r?\\z)'
_VALID_RECORD_PATTERN = f"\\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\\r?\\z"


class FileSplit(NamedTuple):
    """The part of a file read by one task, with statistics about its lines."""

    file: str
    start: int
    lines: int
    toggles: int
    has_breaks: bool


def scan_file_splits(spark: SparkSession, path: str) -> list[FileSplit]:
    """Collect line statistics for each split that Spark plans, sorted by file and start offset."""
    line = col("value")
    has_line_break = (
        col("toggles") & line.rlike(_OPENS_FIELD_PATTERN)
    ) | _strip_carriage_return(line).contains("\r")
    splits_df = (
        _read_lines(spark, path)
        .groupBy("file", "start")
        .agg(count("*"), count_if("toggles"), bool_or(has_line_break))
    )
    return sorted(FileSplit(*row) for row in splits_df.collect())


def read_records(
    spark: SparkSession,
    path: str,
    splits: Sequence[FileSplit],
    headers: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Read `columns` as strings, adding `RAGGED_RECORD_COL` and `FIRST_LINE_COL`.

    Unbalanced quotes fail the read, because they would misalign every subsequent record.
    """
    record = col("record")
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f'\\G("{_QUOTED_TEXT_PATTERN}"|[^,]*+),'), 1
    )
    fields = when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )
    values = {
        name: _unquote_field(get("fields", headers.index(name))) for name in columns
    }
    header_matches = array(*values.values()).eqNullSafe(lit(list(columns)))
    is_data = (
        when(~col("is_header"), trim(record) != "")
        .when(header_matches, False)
        .otherwise(raise_error(concat(lit("A CSV header does not conform: "), record)))
    )
    parsed_df = materialize(
        _assemble_records(_read_lines(spark, path), splits)
        .withColumn("fields", fields)
        .select(
            *(value.alias(name) for name, value in values.items()),
            when(size("fields") != len(headers), record).alias(RAGGED_RECORD_COL),
            col("number").alias(FIRST_LINE_COL),
            is_data.alias("_is_data"),
        )
    )
    return parsed_df.filter("_is_data").drop("_is_data")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its split, its position and whether it opens or closes a quoted field."""
    line = col("value")
    has_odd_quotes = line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    return spark.read.text(path, lineSep="\n").select(
        line,
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        (
            has_odd_quotes
            & line.rlike(f"{_OPENS_FIELD_PATTERN}|{_CLOSES_FIELD_PATTERN}")
        ).alias("toggles"),
    )


def _assemble_records(lines_df: DataFrame, splits: Sequence[FileSplit]) -> DataFrame:
    """Combine lines into rows of `record`, its starting line `number` and an `is_header` flag."""
    running_window = (
        Window.partitionBy("file", "start")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered_df = (
        lines_df.withColumn("own_lines", count("*").over(running_window))
        .withColumn("own_toggles", count_if("toggles").over(running_window))
        .join(_compute_split_offsets(lines_df.sparkSession, splits), ["file", "start"])
        .selectExpr(
            "value",
            "toggles",
            "lines_before + own_lines AS number",
            "toggles_before + own_toggles AS toggled",
            "start = 0 AND own_lines = 1 AS is_header",
        )
    )
    is_multiline = col("toggles") | (col("toggled") % 2 == 1)
    sorted_lines = sort_array(collect_list(struct("number", "value")))["value"]
    error_message = concat(
        lit("CSV quotes do not pair up near: "), substring("value", 1, 200)
    )
    valid_record = when(col("value").rlike(_VALID_RECORD_PATTERN), col("value"))
    multiline_df = (
        numbered_df.filter(is_multiline)
        .groupBy(ceil(col("toggled") / 2))
        .agg(
            array_join(sorted_lines, "\n").alias("value"),
            F.min("number").alias("number"),
            bool_or("is_header").alias("is_header"),
        )
        .select(
            valid_record.otherwise(raise_error(error_message)).alias("value"),
            "number",
            "is_header",
        )
    )
    records_df = (
        numbered_df.filter(~is_multiline)
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    return records_df.select(
        _strip_carriage_return(col("value")).alias("record"), "number", "is_header"
    )


def _compute_split_offsets(
    spark: SparkSession, splits: Sequence[FileSplit]
) -> DataFrame:
    """For each split, count the lines and quote toggles in all preceding splits."""
    rows, line_count, toggle_count = [], 0, 0
    for file, file_splits in groupby(splits, key=lambda split: split.file):
        for split in file_splits:
            rows.append((file, split.start, line_count, toggle_count))
            line_count = line_count + split.lines
            toggle_count = toggle_count + split.toggles
        if toggle_count % 2:
            raise ValueError(f"CSV quotes do not pair up in {file}.")
    schema = "file string, start bigint, lines_before bigint, toggles_before bigint"
    return broadcast_if_small(create_dataframe(spark, rows, schema), len(rows))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
