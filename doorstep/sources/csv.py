"""Read and write raw exports as UTF-8 CSV files with a header and quotes escaped by doubling."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from doorstep.functions.text import null_if_missing
from doorstep.operators.ordering import running_totals
from doorstep.schema import LINE_NO_COL, UNPARSED_COL, TableSource, TableSpec
from doorstep.session import materialize
from doorstep.sources.csv_records import (
    FIRST_LINE_COL,
    RAGGED_RECORD_COL,
    read_records,
    scan_file_splits,
)

DEFAULT_PATTERN = "{name}.csv"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_csv_source(
    spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN
) -> TableSource:
    """Create a `TableSource` that lazily reads the CSV exports in `folder`.

    `pattern` maps a table name, such as `order_items`, to a file, a folder or a glob.
    """

    @cache
    def read(spec: TableSpec) -> DataFrame:
        path = f"{folder}/{pattern.format(name=spec.name)}"
        return read_csv(spark, path, spec.raw_schema)

    return read


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` by header name, ignoring any others.

    Missing-value placeholders become null. Values that fail to cast also become null, but their
    raw text is kept in the extra `unparsed` column, as are records with the wrong field count.
    If `schema` includes `line_no` and the files do not, records are numbered by file name and
    position within the file.

    Every file is split across tasks. A first pass checks for line breaks in quoted fields; if
    there are none, Spark's built-in CSV reader is used.
    """
    options = {**_CSV_OPTIONS, "enforceSchema": False}
    headers = spark.read.options(**options).csv(path).columns
    required_columns = [
        name for name in schema.names if name in headers or name != LINE_NO_COL
    ]
    if missing := [name for name in required_columns if name not in headers]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
    needs_line_numbers = required_columns != schema.names
    splits = scan_file_splits(spark, path)
    if any(split.has_breaks for split in splits):
        raw_df = read_records(spark, path, splits, headers, required_columns)
        if needs_line_numbers:
            raw_df = raw_df.withColumn(LINE_NO_COL, col(FIRST_LINE_COL).cast("string"))
        return _cast_to_schema(raw_df, schema)
    raw_df = (
        # Disable column pruning: Spark only checks the field count if it parses every field.
        spark.read.options(
            **options, columnNameOfCorruptRecord=RAGGED_RECORD_COL, columnPruning=False
        )
        .schema(
            StructType(
                [
                    StructField(name, StringType())
                    for name in (*headers, RAGGED_RECORD_COL)
                ]
            )
        )
        .csv(path)
    )
    return _cast_to_schema(
        _number_records(raw_df) if needs_line_numbers else raw_df, schema
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder in the CSV dialect that `read_csv` expects."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to `schema` and add `UNPARSED_COL`, parsing each value only once."""
    typed_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    parsed_cols = {
        field.name: _parse_value(col(field.name), field.dataType)
        for field in typed_fields
    }
    raw_cols = {f"_text_{name}": col(name) for name in parsed_cols}
    unparsed_cols = [
        when(isnull(name), col(f"_text_{name}")).alias(name) for name in parsed_cols
    ]
    unparsed_cols.append(col(RAGGED_RECORD_COL).alias("record"))
    # Always true, but nondeterministic to Catalyst, which blocks predicate pushdown. Otherwise each
    # filter on this column would inline all the parsing, generating code too large for the JVM to
    # compile.
    pushdown_barrier = spark_partition_id() >= 0
    is_malformed = coalesce(*unparsed_cols).isNotNull() & pushdown_barrier
    return (
        raw_df.withColumns({name: null_if_missing(col(name)) for name in schema.names})
        .withColumns({**parsed_cols, **raw_cols})
        .select(
            *schema.names,
            when(is_malformed, to_json(struct(*unparsed_cols))).alias(UNPARSED_COL),
        )
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        # Tools that store nullable integer columns as floats export values such as "40.0".
        integer_text = regexp_replace(text, r"\.0*\z", "")
        return coalesce(text.try_cast(data_type), integer_text.try_cast(data_type))
    return text.try_cast(data_type)


def _number_records(raw_df: DataFrame) -> DataFrame:
    """Number records from 1 using row counts per file split, without sorting the records."""
    split_key = ["_file", "_start"]
    indexed_df = materialize(
        raw_df.withColumns(
            {
                "_file": col("_metadata.file_path"),
                "_start": col("_metadata.file_block_start"),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    splits_df = indexed_df.groupBy(*split_key).agg(
        count("*").alias("_size"), F.max("_place").alias("_last")
    )
    offsets_df = running_totals(splits_df, split_key, {"_end": col("_size")}).select(
        *split_key, (col("_end") - col("_last")).alias("_shift")
    )
    line_no = (col("_place") + col("_shift")).cast("string")
    # Broadcast the offsets (one row per split) to avoid shuffling the records.
    return indexed_df.join(broadcast(offsets_df), split_key).select(
        *raw_df.columns, line_no.alias(LINE_NO_COL)
    )
