"""Strict parser for single-line CSV order records.

Spark's CSV reader silently repairs stray quotes and pads short lines, so untrusted input is
validated against the CSV grammar instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from doorstep.functions.text import null_if_missing
from doorstep.functions.times import parse_timestamp
from doorstep.schema import LINE_NO_COL, ORDERS, TIME

OK = "ok"

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'


def parse_order_csv(lines: DataFrame) -> DataFrame:
    """Parse `csv_text` into order columns, skipping headers and empty lines.

    `verdict` is `malformed` (not eight well-formed fields), `bad_time` (an unparseable timestamp,
    which is set to null), `null_key` or `ok`. Invalid lines never fail the job.
    """
    num_fields = len(ORDERS.fields)
    text = col("csv_text")
    terminated = concat(text, lit(","))
    is_valid = terminated.rlike(rf"\A(?:(?:{_FIELD}),){{{num_fields}}}\z")
    fields = regexp_extract_all(terminated, lit(f"({_FIELD}),"), 1)
    split_df = lines.filter((text != "") & ~text.startswith("order_id,")).withColumn(
        "fields",
        when(is_valid, transform(fields, lambda x: null_if_missing(_unquote(x)))),
    )

    tokens = {field: get("fields", index) for index, field in enumerate(ORDERS.fields)}
    values = {
        f.name: parse_timestamp(t) if f.type == TIME else t for f, t in tokens.items()
    }
    invalid_timestamp = coalesce(
        *(when(col(f.name).isNull(), t) for f, t in tokens.items() if f.type == TIME)
    )
    parse_status = (
        when(col("fields").isNull(), "malformed")
        .when(invalid_timestamp.isNotNull(), "bad_time")
        .when(col("order_id").isNull(), "null_key")
        .otherwise(OK)
    )
    return split_df.withColumns(values).select(
        LINE_NO_COL, parse_status.alias("verdict"), *ORDERS.columns, "csv_text"
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
